"""Cluster near-duplicate documents using banded similarity sketches (LSH) and exact verification.

1. Documents with identical shingle sets are deduplicated to the lowest id, their *representative*.
2. Representatives that share a band hash to the same bucket. Buckets with the same minimum id, the
   *leader*, merge into one *neighbourhood*, so that a text is shuffled once rather than once per band.
3. Each task compares the full shingle sets in one *tile* of a neighbourhood, and returns a spanning
   forest of its similarity edges. Most neighbourhoods fit in one tile.
4. Larger ones are split into overlapping tiles, which connects true duplicates in linear time. Only
   members that remain disconnected, and could still match, are then compared with all the others.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    Columns,
    broadcast_if_small,
    map_slices,
    deduplicate_by_key,
)
from shelfwatch.llm.similarity import Similarity, least_reachable
from shelfwatch.llm.words import offsets_to_run_ids
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.keyed import salted_join
from shelfwatch.runtime import Stager, stage, stages

# A block holds about BLOCK_WEIGHT shingles. Each document adds a fixed overhead of DOCUMENT_WEIGHT,
# which also limits a block to about 500 documents.
BLOCK_WEIGHT, DOCUMENT_WEIGHT = 2**18, 2**9


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the lowest id in the connected component, and that document is ``kept``. Full
    sets of 64-bit shingle hashes are compared. Text that is null or has no words matches nothing.
    Rows that share an id are deduplicated to the minimum text, and rows with a null id are dropped.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    with stages() as materialize:
        sketches = materialize(_compute_sketches(texts, similarity))
        representatives = materialize(
            sketches.groupBy("content", "n_shingles").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("count"),
                F.first("buckets").alias("buckets"),
            )
        )
        members = materialize(
            _build_neighbourhoods(representatives, block_weight, materialize)
        )
        texts = materialize(_select_member_texts(texts, members))

        n_blocks = F.col("blocks")
        tiles = F.array_distinct(
            F.array(
                *(
                    _block_id(F.when(n_blocks > 1, 2 * n_blocks).otherwise(1), seed)
                    for seed in (1, 2)
                )
            )
        )
        components = connected_components(
            _find_edges(members, tiles, texts, similarity), keep_result=materialize
        )
        if not (split_members := members.where(n_blocks > 1)).isEmpty():
            texts = _select_member_texts(texts, split_members)
            candidates = materialize(
                _filter_linkable_members(
                    _with_component(split_members, components), texts, similarity
                )
            )
            extra_edges = _find_edges(
                _with_core(candidates, block_weight),
                _remaining_tiles(),
                texts,
                similarity,
            )
            components = connected_components(
                components.union(extra_edges), keep_result=materialize
            )

        component_lookup = _with_component(representatives, components).select(
            "content", "component"
        )
        component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(
            F.col("doc_id")
        )
        return stage(
            salted_join(
                sketches.drop("buckets"),
                component_lookup,
                "content",
                counts=representatives,
            ).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                (component == F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one unchanged row per ``find_near_duplicates`` component, plus all rows with a null id."""
    duplicate_ids = broadcast_if_small(
        find_near_duplicates(docs, similarity).where("NOT kept").select("doc_id")
    )
    deduplicated = deduplicate_by_key(docs, "doc_id", "text").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return docs.where("doc_id IS NULL").unionByName(deduplicated)


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.shingles(batch["text"].to_pylist())
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_sets.sizes(),
            "content": [
                hashlib.blake2b(shingle_sets.of(row), digest_size=16).digest()
                for row in range(batch.num_rows)
            ],
            "buckets": list(similarity.buckets(shingle_sets)),
        }

    return map_slices(
        texts,
        sketch_batch,
        "doc_id bigint, n_shingles bigint, content binary, buckets array<bigint>",
    )


def _build_neighbourhoods(
    representatives: DataFrame, block_weight: int, materialize: Stager
) -> DataFrame:
    """Return each ``leader``'s members, with their number of ``blocks`` and ``smallest`` shingle set size."""
    doc_buckets = representatives.where("n_shingles > 0").select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("count")
    )
    shared = materialize(buckets.where("count > 1"))
    members = materialize(
        salted_join(doc_buckets, shared.drop("count"), "bucket", counts=shared)
        .drop("bucket")
        .distinct()
    )
    sizes = members.groupBy("leader").agg(
        F.ceil(F.sum(_document_weight()) / block_weight).alias("blocks"),
        F.min("n_shingles").alias("smallest"),
    )
    return salted_join(members, sizes, "leader")


def _find_edges(
    members: DataFrame, tiles: Column, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Replicate each member to its ``tiles`` and return at most one verified edge per member and tile."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        roots = ids[
            least_reachable(
                similarity.links(similarity.shingles(tile["text"].to_pylist()))
            )
        ]
        return pa.table({"node": ids[ids != roots], "component": roots[ids != roots]})

    tiled = members.select("leader", "doc_id", F.explode(tiles).alias("tile")).join(
        texts, "doc_id"
    )
    return tiled.groupBy("leader", "tile").applyInArrow(
        build_spanning_forest, "node bigint, component bigint"
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep members that can still reach the similarity threshold without shingles exclusive to their component.

    This prunes buckets that share only boilerplate. An exclusive shingle is counted only against its
    first and last document, which avoids a join on shingles and errs on the side of keeping members.
    """

    def aggregate_by_shingle(batch: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.shingles(batch["text"].to_pylist())
        rows = pa.table(batch.select(["doc_id", "component"])).take(
            offsets_to_run_ids(shingle_sets.bounds)
        )
        aggregations = [
            (name, func) for name in rows.column_names for func in ("min", "max")
        ]
        shingles = rows.append_column(
            "shingle", pa.array(shingle_sets.values.view(np.int64))
        )
        grouped = shingles.group_by("shingle", use_threads=False).aggregate(
            aggregations
        )
        return {name: grouped[name].combine_chunks() for name in grouped.column_names}

    docs = members.select("doc_id", "component").distinct().join(texts, "doc_id")
    schema = "shingle bigint, doc_id_min bigint, doc_id_max bigint, component_min bigint, component_max bigint"
    exclusive_counts = (
        map_slices(docs, aggregate_by_shingle, schema)
        .groupBy("shingle")
        .agg(
            F.array_distinct(F.array(F.min("doc_id_min"), F.max("doc_id_max"))).alias(
                "holders"
            ),
            (F.min("component_min") == F.max("component_max")).alias("is_private"),
        )
        .where("is_private")
        .select(F.explode("holders").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    max_intersection = F.col("n_shingles") - F.col("private")
    min_union = F.col("private") + F.greatest(max_intersection, "smallest")
    with_counts = members.join(exclusive_counts, "doc_id", "left").fillna(
        0, ["private"]
    )
    return with_counts.where(
        100 * max_intersection >= similarity.percent * min_union
    ).drop("private", "smallest", "blocks")


def _with_core(members: DataFrame, block_weight: int) -> DataFrame:
    """Add each neighbourhood's ``core``, its largest component by weight, and the core and non-core block counts."""
    components = members.groupBy("leader", "component").agg(
        F.sum(_document_weight()).alias("weight")
    )
    cores = components.groupBy("leader").agg(
        F.max(F.struct("weight", "component"))["component"].alias("core"),
        F.ceil(F.max("weight") / block_weight).alias("core_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "stray_blocks"
        ),
    )
    return salted_join(members, cores.where("stray_blocks > 0"), "leader")


def _remaining_tiles() -> Column:
    """Pair every block with every non-core block. Pairs of core blocks are skipped as they are already connected."""
    n_non_core = F.col("stray_blocks")
    in_core = F.col("component") == F.col("core")
    block = F.when(in_core, n_non_core + _block_id(F.col("core_blocks"), 3)).otherwise(
        _block_id(n_non_core, 3)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_core, n_non_core).otherwise(n_non_core + F.col("core_blocks")) - 1,
    )
    return F.transform(
        paired_blocks,
        lambda other: F.greatest(block, other) * n_non_core + F.least(block, other),
    )


def _select_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _block_id(n_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("leader", "doc_id", F.lit(seed)), n_blocks)


def _document_weight() -> Column:
    return F.col("n_shingles") + DOCUMENT_WEIGHT

"""Benchmark decontamination by greedy string tiling.

A tile is a run of words shared by a document and a benchmark item. A document is contaminated if its tiles,
in any order, cover enough of an item. Every tile contains a seed (a shared n-gram of the minimum tile length),
so joining on seeds gives an upper bound on each pair's coverage. Only pairs that can reach the threshold are tiled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    Columns,
    broadcast_if_small,
    identity,
    map_slices,
    pack_rows,
)
from shelfwatch.llm.seeds import (
    find_candidate_occurrences,
    seed_rows,
    seed_schema,
    compute_seeds,
)
from shelfwatch.llm.tiling import find_greedy_tiles
from shelfwatch.llm.words import alphanumeric, split_words
from shelfwatch.operators.keyed import salted_join
from shelfwatch.runtime import Stager, stage, stages

MIN_MATCH, MIN_COVERAGE = 4, 0.5
# Seeds that occur in the benchmark more often than this are treated as part of a question template.
TEMPLATE_USES = 16

_TILES_TYPE = "array<struct<start:int,end:int,item_word:int,n_words:int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``coverage``, ``item_id`` and ``tiles`` for each input row.

    ``n_items`` counts the distinct texts in ``benchmark`` (``item_id``, ``text``) that reach
    ``min_coverage`` with tiles of at least ``min_match`` words. The other columns describe the item with
    the highest coverage, breaking ties by lowest id. A tile's ``start`` and ``end`` are character offsets
    in the document. A clean document has coverage 0 and null ``item_id`` and ``tiles``.

    Case and punctuation are ignored. Texts on either side that are null or shorter than
    ``min_match`` words never match, and an empty benchmark leaves every document clean. Rows with a null
    or duplicate id are evaluated on their own text. Other input columns are ignored.
    """
    contaminated_docs = _find_contaminated_docs(
        docs, benchmark, min_match, min_coverage
    )
    return (
        docs.select("doc_id", identity().alias("doc"))
        .join(contaminated_docs, "doc", "left")
        .fillna(0, ["n_items", "coverage"])
        .select(
            "doc_id",
            (F.col("n_items") > 0).alias("contaminated"),
            "n_items",
            "coverage",
            "item_id",
            "tiles",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving the rest unchanged."""
    contaminated_keys = broadcast_if_small(
        _find_contaminated_docs(docs, benchmark, min_match, min_coverage).select("doc")
    )
    return (
        pack_rows(docs, doc=identity())
        .join(contaminated_keys, "doc", "left_anti")
        .select("row.*")
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return one row per contaminated ``doc``."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "tiles need at least one word, and the coverage must be above 0 and at most 1"
        )
    texts = docs.select(identity().alias("doc"), "text")
    with stages() as stager:
        distinct_items = benchmark.groupBy("text").agg(
            F.min("item_id").alias("item_id")
        )
        items = stager(distinct_items.withColumn("item", F.xxhash64("text")))
        seeds = stager(_item_seeds(items, min_match, min_coverage, stager))
        seed_hits = stager(
            find_candidate_occurrences(texts, "doc", seeds, min_match)
            .select("doc", "seed")
            .distinct()
        )
        candidate_pairs = stager(
            salted_join(seed_hits, seeds, "seed")
            .groupBy("doc", "item", "n_words", "template_words")
            .agg(
                _count_covered_words(F.collect_set("position"), min_match).alias(
                    "seeded_words"
                )
            )
            .where(
                (F.col("seeded_words") + F.col("template_words")) / F.col("n_words")
                >= min_coverage
            )
            .select("doc", "item")
        )
        candidate_docs = texts.join(
            broadcast_if_small(candidate_pairs.select("doc")), "doc", "left_semi"
        ).dropDuplicates(["doc"])
        text_pairs = salted_join(
            candidate_pairs, items.withColumnRenamed("text", "item_text"), "item"
        ).join(candidate_docs, "doc")
        best_match = F.min_by(
            F.struct("coverage", "item_id", "tiles"),
            F.struct(-F.col("coverage"), "item_id", "tiles"),
        )
        return stage(
            _tile_pairs(text_pairs, min_match)
            .where(F.col("coverage") >= min_coverage)
            .groupBy("doc")
            .agg(F.count("*").alias("n_items"), best_match.alias("best"))
            .select("doc", "n_items", "best.*")
        )


def _item_seeds(
    items: DataFrame, min_match: int, min_coverage: float, stager: Stager
) -> DataFrame:
    """Return the seeds to join on, each with its item's ``n_words`` and ``template_words``.

    Template seeds would pair every item with every document that uses the phrase. If they can't
    reach ``min_coverage`` for an item on their own, they are dropped and their words count as matched.
    """

    def extract_seeds(batch: pa.RecordBatch) -> Columns:
        seeds = compute_seeds(batch["text"], min_match)
        columns = seed_rows(batch["item"], "item", seeds, np.arange(len(seeds.values)))
        return {
            **columns,
            "n_words": np.repeat(seeds.sizes() + min_match - 1, seeds.sizes()),
        }

    seeds = stager(
        map_slices(
            items.select("item", "text"),
            extract_seeds,
            f"{seed_schema(items, 'item')}, n_words int",
        )
    )
    template_seeds = seeds.groupBy("seed").count().where(F.col("count") > TEMPLATE_USES)
    in_template = F.col("count").isNotNull()
    low_template_coverage = F.col("template_words") / F.col("n_words") < min_coverage
    flagged_seeds = salted_join(
        seeds, template_seeds, "seed", "left", counts=template_seeds
    )
    template_word_counts = flagged_seeds.groupBy("item").agg(
        _count_covered_words(
            F.collect_set(F.when(in_template, F.col("position"))), min_match
        ).alias("template_words")
    )
    return (
        flagged_seeds.join(template_word_counts, "item")
        .where(~(in_template & low_template_coverage))
        .withColumn(
            "template_words",
            F.when(low_template_coverage, F.col("template_words")).otherwise(0),
        )
        .drop("count")
    )


def _count_covered_words(positions: Column, seed_length: int) -> Column:
    """Count the distinct word positions covered by the seeds starting at ``positions``."""
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    positions,
                    lambda start: F.sequence(start, start + (seed_length - 1)),
                )
            )
        )
    )


def _tile_pairs(pairs: DataFrame, min_match: int) -> DataFrame:
    def tile_batch(batch: pa.RecordBatch) -> Columns:
        doc_words = split_words(batch["text"].to_pylist(), alphanumeric)
        item_hashes = split_words(batch["item_text"].to_pylist(), alphanumeric).hashes
        coverage, spans = [], []
        for row in range(batch.num_rows):
            tiles = sorted(
                find_greedy_tiles(
                    item_hashes.of(row), doc_words.hashes.of(row), min_match
                )
            )
            coverage.append(
                sum(tile.length for tile in tiles) / len(item_hashes.of(row))
            )
            spans.append(
                [
                    (
                        *doc_words.characters(row, doc_pos, doc_pos + length),
                        item_pos,
                        length,
                    )
                    for item_pos, doc_pos, length in tiles
                ]
            )
        return {
            "doc": batch["doc"],
            "item_id": batch["item_id"],
            "coverage": coverage,
            "tiles": spans,
        }

    key_ddl = ", ".join(
        f"{name} {pairs.schema[name].dataType.simpleString()}"
        for name in ("doc", "item_id")
    )
    return map_slices(
        pairs.drop("item"),
        tile_batch,
        f"{key_ddl}, coverage double, tiles {_TILES_TYPE}",
    )

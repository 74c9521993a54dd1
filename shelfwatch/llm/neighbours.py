"""Approximate Euclidean nearest neighbour search using a hierarchical k-means tree.

The tree is trained on a bounded sample, and every row is assigned to a leaf. Adjacent leaves are packed
into *cells* of bounded size, and an oversized leaf is split across several. Each query selects leaves in
best-bin-first order, is shuffled to their cells in blocks, and is compared only with rows in those leaves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    arrow_schema,
    bounded_sample,
    broadcast_if_small,
    deduplicate_by_key,
)
from shelfwatch.llm.kmeans_tree import Node, build_tree, squared_distances
from shelfwatch.runtime import ship_package, stage

ROWS_PER_CELL = 4096
QUERIES_PER_BLOCK = 16_384
QUERIES_AT_ONCE = 256

_FOUND = "query_id bigint, vec_id bigint, score double, leaf int"
_VISITS = "cell bigint, vec_id bigint, embedding array<double>, leaves array<int>"


@dataclass(frozen=True)
class Index:
    """A k-means tree, the indexed ``rows`` with their assigned ``leaf``, and the row count per leaf."""

    tree: Node
    rows: DataFrame
    leaf_sizes: dict[int, int]

    @property
    def dimension(self) -> int:
        """The length of the indexed vectors."""
        return self.tree.centres.shape[1]


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the resulting recall measured against brute force."""

    leaf_visits: int
    recall: float


def build_index(
    vectors: DataFrame,
    branching: int = 8,
    leaf_size: int = 48,
    sample_values: int = 2**21,
) -> Index:
    """Index every valid ``vec_id`` and ``embedding`` row, training the tree on at most ``sample_values`` scalars.

    A vector is skipped if it is null, zero or empty, has a null or non-finite component, or does
    not have the most common length. Rows that share an id are deduplicated to the minimum vector,
    and rows with a null id are dropped. Other columns are ignored.
    """
    ship_package()
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimension, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    rows = _prepare_vectors(vectors, dimension)
    sample = bounded_sample(
        rows, "vec_id", max(sample_values // dimension, 1)
    ).toArrow()
    tree = build_tree(
        _to_matrix(sample) if count else np.ones((1, 1)), branching, leaf_size
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("leaf", pa.array(tree.leaves_of(_to_matrix(batch))))
            for batch in batches
        )

    rows = stage(
        rows.mapInArrow(
            assign_leaves, "vec_id bigint, embedding array<double>, leaf int"
        )
    )
    return Index(tree, rows, dict(sorted(rows.groupBy("leaf").count().collect())))


def calibrate(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
    sample_queries: int = 256,
) -> Calibration:
    """Increase the leaf visits until recall on a query sample exceeds the target by two standard errors.

    Ground truth comes from a brute-force scan of all rows. If there are no queries or no
    candidates, the result is one visit and a recall of 1.
    """
    sample = bounded_sample(
        _prepare_vectors(queries, index.dimension), "vec_id", sample_queries
    ).toArrow()
    if not sample.num_rows:
        return Calibration(1, 1.0)
    ids = sample["vec_id"].to_numpy()
    vectors = _to_matrix(sample)
    schema = arrow_schema(_FOUND)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_nearest(
                ids,
                vectors,
                batch,
                squared_distances(vectors, _to_matrix(batch)),
                k,
                schema,
            )
            for batch in batches
        )

    ground_truth = (
        _keep_top_k(index.rows.mapInArrow(search_brute_force, _FOUND), k)
        .groupBy("query_id")
        .agg(F.collect_list("leaf"))
    )
    required_visits = [
        _count_visits_to_leaves(index.tree, vectors[ids == query_id][0], leaves)
        for query_id, leaves in ground_truth.collect()
    ]
    leaf_visits = 1
    while True:
        recalls = np.array(
            [np.mean(required <= leaf_visits) for required in required_visits] or [1.0]
        )
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            target_recall, 1
        ):
            return Calibration(leaf_visits, float(recalls.mean()))
        leaf_visits = math.ceil(1.1 * leaf_visits)


def search(
    index: Index,
    queries: DataFrame,
    leaf_visits: int,
    k: int = 10,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Return each valid query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact distance in double precision, and ties go to the lower id. The row with
    the query's own id is excluded. A query visits additional leaves until it has ``k``
    candidates, so it gets fewer only if the index is exhausted. Empty input gives empty output.
    """
    tree = index.tree
    leaf_sizes = index.leaf_sizes
    leaf_cells = _assign_leaf_cells(index.leaf_sizes, rows_per_cell)
    visit_schema = arrow_schema(_VISITS)
    result_schema = arrow_schema(_FOUND)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"cell": cell, **query, "leaves": leaves}
            for batch in batches
            for query in batch.to_pylist()
            for cell, leaves in _plan_leaf_visits(
                tree,
                np.array(query["embedding"]),
                leaf_sizes,
                leaf_cells,
                leaf_visits,
                k,
            ).items()
        )
        while chunk := list(islice(rows, QUERIES_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(chunk, visit_schema)

    def search_cell(cell_queries: pa.Table, rows: pa.Table) -> pa.Table:
        results = (
            _search_cell(cell_queries, rows, k, result_schema)
            if cell_queries.num_rows and rows.num_rows
            else []
        )
        return pa.Table.from_batches(results, result_schema)

    routed = stage(
        _prepare_vectors(queries, index.dimension).mapInArrow(route_queries, _VISITS)
    )
    # Replicate a cell's rows once per block of queries routed to it. Cells with no queries are skipped.
    block_counts = broadcast_if_small(
        routed.groupBy("cell").agg(
            F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("blocks")
        )
    )
    query_blocks = routed.join(block_counts, "cell").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    )
    cell_layout = index.rows.sparkSession.createDataFrame(
        [(leaf, cells.start, len(cells)) for leaf, cells in leaf_cells.items()],
        "leaf int, first_cell bigint, n_cells bigint",
    )
    candidates = (
        index.rows.join(F.broadcast(cell_layout), "leaf")
        .select(
            (F.col("first_cell") + F.pmod(F.xxhash64("vec_id"), "n_cells")).alias(
                "cell"
            ),
            *index.rows.columns,
        )
        .join(block_counts, "cell")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .drop("blocks")
    )
    cogrouped = query_blocks.groupBy("cell", "block").cogroup(
        candidates.groupBy("cell", "block")
    )
    return _keep_top_k(cogrouped.applyInArrow(search_cell, _FOUND), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return rows.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _prepare_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    return deduplicate_by_key(
        _filter_valid_vectors(vectors).where(F.size("embedding") == dimension),
        "vec_id",
        "embedding",
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(rows.num_rows, -1)


def _assign_leaf_cells(
    leaf_sizes: dict[int, int], rows_per_cell: int
) -> dict[int, range]:
    """Map each leaf to one cell shared with adjacent leaves, or to several cells if it is oversized."""
    leaf_cells, row_offset = {}, 0
    for leaf, size in leaf_sizes.items():
        first_cell = row_offset // rows_per_cell
        leaf_cells[leaf] = range(first_cell, first_cell + max(size // rows_per_cell, 1))
        row_offset += size
    return leaf_cells


def _count_visits_to_leaves(
    tree: Node, query: np.ndarray, leaves: list[int]
) -> np.ndarray:
    """Return the number of visits a query needs to reach each of ``leaves``."""
    target_leaves = set(leaves)
    target_visits = (
        (leaf, visit)
        for visit, leaf in enumerate(tree.best_bins(query), 1)
        if leaf in target_leaves
    )
    visits_by_leaf = dict(islice(target_visits, len(target_leaves)))
    return np.array([visits_by_leaf[leaf] for leaf in leaves])


def _plan_leaf_visits(
    tree: Node,
    query: np.ndarray,
    leaf_sizes: dict[int, int],
    leaf_cells: dict[int, range],
    leaf_visits: int,
    k: int,
) -> dict[int, list[int]]:
    """Return the leaves to visit for a query, grouped by cell."""
    leaves_by_cell, n_candidates = {}, 0
    for visit, leaf in enumerate(tree.best_bins(query), 1):
        n_candidates += leaf_sizes.get(leaf, 0)
        for cell in leaf_cells.get(leaf, ()):
            leaves_by_cell.setdefault(cell, []).append(leaf)
        if visit >= leaf_visits and n_candidates > k:
            break
    return leaves_by_cell


def _search_cell(
    cell_queries: pa.Table, rows: pa.Table, k: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    vectors = _to_matrix(rows)
    row_leaves = rows["leaf"].to_numpy()
    for batch in cell_queries.to_batches(QUERIES_AT_ONCE):
        queries = _to_matrix(batch)
        distances = np.full((batch.num_rows, rows.num_rows), np.inf)
        parent_idx = batch["leaves"].value_parent_indices().to_numpy()
        leaves = batch["leaves"].flatten().to_numpy()
        for leaf in np.unique(leaves):
            query_idx = parent_idx[leaves == leaf]
            row_idx = np.flatnonzero(row_leaves == leaf)
            distances[np.ix_(query_idx, row_idx)] = squared_distances(
                queries[query_idx], vectors[row_idx]
            )
        yield _find_nearest(
            batch["vec_id"].to_numpy(), queries, rows, distances, k, schema
        )


def _find_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    rows: pa.Table | pa.RecordBatch,
    approx_sq_distances: np.ndarray,
    k: int,
    schema: pa.Schema,
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest rows, pruning by approximate squared distance and reranking by exact distance."""
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows)
    leaves = rows["leaf"].to_numpy()
    approx_sq_distances[query_ids[:, None] == ids] = np.inf
    kth = min(k, len(ids)) - 1
    tolerance = 1e-12 * ((queries**2).sum(axis=1) + (vectors**2).sum(axis=1).max())
    results = []
    for i, threshold in enumerate(
        np.partition(approx_sq_distances, kth)[:, kth] + tolerance
    ):
        candidates = np.flatnonzero(
            (approx_sq_distances[i] <= threshold) & (approx_sq_distances[i] < np.inf)
        )
        distances = np.sqrt(((vectors[candidates] - queries[i]) ** 2).sum(axis=1))
        top_k = np.lexsort((ids[candidates], distances))[:k]
        results.append(
            (
                np.full(len(top_k), query_ids[i]),
                ids[candidates[top_k]],
                distances[top_k],
                leaves[candidates[top_k]],
            )
        )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*results, strict=True)], schema=schema
    )


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)

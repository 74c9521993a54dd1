"""Connected components of a graph of bigint ids, scaling to long chains and high-degree nodes.

The large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), need only a logarithmic number of iterations. After each iteration every task also
contracts the edges in its own partition, which usually makes convergence much faster.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.keyed import skew_safe_lookup
from shelfwatch.runtime import Stager, ship_package, stage, staged, stages

# A task contracts about this many edges at a time, which uses roughly 100 MB of memory.
EDGES_PER_BUFFER = 1_000_000

_EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(
    edges: DataFrame,
    edges_per_buffer: int = EDGES_PER_BUFFER,
    keep_result: Stager = stage,
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest id connected to it.

    Self-loops are ignored. Setting ``edges_per_buffer`` to 0 disables contraction. Each iteration
    deletes the previous iteration's files; only the result remains, written by ``keep_result``.
    """
    ship_package()

    def contract_edges(df: DataFrame, stager: Stager) -> DataFrame:
        if not edges_per_buffer:
            return df.distinct()
        distinct_edges = stager(df.distinct())
        coalesced = distinct_edges.coalesce(
            distinct_edges.count() // edges_per_buffer + 1
        )
        return coalesced.mapInArrow(
            lambda batches: _contract_partition(batches, edges_per_buffer), _EDGE_SCHEMA
        )

    parent_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    with ExitStack() as stack:
        with stages() as stager:
            parent_edges = stack.enter_context(
                staged(contract_edges(parent_edges, stager))
            )
        while not _is_star_forest(parent_edges):
            with stack.pop_all(), stages() as stager:
                parent_edges = stack.enter_context(
                    staged(
                        contract_edges(
                            _small_star(stager(_large_star(parent_edges))), stager
                        )
                    )
                )
        roots = parent_edges.selectExpr("parent AS node", "parent").distinct()
        return keep_result(
            parent_edges.union(roots).withColumnRenamed("parent", "component")
        )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return skew_safe_lookup(edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    joined = skew_safe_lookup(edges, _get_min_parents(edges), ["node"], "inner")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    return (
        edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, parents)")
        .groupBy("id")
        .agg(F.sum("parents").alias("parents"), F.count("*").alias("links"))
        .where("parents > 0 AND links > 1")
        .isEmpty()
    )


def _contract_partition(
    batches: Iterator[pa.RecordBatch], edges_per_buffer: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += batch.num_rows
        if edge_count >= edges_per_buffer:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract a 2 x n edge array to one edge from each non-root node to its smallest reachable id."""
    ids, inverse_indices = np.unique(edges.ravel(), return_inverse=True)
    endpoints = inverse_indices.reshape(edges.shape)
    root = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = ids != ids[root]
    return pa.record_batch({"node": ids[is_leaf], "parent": ids[root][is_leaf]})

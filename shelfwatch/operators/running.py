"""Skew-safe running aggregates that spread a key's history across tasks.

A plain window sorts all rows of a key in one task, and a hot key (a constantly retried item or a
broker partition) can hold a third of a table. Here the history is split into ordered chunks. Each
chunk is aggregated to one row, a window over these partial aggregates computes each chunk's
carry-over from the preceding chunks, and that carry-over is prepended to the chunk's own rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwatch.functions.columns import ColumnOrName, column
from shelfwatch.operators.keyed import union_by_name
from shelfwatch.runtime import stage


@dataclass(frozen=True)
class RunningAggregate:
    """A per-row value, with functions to aggregate it per chunk and over a window of preceding rows."""

    value: Column
    summarise: Callable[[Column], Column]
    scan: Callable[[Column, WindowSpec], Column]
    prepare: Callable[[Column, WindowSpec], Column] = lambda value, chunk_window: value


def total(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the preceding rows; 0 if there are none."""
    return RunningAggregate(column(value), F.sum, _sum_over)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum ``value`` over the preceding rows; null if there are none."""
    return RunningAggregate(
        column(value), F.max, lambda values, earlier: F.max(values).over(earlier)
    )


def last(value: ColumnOrName) -> RunningAggregate:
    """Take the last non-null ``value`` from the preceding rows."""
    return RunningAggregate(
        column(value),
        lambda values: F.max_by(values, F.when(values.isNotNull(), F.col("_order"))),
        lambda values, earlier: F.last(values, ignorenulls=True).over(earlier),
    )


def running_streak(condition: Column) -> RunningAggregate:
    """Count the consecutive rows immediately before the current row that meet ``condition``.

    Each row or chunk is encoded as the length of its trailing streak, or as the bitwise complement
    of that length (a negative number) if it also resets the preceding streak.
    """

    def zero_before_last_reset(codes: Column, chunk_window: WindowSpec) -> Column:
        last_reset = F.max(F.when(codes < 0, F.col("_order"))).over(chunk_window)
        return F.when(F.col("_order") < last_reset, 0).otherwise(codes)

    def summarise(codes: Column) -> Column:
        length = F.count_if(codes > 0)
        return F.when(F.min(codes) < 0, -1 - length).otherwise(length)

    def scan(codes: Column, earlier: WindowSpec) -> Column:
        cumulative_length = _sum_over(F.greatest(codes, -1 - codes), earlier)
        return cumulative_length - F.coalesce(
            F.max(F.when(codes < 0, cumulative_length)).over(earlier), F.lit(0)
        )

    return RunningAggregate(
        F.when(condition, 1).otherwise(-1), summarise, scan, zero_before_last_reset
    )


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: ColumnOrName,
    chunk: Column | None = None,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per keyword argument, aggregated over the preceding rows with the same key.

    ``order`` must be unique within a key, and ``chunk`` must be non-decreasing in ``order``. Omit
    ``chunk`` if no expression bounds the chunk size: ``rows``, which should be narrow, is then
    range-partitioned evenly and staged, and each partition becomes a chunk.
    """
    if chunk is None:
        rows = stage(
            rows.repartitionByRange(*key, order).withColumn(
                "_chunk", F.spark_partition_id()
            )
        )
        chunk = F.col("_chunk")
    chunked = rows.withColumns(
        {
            "_order": column(order),
            "_chunk": chunk,
            **{name: agg.value for name, agg in aggregates.items()},
        }
    )
    chunk_window = Window.partitionBy(*key, "_chunk")
    preceding_rows = chunk_window.orderBy(F.asc_nulls_first("_order")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    key_window = Window.partitionBy(*key).orderBy("_chunk")
    preceding_chunks = key_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_scan_columns(earlier: WindowSpec) -> dict[str, Column]:
        return {
            name: agg.scan(F.col(name), earlier) for name, agg in aggregates.items()
        }

    carry_over = (
        chunked.withColumns(
            {
                name: agg.prepare(F.col(name), chunk_window)
                for name, agg in aggregates.items()
            }
        )
        .groupBy(*key, "_chunk")
        .agg(
            *(
                agg.summarise(F.col(name)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .withColumns(
            {
                **build_scan_columns(preceding_chunks),
                "_chunk_no": F.row_number().over(key_window),
            }
        )
        .where("_chunk_no > 1")
        .drop("_chunk_no")
    )
    return (
        union_by_name(chunked, carry_over)
        .withColumns(build_scan_columns(preceding_rows))
        .where("_order IS NOT NULL")
        .drop("_order", "_chunk")
    )


def _sum_over(values: Column, earlier: WindowSpec) -> Column:
    return F.coalesce(F.sum(values).over(earlier), F.lit(0))

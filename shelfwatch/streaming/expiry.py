"""Rollup stream for a warehouse that retains only ``keep_days`` of raw facts.

An event's own timestamps determine what it can update, so results are independent of batch boundaries:

- An event received more than ``keep_days`` after its event day is not counted and goes to ``late_facts``.
- Any other event restates its own day and the preceding ``keep_days``. In the monthly statistics and
  the change log, a day therefore reflects outcomes from the next ``keep_days`` but no later.
- The attempt table has no such limit, so a listing retried for a week still gets an exact duration.

The stream's clock is the latest receipt day seen so far. It does not advance until the startup
backlog is processed, so backlog files can be in any order. As it advances, facts that can no longer
be superseded are deleted. After another ``keep_days`` their day is *sealed*: it cannot be restated,
and its activity is compacted to one row per attempt. A sealed month's item-level state is dropped,
and its long-term rows expire after a year. An event delivered out of receipt order, after its
day's facts were deleted, also goes to ``late_facts``.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.clock import DAY, day_start_ns, ns_to_month, period_number
from shelfwatch.functions.columns import div
from shelfwatch.jobs.retention import (
    ROLLUP_RETENTION_MONTHS,
    expire_months,
    remove_facts_through,
)
from shelfwatch.operators import seller_stats
from shelfwatch.operators.activity import compact_activity
from shelfwatch.operators.facts import EVENT_ONLY_FIELDS, get_latest_facts
from shelfwatch.runtime import run_concurrently
from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.warehouse import (
    LONG_TERM,
    MONTHLY,
    UPLOADS,
    Warehouse,
    get_partition_value,
    list_partitions_between,
)
from shelfwatch.streaming import cascade
from shelfwatch.streaming.revision import signed
from shelfwatch.streaming.runner import start

_QUERY_NAME = "expiring_rollups"

# Tries that arrived too late, with all the columns needed to backfill both fact tables.
LATE_FACTS = replace(
    UPLOADS,
    name="late_facts",
    schema=f"{UPLOADS.schema}, is_created boolean, up_ts bigint",
)


def start_rollups_stream_with_retention(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    keep_days: int = 1,
) -> StreamingQuery:
    """Maintain the rollups and delete each day's facts ``keep_days`` after the day ends."""
    cascade.backfill_rollups(warehouse, keep_days)
    process_batch = partial(absorb, warehouse, keep_days=keep_days)
    return start_stream_with_retention(
        events.drop(*EVENT_ONLY_FIELDS),
        warehouse,
        _QUERY_NAME,
        process_batch,
        every,
        keep_days,
    )


def start_stream_with_retention(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    every: str | None,
    keep_days: int,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``absorb``, block until its backlog is processed, then apply retention.

    If ``every`` is set, a second query then takes over and applies retention after each micro-batch.
    """

    def process_and_expire(batch_df: DataFrame, batch: MicroBatch) -> None:
        process_batch(batch_df, batch)
        _advance_retention_cutoff(warehouse, keep_days)

    _expire_closed_days(warehouse, keep_days)
    backlog_query = start(stream, warehouse, name, process_batch, None, compact_every)
    backlog_query.awaitTermination()
    _advance_retention_cutoff(warehouse, keep_days)
    return (
        start(stream, warehouse, name, process_and_expire, every, compact_every)
        if every
        else backlog_query
    )


def absorb(
    warehouse: Warehouse,
    deliveries: DataFrame,
    batch: MicroBatch,
    keep_days: int = 1,
    received: str = "received_at",
) -> None:
    """Process on-time deliveries, route the rest to ``late_facts``, and record the next cutoff from ``received``."""
    current_cutoff = warehouse.mark(f"{_QUERY_NAME}_clock").read() or 0
    first_open_day = F.greatest(
        period_number(received, DAY) - keep_days, F.lit(current_cutoff)
    )
    is_on_time = div("ts_ns", DAY) >= first_open_day

    def route_late_facts() -> int:
        cutoff, late_count = deliveries.agg(
            F.max(first_open_day), F.count_if(~is_on_time)
        ).first()
        if late_count:
            warehouse[LATE_FACTS].append(
                get_latest_facts(deliveries.where(~is_on_time)), batch
            )
        return cutoff or 0

    next_cutoff, _ = run_concurrently(
        warehouse.spark,
        route_late_facts,
        lambda: cascade.absorb(
            warehouse, deliveries.where(is_on_time), batch, keep_days
        ),
    )
    warehouse.mark(f"{_QUERY_NAME}_due").advance(next_cutoff)


def read_long_term_statistics(warehouse: Warehouse, keep_days: int = 1) -> DataFrame:
    """Return the long-term statistics, with ``sealed`` true for months that can no longer change."""
    first_open_day = (warehouse.mark(f"{_QUERY_NAME}_clock").read() or 0) - keep_days
    is_sealed = F.col("ts") < day_start_ns(ns_to_month(F.lit(first_open_day * DAY)))
    return seller_stats.compute_statistics(warehouse.rows(LONG_TERM)).withColumn(
        "sealed", is_sealed
    )


def _advance_retention_cutoff(warehouse: Warehouse, keep_days: int) -> None:
    """Expire the days before the pending cutoff, persisting it first so an interrupted run can resume."""
    warehouse.mark(f"{_QUERY_NAME}_closed").advance(
        warehouse.mark(f"{_QUERY_NAME}_due").read() or 0
    )
    _expire_closed_days(warehouse, keep_days)


def _expire_closed_days(warehouse: Warehouse, keep_days: int) -> None:
    cutoff_marker = warehouse.mark(f"{_QUERY_NAME}_clock")
    current_cutoff = cutoff_marker.read() or 0
    next_cutoff = warehouse.mark(f"{_QUERY_NAME}_closed").read() or 0
    if next_cutoff > current_cutoff:
        remove_facts_through(warehouse, next_cutoff * DAY - 1)
        _seal(
            warehouse,
            (current_cutoff - keep_days) * DAY,
            (next_cutoff - keep_days) * DAY,
        )
        expire_months(
            warehouse[LONG_TERM],
            (next_cutoff + keep_days) * DAY,
            ROLLUP_RETENTION_MONTHS[LONG_TERM],
        )
        cutoff_marker.advance(next_cutoff)


def _seal(warehouse: Warehouse, start_ns: int, end_ns: int) -> None:
    """Compact the activity between two day boundaries and drop the monthly state of completed months."""
    activity = warehouse[cascade.ACTIVITY]
    monthly = warehouse[MONTHLY]
    months = list_partitions_between(activity, start_ns, end_ns - 1)
    df = activity.conform(activity.read(months))
    is_sealed = F.col("first_ts") < end_ns
    activity.replace_partitions(
        df.where(~is_sealed).union(
            activity.conform(signed(compact_activity(df.where(is_sealed))))
        ),
        months,
    )
    monthly.drop_partitions(
        month
        for month in monthly.partitions()
        if month < get_partition_value(MONTHLY, end_ns)
    )

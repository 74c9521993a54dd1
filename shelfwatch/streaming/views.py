"""Streams that incrementally maintain exact aggregate tables. They differ only in the per-item aggregation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.clock import ns_to_day
from shelfwatch.jobs.rollups import attempt_rows
from shelfwatch.operators.attempts import ATTEMPT_KEY, compute_attempt_times
from shelfwatch.operators.change_log import build_change_log_state
from shelfwatch.operators.facts import (
    ARRIVAL_COLUMNS,
    ARRIVAL_FIELDS,
    TRY_KEY,
    to_facts,
)
from shelfwatch.operators.keyed import add_up, latest
from shelfwatch.operators.sellers import CALENDAR_KEY, calendar_totals, media_total
from shelfwatch.operators.series import aggregate_attempts_by_tick
from shelfwatch.runtime import cached
from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.schemas import to_ddl
from shelfwatch.sources.table import TableSpec
from shelfwatch.sources.warehouse import (
    ATTEMPTS,
    CHANGE_LOG,
    Warehouse,
    partition_by_day,
    partition_by_date_month,
)
from shelfwatch.streaming.revision import revising
from shelfwatch.streaming.runner import start

CALENDAR = TableSpec(
    "calendar_buckets",
    """grain string, bucket_start date, company_id bigint,
    events bigint, created_events bigint, items bigint, media_total bigint""",
    CALENDAR_KEY,
    partition_by_date_month("bucket_start"),
    add_up,
)

TICK_METRICS = TableSpec(
    "tick_metrics",
    """tick bigint, started bigint, attempt_sum decimal(38,0), attempt_squares decimal(38,0),
    attempts bigint, failed bigint, created_ru bigint, created_global bigint""",
    ("tick",),
    combine=add_up,
)


def get_state_table_specs(stream_name: str) -> tuple[TableSpec, TableSpec]:
    """Return the history and digest state table specs, prefixed by stream name so streams can share a warehouse."""
    listing_ddl = "item_id bigint, company_id bigint, country string, origin string"
    outcome_ddl = "is_created boolean, ts bigint, up_ts bigint, files bigint"
    history_spec = TableSpec(
        f"{stream_name}_history",
        f"{listing_ddl}, {outcome_ddl}, {to_ddl(ARRIVAL_FIELDS)}",
        TRY_KEY,
        partition_by_day("ts"),
        arrival=ARRIVAL_COLUMNS,
        sought_by="item_id",
    )
    digest_spec = TableSpec(
        f"{stream_name}_digests",
        f"{listing_ddl}, day date, {outcome_ddl}, tries bigint, sign int",
        (*ATTEMPT_KEY, "day", "is_created", "ts", "up_ts", "tries", "files"),
        partition_by_date_month("day"),
        add_up,
        sought_by="item_id",
    )
    return history_spec, digest_spec


def digest(tries: DataFrame) -> DataFrame:
    """Pre-aggregate tries by attempt key, day and outcome, for downstream use in place of the raw rows."""
    return tries.groupBy(*ATTEMPT_KEY, ns_to_day("ts").alias("day"), "is_created").agg(
        F.expr("min(ts) AS ts"),
        F.expr("max(up_ts) AS up_ts"),
        F.expr("count(*) AS tries"),
        F.expr("sum(files) AS files"),
    )


def start_attempts_stream(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start the stream that incrementally updates the attempts table."""
    return _start_incremental_sum_stream(
        ATTEMPTS,
        lambda digest_df: attempt_rows(digest_df, digest_df),
        events,
        warehouse,
        trigger_interval,
    )


def start_change_log_stream(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start the stream that updates the change log, revising an item's earlier days if it is published later."""
    return _start_incremental_sum_stream(
        CHANGE_LOG,
        lambda digest_df: build_change_log_state(digest_df, digest_df),
        events,
        warehouse,
        trigger_interval,
    )


def start_tick_metrics_stream(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start the stream that updates the per-tick counts used by the trailing one-minute gauges."""
    return _start_incremental_sum_stream(
        TICK_METRICS,
        lambda digest_df: aggregate_attempts_by_tick(
            compute_attempt_times(digest_df, digest_df)
        ),
        events,
        warehouse,
        trigger_interval,
    )


def start_calendar_stream(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start the stream that updates each seller's totals per calendar day and month."""
    return _start_incremental_sum_stream(
        CALENDAR, calendar_totals, events, warehouse, trigger_interval
    )


def _start_incremental_sum_stream(
    spec: TableSpec,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    events: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a stream that maintains a table as the sum of ``aggregate_fn`` applied to each item's digest."""
    history_table, digest_table = (
        warehouse[state_spec] for state_spec in get_state_table_specs(spec.name)
    )
    if not history_table.exists() and not warehouse[spec].is_empty():
        raise ValueError(
            f"{warehouse[spec].path} was filled by another job, whose rows this stream can't correct"
        )
    history_table.create()

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(latest(batch_df, TRY_KEY)) as deduplicated_df:
            with revising(
                deduplicated_df, [history_table], digest_table, digest, batch
            ) as revision:
                revision.apply(warehouse[spec], aggregate_fn, batch)
            history_table.append(deduplicated_df, batch)

    tries = to_facts(events).withColumn("files", media_total())
    return start(
        history_table.conform(tries),
        warehouse,
        spec.name,
        process_batch,
        trigger_interval,
    )

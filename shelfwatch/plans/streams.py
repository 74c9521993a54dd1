"""Streaming queries that process all available input and return the resulting table.

When rerun with the same ``output``, each query resumes and processes only new input files.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.clock import EPOCH, SECOND, ns_to_day, to_epoch_ns
from shelfwatch.operators import change_log, messages, seller_stats, series
from shelfwatch.operators.activity import join_uploads_to_statuses
from shelfwatch.operators.attempts import ATTEMPT_COLUMNS
from shelfwatch.operators.gauges import GAUGE_STEP
from shelfwatch.plans.common import AS_OF
from shelfwatch.sources import topic
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.warehouse import (
    ATTEMPTS,
    CHANGE_LOG,
    FIRED_ALERTS,
    ITEM_STATS,
    LONG_TERM,
    STATUSES,
    UPLOADS,
    Warehouse,
)
from shelfwatch.streaming import (
    alerts,
    cascade,
    expiry,
    lateness,
    live,
    sellers,
    upserts,
    views,
    windows,
)


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the topic into the upload and status tables, and return the joined rows."""
    warehouse = Warehouse(spark, output)
    upserts.ingest(
        Inputs(spark, data_dir).stream("topic_messages"), warehouse
    ).awaitTermination()
    return _read_stored_tries(warehouse)


def publish_and_ingest(
    spark: SparkSession,
    data_dir: str,
    topic_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish upload requests to a topic folder, ingest it into the fact tables, and return the joined rows."""
    warehouse = Warehouse(spark, output)
    topic_folder = topic_folder or f"{warehouse.root}/listing_events"
    topic.write_folder(
        messages.encode(Inputs(spark, data_dir).read("upload_requests")), topic_folder
    )
    upserts.ingest(topic.read_folder(spark, topic_folder), warehouse).awaitTermination()
    return _read_stored_tries(warehouse)


def stream_dedup_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the event stream, keeping the latest event for each try."""
    warehouse = Warehouse(spark, output)
    upserts.start_current_events_stream(
        _read_event_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.rows(upserts.CURRENT_EVENTS)


def stream_item_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each item's latest statistic from a stream of writes."""
    warehouse = Warehouse(spark, output)
    upserts.start_item_stats_stream(
        Inputs(spark, data_dir).stream("item_stat_writes"), warehouse
    ).awaitTermination()
    return warehouse[ITEM_STATS].read()


def stream_upload_status_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join uploads to their statuses when the two arrive as separate streams."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    upserts.start_pairs_stream(
        inputs.stream("item_uploads"), inputs.stream("item_statuses"), warehouse
    ).awaitTermination()
    return upserts.read_paired_uploads(warehouse)


def stream_attempt_times(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each listing's outcome and time to publication from the event stream."""
    warehouse = Warehouse(spark, output)
    views.start_attempts_stream(
        _read_event_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse[ATTEMPTS].read().select(*ATTEMPT_COLUMNS)


def stream_change_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the change log, and return its item counts per day and origin."""
    warehouse = Warehouse(spark, output)
    views.start_change_log_stream(
        _read_event_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return (
        change_log.count_daily_items(warehouse[CHANGE_LOG].read())
        .select(ns_to_day("ts").alias("day"), "*")
        .drop("ts")
    )


def stream_calendar_buckets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each seller's totals by calendar day and month in event time."""
    warehouse = Warehouse(spark, output)
    views.start_calendar_stream(
        _read_event_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.rows(views.CALENDAR)


def stream_minute_gauges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the trailing one-minute failure rate and created item counts per tick, restating earlier ticks."""
    warehouse = Warehouse(spark, output)
    views.start_tick_metrics_stream(
        _read_event_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return series.compute_recent_gauges(warehouse[views.TICK_METRICS].read())


def stream_unique_sellers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the exact distinct seller count since midnight, for each 10-second bucket in which it increases."""
    warehouse = Warehouse(spark, output)
    sellers.start_seller_metrics_stream(
        _read_event_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.rows(sellers.SELLER_METRICS)


def stream_late_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count late events by event date, and route those delayed by a day or more to the backfill table."""
    warehouse = Warehouse(spark, output)
    lateness.start_punctuality_stream(
        _read_event_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.rows(lateness.PUNCTUALITY)


def stream_daily_tries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count distinct tries per day, including late arrivals and ignoring duplicate deliveries."""
    warehouse = Warehouse(spark, output)
    windows.start_try_windows_stream(
        _read_event_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.rows(windows.TRY_WINDOWS)


def stream_rollup_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update facts, attempts, seller statistics and the change log; return the long-term statistics."""
    warehouse = Warehouse(spark, output)
    cascade.start_rollups_stream(
        _read_event_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return seller_stats.compute_statistics(warehouse.rows(LONG_TERM))


def stream_rollups_with_expiry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the rollups while expiring raw facts; return long-term statistics for both sealed and open months."""
    warehouse = Warehouse(spark, output)
    expiry.start_rollups_stream_with_retention(
        _read_event_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return expiry.read_long_term_statistics(warehouse)


def stream_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate alert rules on the gauge sample stream, and record each breach that lasts for its rule's duration."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    alerts.start_fired_alerts_stream(
        inputs.stream("metric_samples"), inputs.read("alert_rules"), warehouse
    ).awaitTermination()
    return warehouse.rows(FIRED_ALERTS).drop("sign")


def live_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime | None = None,
    stride_seconds: int | None = None,
    strides: int = 2,
) -> DataFrame:
    """Run the live monitor on a simulated clock, and return its gauges and alerts as one timeline.

    The clock begins at ``start`` and advances ``strides`` times. Each message is processed once the
    clock passes its broker append time. By default the replay runs from just before the topic's first
    message to just after its last. The ``watch`` command runs the same monitor on wall-clock time.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    range_start, range_end = _get_append_time_range(inputs.read("topic_messages"))
    start = start or range_start
    stride_seconds = stride_seconds or max(
        math.ceil(
            (to_epoch_ns(range_end) - to_epoch_ns(start)) / SECOND / max(strides, 1)
        ),
        1,
    )
    clock = live.read_replay_clock_stream(
        spark, start, timedelta(seconds=stride_seconds)
    )
    for _ in range(1 + strides):
        live.start_monitor_stream(
            inputs.stream("topic_messages"),
            clock,
            inputs.read("alert_rules"),
            warehouse,
            every=None,
        ).awaitTermination()
    return live.read_timeline(warehouse)


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stream("upload_events")


def _get_append_time_range(messages_df: DataFrame) -> tuple[datetime, datetime]:
    """Return the range of broker append times, padded by one tick on each side."""
    epoch_bounds = messages_df.selectExpr(
        "unix_seconds(min(broker_ts))", "unix_seconds(max(broker_ts)) + 1"
    ).first()
    start, end = (
        AS_OF if seconds is None else EPOCH + timedelta(seconds=seconds)
        for seconds in epoch_bounds
    )
    tick_interval = timedelta(seconds=GAUGE_STEP // SECOND)
    return start - tick_interval, end + tick_interval


def _read_stored_tries(warehouse: Warehouse) -> DataFrame:
    return join_uploads_to_statuses(
        warehouse[UPLOADS].read(), warehouse[STATUSES].read()
    ).select(
        "ts",
        "item_id",
        "company_id",
        "category_id",
        "origin",
        "media",
        "country",
        "url_by_media",
        "is_created",
        "up_ts",
    )

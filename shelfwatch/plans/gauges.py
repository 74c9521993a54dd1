"""Queries that compute current and historical health gauges."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs import monitor
from shelfwatch.operators import gauges, series
from shelfwatch.plans.common import AS_OF, load_attempts
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.warehouse import METRICS, Warehouse


def monitor_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the monitoring pipeline: ingest raw messages, build all tables and return gauges and breached rules."""
    reader = Inputs(spark, data_dir)
    return monitor.run_monitor(
        reader.read("topic_messages"),
        reader.read("alert_rules"),
        Warehouse(spark, output),
        as_of,
    )


def segment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempt failure rate and latency for the domestic (RU) and global market segments."""
    return gauges.summarize_segments(load_attempts(spark, data_dir))


def health_gauges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute the gauges at ``as_of`` and write them to the metrics table."""
    reader = Inputs(spark, data_dir)
    return monitor.record_gauges(
        Warehouse(spark, output), reader.uploads(), reader.statuses(), as_of
    )


def metric_series_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all gauges into the metrics table at 10-second intervals, using the latest known outcomes."""
    gauges_df = series.build_gauge_series(
        Inputs(spark, data_dir).uploads(), load_attempts(spark, data_dir)
    )
    Warehouse(spark, output)[METRICS].merge(gauges.unpivot_gauges(gauges_df))
    return gauges_df


def trailing_day_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct sellers and latency hourly over a rolling 24-hour window that doesn't reset at midnight."""
    return series.compute_trailing_gauges(
        Inputs(spark, data_dir).uploads(), load_attempts(spark, data_dir)
    )


def point_in_time_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point-in-time and final failure rates at each tick, to show failures later resolved by retries."""
    return series.compare_live_and_final_failure_rates(load_attempts(spark, data_dir))


def event_type_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count save, update and error events per minute, with cumulative totals that never reset."""
    return series.count_events_by_type(Inputs(spark, data_dir).events())

"""Queries over collected gauge samples: alert states, alert history and sample data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs import alerting
from shelfwatch.operators import alerts, gauges, samples, series
from shelfwatch.plans.common import AS_OF, load_attempts
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.schemas import SAMPLE_SCHEMA
from shelfwatch.sources.table import TableSpec
from shelfwatch.sources.warehouse import (
    ALERT_STATES,
    Warehouse,
    partition_by_timestamp_month,
)

METRIC_SUMMARIES = TableSpec(
    "metric_summaries",
    """deployment_id bigint, metric string, segment string, bucket timestamp, samples bigint, usable bigint,
    min_value double, max_value double, mean_value double, latest_value double""",
    (*samples.SERIES_KEY, "bucket"),
    partition_by_timestamp_month("bucket"),
)

REPLAYED_METRICS = TableSpec("replayed_metrics", SAMPLE_SCHEMA)

REPLAYED_ALERTS = TableSpec(
    "replayed_alerts",
    "alert string, active_since timestamp, fired_at timestamp, last_ts timestamp, severity string",
    ("alert", "active_since"),
)


def alert_states(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each rule breach as pending, or as firing once it has lasted for the rule's hold duration."""
    samples_df, rules_df = _read_samples_and_rules(spark, data_dir)
    return Warehouse(spark, output).publish(
        ALERT_STATES,
        alerts.states(alerts.find_breach_runs(samples_df, rules_df), rules_df),
    )


def alert_board(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write alerts up to ``as_of`` and return each rule's state (firing, pending or inactive) per deployment."""
    warehouse = Warehouse(spark, output)
    alerting.store_alerts(warehouse, *_read_samples_and_rules(spark, data_dir), as_of)
    return alerting.read_alert_status(warehouse, as_of)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run of consecutive breaches, with its start, firing time, min/max values and end."""
    return alerts.summarise_episodes(
        alerts.find_breach_runs(*_read_samples_and_rules(spark, data_dir))
    )


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how often each rule would have fired with looser or stricter thresholds and hold durations."""
    return alerts.backtest(*_read_samples_and_rules(spark, data_dir))


def idle_segment_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alert for market segments with no created items, which fires after ten minutes."""
    return alerts.find_idle_segments(Inputs(spark, data_dir).read("metric_samples"))


def alerts_from_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute gauges from facts at the alert evaluation interval and write the alerts that would have fired."""
    reader = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    rules_df = reader.read("alert_rules")
    gauges_df = series.build_gauge_series(
        reader.uploads(), load_attempts(spark, data_dir), alerts.EVALUATION_STEP
    )
    replayed_df = warehouse.publish(REPLAYED_METRICS, gauges.unpivot_gauges(gauges_df))
    fired_df = alerts.get_fired_alerts(
        alerts.find_breach_runs(replayed_df, rules_df, by=()), by=()
    )
    return warehouse.publish(REPLAYED_ALERTS, fired_df.join(rules_df, "alert"))


def metric_downsample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample metrics to five-minute aggregates and write them for charts that span weeks."""
    return Warehouse(spark, output).publish(
        METRIC_SUMMARIES,
        samples.downsample(Inputs(spark, data_dir).read("metric_samples")),
    )


def metric_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a gauge had no valid value and so could not have triggered an alert."""
    return samples.find_sample_gaps(Inputs(spark, data_dir).read("metric_samples"))


def _read_samples_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    reader = Inputs(spark, data_dir)
    return reader.read("metric_samples"), reader.read("alert_rules")

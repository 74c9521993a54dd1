"""Dashboard queries: throughput, latency, control charts and failure attribution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs import dashboard, facts, rollups
from shelfwatch.operators import charts, control
from shelfwatch.plans.common import AS_OF, load_attempts
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.warehouse import Warehouse


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the fact and rollup tables, then compute the data points for every dashboard panel."""
    reader = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    facts.store(warehouse, reader.uploads(), reader.statuses())
    rollups.rebuild(warehouse)
    return dashboard.refresh_dashboard(warehouse, as_of)


def throughput_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempt count, failure rate and mean duration per second, minute and hour."""
    return charts.throughput(load_attempts(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of publication latency per origin, in five-second bins."""
    return charts.compute_latency_histogram(load_attempts(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 publication latency per day and origin."""
    return charts.compute_latency_percentiles(load_attempts(spark, data_dir))


def latency_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose mean attempt duration is more than three standard deviations from the mean across hours."""
    return control.build_latency_chart(load_attempts(spark, data_dir))


def failure_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose failure rate exceeds the upper control limit for their volume (p-chart)."""
    return control.build_failure_chart(load_attempts(spark, data_dir))


def trimmed_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency control limits per origin, trimming outliers so they don't inflate the limits."""
    return control.compute_trimmed_limits(load_attempts(spark, data_dir))


def slow_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts above the upper latency limit, for investigating latency alerts."""
    return control.find_latency_outliers(load_attempts(spark, data_dir))


def top_failing_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by failed attempts for each day."""
    return charts.rank_sellers_by_failures(load_attempts(spark, data_dir))


def incident_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin, country and seller with the most failures in each hour with a failure rate above 50%."""
    return charts.attribute_incidents(load_attempts(spark, data_dir))

"""Data quality queries for the event feed."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import quality
from shelfwatch.runtime import run_concurrently
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.schemas import INPUT_SCHEMAS
from shelfwatch.sources.table import TableSpec
from shelfwatch.sources.warehouse import Warehouse

_EVENT = INPUT_SCHEMAS["upload_events"]

CLEAN_EVENTS = TableSpec("clean_events", _EVENT)
QUARANTINED_EVENTS = TableSpec(
    "quarantined_events", f"{_EVENT}, rules array<string>", ("arrival_seq",)
)


def event_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split events into clean and quarantine tables, and return one row per rule violation."""
    warehouse = Warehouse(spark, output)
    validated_df = quality.with_rule_violations(
        Inputs(spark, data_dir).read("upload_events")
    )
    _, quarantined_df = run_concurrently(
        spark,
        lambda: warehouse.publish(CLEAN_EVENTS, validated_df.where("size(rules) = 0")),
        lambda: warehouse.publish(
            QUARANTINED_EVENTS, validated_df.where("size(rules) > 0")
        ),
    )
    return quarantined_df.selectExpr(
        "arrival_seq", "explode(rules) AS rule", "item_id", "ts_ns"
    )


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered events per day, including how many changed between deliveries."""
    return quality.count_redeliveries(Inputs(spark, data_dir).read("upload_events"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily distribution of arrival delays, to assess whether one day of retention is enough."""
    return quality.compute_delay_profile(Inputs(spark, data_dir).read("upload_events"))


def late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily seller item counts that were restated by events arriving after the day ended."""
    return quality.find_restated_days(Inputs(spark, data_dir).read("upload_events"))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tries that are missing an upload or status record and so are excluded from the monthly statistics."""
    inputs = Inputs(spark, data_dir)
    return quality.find_unmatched_tries(
        inputs.read("item_uploads"), inputs.read("item_statuses")
    )

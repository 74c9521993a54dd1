"""The end-to-end monitor batch job, including its final gauge recording step."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clock import to_epoch_ns, ns_to_timestamp
from shelfwatch.jobs import facts, retention, rollups
from shelfwatch.operators import alerts, gauges
from shelfwatch.operators.attempts import compute_attempt_times
from shelfwatch.runtime import run_concurrently
from shelfwatch.sources.warehouse import (
    METRICS,
    MONITOR_TABLES,
    STATUSES,
    UPLOADS,
    Warehouse,
    get_partition_value,
)


def record_gauges(
    warehouse: Warehouse, uploads: DataFrame, statuses: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert the gauge values at ``as_of`` into the metrics table and return those samples.

    Facts after ``as_of`` are ignored. Rerunning for the same timestamp replaces its samples.
    """
    as_of_ns = to_epoch_ns(as_of)
    within_cutoff = F.col("ts") <= as_of_ns
    attempts = compute_attempt_times(
        uploads.where(within_cutoff), statuses.where(within_cutoff)
    )
    metrics = warehouse[METRICS]
    metrics.merge(
        gauges.unpivot_gauges(gauges.compute_gauges_at(uploads, attempts, as_of))
    )
    return metrics.conform(
        metrics.read([get_partition_value(METRICS, as_of_ns)]).where(
            F.col("eval_ts") == ns_to_timestamp(F.lit(as_of_ns))
        )
    )


def run_monitor(
    messages: DataFrame, rules: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Ingest topic messages, rebuild rollups, and return the recorded gauges with the rules they breach.

    Every step overwrites by key or by partition, so reruns and restarts are idempotent.
    Fails before writing anything if the warehouse has expired facts.
    """
    retention.require_full_history(warehouse)
    for spec in MONITOR_TABLES:
        warehouse[spec].create()
    facts.ingest(warehouse, messages)
    _, samples = run_concurrently(
        warehouse.spark,
        lambda: rollups.rebuild(warehouse),
        lambda: record_gauges(
            warehouse, warehouse[UPLOADS].read(), warehouse[STATUSES].read(), as_of
        ),
    )
    return alerts.with_breached_rules(samples.drop("eval_ts"), rules)

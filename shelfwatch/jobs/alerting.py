"""Store point-in-time alert state and read it back as a status report for operators."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clock import to_epoch_ns, ns_to_timestamp
from shelfwatch.operators import alerts
from shelfwatch.runtime import staged, run_concurrently
from shelfwatch.sources.warehouse import (
    ALERT_STATES,
    FIRED_ALERTS,
    LAST_EVALUATIONS,
    Warehouse,
)


def store_alerts(
    warehouse: Warehouse, samples: DataFrame, rules: DataFrame, as_of: datetime
) -> None:
    """Overwrite the alert states, fired alerts and each rule's last evaluation with a snapshot at ``as_of``."""
    samples_as_of = samples.where(
        F.col("eval_ts") <= ns_to_timestamp(F.lit(to_epoch_ns(as_of)))
    )
    labels = rules.selectExpr("alert", "severity", "component", "1 AS sign")
    with staged(alerts.find_breach_runs(samples_as_of, rules)) as runs:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse[ALERT_STATES].overwrite(alerts.states(runs, rules)),
            lambda: warehouse[FIRED_ALERTS].overwrite(
                alerts.get_fired_alerts(runs).join(labels, "alert")
            ),
            lambda: warehouse[LAST_EVALUATIONS].overwrite(
                alerts.last_evaluations(samples_as_of, rules)
            ),
        )


def read_alert_status(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the state (firing, pending or inactive), firing count and last firing time per rule and deployment.

    A rule whose last evaluation is more than one interval before ``as_of`` is inactive.
    """
    series_key = ["alert", "deployment_id"]
    is_recent = F.col("eval_ts") >= ns_to_timestamp(
        F.lit(to_epoch_ns(as_of) - alerts.EVALUATION_STEP)
    )
    active = warehouse[ALERT_STATES].read(narrow=lambda df: df.where(is_recent))
    active = active.selectExpr(
        *series_key,
        "eval_ts AS last_eval_ts",
        "state",
        "active_since",
        "value",
        "summary",
    )
    fired = warehouse[FIRED_ALERTS].read().groupBy(*series_key)
    return (
        warehouse[LAST_EVALUATIONS]
        .read()
        .join(active, [*series_key, "last_eval_ts"], "left")
        .join(
            fired.agg(
                F.count("*").alias("runs"), F.max("fired_at").alias("last_fired_at")
            ),
            series_key,
            "left",
        )
        .selectExpr(
            *series_key,
            "coalesce(state, 'inactive') AS state",
            "last_eval_ts",
            "active_since",
            "value",
            "coalesce(runs, 0) AS fired_runs",
            "last_fired_at",
            "severity",
            "component",
            "summary",
            "description",
        )
    )

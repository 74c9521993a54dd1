"""Default alert rules for deployments without their own rule table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENT = "item_upload"

# Name, metric, comparison operator, threshold, minimum breach duration in seconds, severity and summary.
STANDARD_RULES = (
    (
        "failure_rate_high",
        "failure_rate",
        ">",
        50.0,
        300,
        "critical",
        "{{ $value }}% of uploads fail",
    ),
    (
        "mean_attempt_high",
        "avg_attempt",
        ">",
        30.0,
        300,
        "warning",
        "Attempts take {{ $value }} s on average",
    ),
    (
        "attempt_spread_high",
        "stddev_attempt",
        ">",
        20.0,
        600,
        "warning",
        "Attempt times vary by {{ $value }} s",
    ),
    (
        "sellers_few",
        "unique_sellers",
        "<",
        100.0,
        600,
        "warning",
        "Only {{ $value }} sellers uploaded today",
    ),
    (
        "upper_bound_high",
        "upper_bound_attempt",
        ">",
        60.0,
        300,
        "warning",
        "The latency limit is {{ $value }} s",
    ),
    (
        "segment_idle",
        "created_items",
        "==",
        0.0,
        600,
        "critical",
        "A market segment creates no items",
    ),
)


def build_standard_rules(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_RULES`` as a DataFrame with the ``alert_rules`` schema."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in STANDARD_RULES))
    return (
        spark.range(1, numPartitions=1)
        .select(
            F.inline(rule_structs).alias(
                "alert", "metric", "op", "threshold", "hold", "severity", "summary"
            )
        )
        .selectExpr(
            "alert",
            "metric",
            "op",
            "threshold",
            "bigint(hold) AS for_seconds",
            "severity",
            f"'{COMPONENT}' AS component",
            "summary",
            "concat_ws(' ', metric, op, threshold, 'for', hold, 'seconds') AS description",
        )
    )

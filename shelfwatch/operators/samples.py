"""Downsampling (for long-range charts) and gap detection for collected gauge samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    period_number,
    period_start,
    seconds_between,
)
from shelfwatch.operators.alerts import EVALUATION_STEP
from shelfwatch.operators.running import running_max, with_running_aggregates

SERIES_KEY = ("deployment_id", "metric", "segment")


def downsample(samples: DataFrame, bucket_ns: int = 5 * MINUTE) -> DataFrame:
    """Compute the counts, min, max, mean and latest value of each series per bucket of ``bucket_ns`` nanoseconds."""
    bucket = period_start(period_number("eval_ts", bucket_ns), bucket_ns)
    return (
        _deduplicate_samples(samples)
        .groupBy(*SERIES_KEY, bucket.alias("bucket"))
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("count(value) AS usable"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean_value"),
            F.expr(
                "max_by(value, eval_ts) FILTER (WHERE value IS NOT NULL) AS latest_value"
            ),
        )
    )


def find_sample_gaps(samples: DataFrame, step: int = EVALUATION_STEP) -> DataFrame:
    """Find gaps longer than ``step`` between consecutive valid samples of a series."""
    is_valid = F.col("value").isNotNull()
    hour = period_number("eval_ts", HOUR)
    exceeds_step = seconds_between("gap_start", "eval_ts") > step / SECOND
    return (
        with_running_aggregates(
            _deduplicate_samples(samples),
            SERIES_KEY,
            "eval_ts",
            hour,
            gap_start=running_max(F.when(is_valid, F.col("eval_ts"))),
        )
        .where(~is_valid | exceeds_step)
        .groupBy(*SERIES_KEY, "gap_start")
        .agg(
            F.max(F.when(is_valid, F.col("eval_ts"))).alias("gap_end"),
            F.count_if(~is_valid).alias("unusable_samples"),
        )
        .where("gap_end IS NOT NULL")
        .select(
            *SERIES_KEY,
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
            "unusable_samples",
        )
    )


def _deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by series and timestamp, replacing NaN with null."""
    return samples.selectExpr(
        *SERIES_KEY, "eval_ts", "nanvl(value, NULL) AS value"
    ).dropDuplicates([*SERIES_KEY, "eval_ts"])

"""Statistical process control: three-sigma limits for latency and failure rate."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import health, moments
from shelfwatch.functions.clock import HOUR, bucket_start_ns
from shelfwatch.functions.columns import percent
from shelfwatch.operators.attempts import ATTEMPT_KEY
from shelfwatch.runtime import checkpoint, ship_package, stage, staged

# An origin with at most this many distinct latencies (a few megabytes) is trimmed in a single task.
MAX_DISTINCT_TIMES_PER_TASK = 500_000

_TRIMMED_HISTOGRAM_SCHEMA = "origin string, attempt bigint, weight bigint, trims int"


def build_latency_chart(attempts: DataFrame, bucket_width: int = HOUR) -> DataFrame:
    """Compare each bucket's mean latency with three-sigma limits around the mean of all buckets."""
    buckets = checkpoint(
        attempts.groupBy(bucket_start_ns("start_ns", bucket_width).alias("bucket")).agg(
            F.count("*").alias("n"), F.avg("attempt").alias("value")
        )
    )
    overall_stats = buckets.agg(
        F.struct(F.avg("value").alias("centre"), F.stddev_pop("value").alias("spread"))
    )
    centre = F.col("overall.centre")
    margin = F.col("overall.spread") * moments.SIGMAS
    return (
        buckets.withColumn("overall", overall_stats.scalar())
        .withColumns(
            {
                "centre": centre,
                "lower_limit": centre - margin,
                "upper_limit": centre + margin,
            }
        )
        .withColumn(
            "breach",
            (margin > 0)
            & ~F.col("value").between(F.col("lower_limit"), F.col("upper_limit")),
        )
        .drop("overall")
    )


def build_failure_chart(attempts: DataFrame, bucket_width: int = HOUR) -> DataFrame:
    """Build a p-chart of each bucket's failure rate, with an upper limit that tightens as its volume grows."""
    buckets = checkpoint(
        attempts.groupBy(bucket_start_ns("start_ns", bucket_width).alias("bucket")).agg(
            F.expr("count(*) AS n"), F.expr("count_if(NOT is_created) AS failed")
        )
    )
    centre = buckets.agg(percent(F.sum("failed"), F.sum("n"))).scalar()
    upper_limit = F.expr(
        moments.upper_limit("centre", "sqrt(centre * (100 - centre) / n)")
    )
    return (
        buckets.select(
            "bucket",
            "n",
            percent("failed", "n").alias("failure_pct"),
            centre.alias("centre"),
        )
        .withColumn("upper_limit", F.least(upper_limit, F.lit(100.0)))
        .withColumn("breach", F.expr("failure_pct > upper_limit"))
    )


def find_latency_outliers(attempts: DataFrame) -> DataFrame:
    """Return attempts whose latency is more than three standard deviations above the overall mean."""
    latencies = stage(attempts.select(*ATTEMPT_KEY, "date_create", "attempt", "tries"))
    upper_bound = (
        latencies.agg(*health.time_sum_aggs())
        .select(*health.latency_columns())
        .select("upper_bound_attempt")
    )
    return latencies.withColumn("upper_bound", upper_bound.scalar()).where(
        "attempt > upper_bound"
    )


def compute_trimmed_limits(
    attempts: DataFrame, times_per_task: int = MAX_DISTINCT_TIMES_PER_TASK
) -> DataFrame:
    """Compute latency limits per origin after iteratively trimming three-sigma outliers (sigma clipping).

    Trimming works on a histogram of distinct latencies. Spark trims a large histogram one iteration per
    job until it converges or shrinks to ``times_per_task`` entries, at which point one task finishes it.
    """
    ship_package()
    mean = moments.mean("kept", "total")
    stddev = moments.stddev("kept", "total", "squares")
    latency_counts = (
        attempts.where("is_created")
        .groupBy("origin", "attempt")
        .agg(F.count("*").alias("weight"))
    )
    with (
        staged(latency_counts) as histogram,
        _trim_large_origins(
            histogram.withColumn("trims", F.lit(0)), times_per_task
        ) as (kept, large_origins),
    ):
        trimmed_small_origins = (
            kept.join(large_origins, "origin", "left_anti")
            .groupBy("origin")
            .applyInPandas(_trim_histogram, _TRIMMED_HISTOGRAM_SCHEMA)
        )
        trimmed_moments = _aggregate_moments(
            trimmed_small_origins.unionByName(
                kept.join(large_origins, "origin", "left_semi")
            )
        )
        origin_stats = stage(
            trimmed_moments.join(
                histogram.groupBy("origin").agg(F.sum("weight").alias("n")), "origin"
            )
        )
    return origin_stats.selectExpr(
        "origin",
        "n",
        "kept",
        "trims AS rounds",
        f"{mean} AS mean_time",
        f"{stddev} AS stddev_time",
        f"{moments.upper_limit(mean, stddev)} AS upper_bound",
    )


@contextmanager
def _trim_large_origins(
    kept: DataFrame, times_per_task: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Trim in Spark jobs until every origin is small or has converged. Yield the histogram and the large origins.

    Each iteration deletes the previous iteration's staged files.
    """
    with ExitStack() as stack:
        while True:
            large_origins = stack.enter_context(
                staged(_compute_large_origin_limits(kept, times_per_task))
            )
            unconverged = large_origins.where("least < low OR greatest > high").select(
                "origin", "low", "high"
            )
            if unconverged.isEmpty():
                break
            trimmed = (
                kept.join(unconverged, "origin", "left")
                .where("low IS NULL OR attempt BETWEEN low AND high")
                .selectExpr(
                    "origin",
                    "attempt",
                    "weight",
                    "trims + int(low IS NOT NULL) AS trims",
                )
            )
            with stack.pop_all():
                kept = stack.enter_context(staged(trimmed))
        yield kept, large_origins


def _aggregate_moments(kept: DataFrame) -> DataFrame:
    return kept.groupBy("origin", "trims").agg(
        F.expr("count(*) AS times"),
        F.expr("min(attempt) AS least"),
        F.expr("max(attempt) AS greatest"),
        F.expr("sum(weight) AS kept"),
        F.expr(f"sum(weight * {moments.to_decimal('attempt')}) AS total"),
        F.expr(f"sum(weight * {moments.exact_square('attempt')}) AS squares"),
    )


def _compute_large_origin_limits(kept: DataFrame, times_per_task: int) -> DataFrame:
    """Compute the min and max latency and exact limits of each origin that is too large for one task."""
    limits = F.pandas_udf(_compute_integer_limits, "low bigint, high bigint")(
        "kept", "total", "squares"
    )
    large_origins = _aggregate_moments(kept).where(F.col("times") > times_per_task)
    return large_origins.withColumn("limits", limits).select(
        "origin", "least", "greatest", "limits.*"
    )


def _compute_integer_limits(
    n: pd.Series, total: pd.Series, squares: pd.Series
) -> pd.DataFrame:
    """Compute exact limits in Python, since the integer square root needs more digits than a decimal holds."""
    limits = [
        moments.integer_sigma_bounds(*map(int, sums))
        for sums in zip(n, total, squares, strict=True)
    ]
    return pd.DataFrame(limits, columns=["low", "high"])


def _trim_histogram(histogram: pd.DataFrame) -> pd.DataFrame:
    """Trim one origin's histogram until it converges. Prefix sums reduce each iteration to two binary searches."""
    sorted_histogram = histogram.sort_values("attempt")
    latencies = sorted_histogram["attempt"].tolist()
    weights = sorted_histogram["weight"].tolist()
    prefix_sums = [
        list(
            accumulate(
                (w * t**power for t, w in zip(latencies, weights, strict=True)),
                initial=0,
            )
        )
        for power in range(3)
    ]
    start, stop, iterations = 0, len(latencies), 0
    while True:
        low, high = moments.integer_sigma_bounds(
            *(sums[stop] - sums[start] for sums in prefix_sums)
        )
        inlier_range = bisect_left(latencies, low, start, stop), bisect_right(
            latencies, high, start, stop
        )
        if inlier_range == (start, stop):
            return sorted_histogram.assign(
                trims=sorted_histogram["trims"] + iterations
            ).iloc[start:stop]
        (start, stop), iterations = inlier_range, iterations + 1

"""Dashboard views of attempts: throughput, latency distributions and top sources of failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import moments
from shelfwatch.functions.clock import HOUR, SECOND, bucket_start_ns, ns_to_day
from shelfwatch.functions.columns import div, floor_div, collect_map, percent
from shelfwatch.operators.running import total, with_running_aggregates
from shelfwatch.runtime import checkpoint

_SECONDS_PER_CHUNK = 65_536
_COUNT_EXPRS = ("count(*) AS attempts", "count_if(NOT is_created) AS failed")


def throughput(
    attempts: DataFrame, bucket_widths: Sequence[int] = (1, 60, 3600)
) -> DataFrame:
    """Compute the attempt count, failure rate and mean latency per bucket, for each bucket width in seconds.

    Wider buckets are rolled up from per-second aggregates, so the attempts are scanned once.
    """
    second = F.col("second")
    width = F.col("width_seconds")
    return (
        attempts.groupBy(div("start_ns", SECOND).alias("second"))
        .agg(
            *map(F.expr, _COUNT_EXPRS),
            F.expr(f"sum({moments.to_decimal('attempt')}) AS attempt_sum"),
        )
        .select("*", F.explode(F.lit(list(bucket_widths))).alias("width_seconds"))
        .groupBy(width, F.timestamp_seconds(second - second % width).alias("bucket"))
        .agg(
            F.expr("sum(attempts) AS n"),
            F.expr("sum(attempts - failed) AS n_created"),
            percent(F.sum("failed"), F.sum("attempts")).alias("failure_pct"),
            F.expr(moments.mean("sum(attempts)", "sum(attempt_sum)")).alias(
                "avg_attempt"
            ),
        )
    )


def compute_latency_histogram(
    attempts: DataFrame, bin_width: int = 5, num_bins: int = 24
) -> DataFrame:
    """Count created attempts per origin and latency bin of ``bin_width`` seconds, including empty bins.

    Bin 0 holds negative latencies and bin ``num_bins + 1`` is the overflow bin.
    """
    bin_counts = (
        attempts.where("is_created")
        .groupBy(
            "origin",
            F.expr(
                f"int(if(attempt < 0, 0, least(attempt div {bin_width}, {num_bins}) + 1)) AS bin"
            ),
        )
        .count()
        .groupBy("origin")
        .agg(
            collect_map("bin", "count").alias("counts"), F.expr("sum(count) AS created")
        )
    )
    return (
        bin_counts.selectExpr("*", f"explode(sequence(0, {num_bins + 1})) AS bin")
        .withColumn("n", F.expr("coalesce(counts[bin], 0)"))
        .select(
            "origin",
            "bin",
            F.expr(f"if(bin > 0, (bin - 1) * {bin_width}, NULL) AS lower_seconds"),
            "n",
            percent(
                F.sum("n").over(Window.partitionBy("origin").orderBy("bin")), "created"
            ).alias("cumulative_pct"),
        )
    )


def compute_latency_percentiles(
    attempts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank latency percentiles of created attempts, per day and origin.

    Ranks come from running counts over the distinct latencies, so no group's values are collected.
    """
    group_key = ["day", "origin"]
    latency_counts = checkpoint(
        attempts.where("is_created")
        .groupBy(ns_to_day("start_ns").alias("day"), "origin", "attempt")
        .count()
    )
    group_sizes = latency_counts.groupBy(*group_key).agg(F.sum("count").alias("n"))
    return (
        with_running_aggregates(
            latency_counts,
            group_key,
            "attempt",
            floor_div("attempt", _SECONDS_PER_CHUNK),
            below=total("count"),
        )
        .join(group_sizes, group_key)
        .groupBy(*group_key, "n")
        .agg(
            *(
                F.expr(f"max(attempt) FILTER (WHERE below * 100 < n * {pct}) AS p{pct}")
                for pct in percentiles
            ),
            F.max("attempt").alias("slowest"),
        )
    )


def rank_sellers_by_failures(attempts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` sellers by failed attempts, with their share of the day's failures."""
    seller_counts = checkpoint(
        attempts.groupBy(ns_to_day("start_ns").alias("day"), "company_id")
        .agg(*map(F.expr, _COUNT_EXPRS))
        .where("failed > 0")
    )
    daily_totals = seller_counts.groupBy("day").agg(F.sum("failed").alias("day_failed"))
    rank_window = Window.partitionBy("day").orderBy(F.desc("failed"), "company_id")
    return (
        seller_counts.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(daily_totals, "day")
        .select(
            "day",
            F.col("place").cast("bigint"),
            "company_id",
            "attempts",
            "failed",
            percent("failed", "attempts").alias("failure_pct"),
            percent("failed", "day_failed").alias("day_share_pct"),
        )
    )


def attribute_incidents(attempts: DataFrame, threshold_pct: float = 50) -> DataFrame:
    """Return the top origin, country and seller by failures for each hour with a failure rate above ``threshold_pct``."""
    unpivot_expr = "stack(3, 'origin', origin, 'country', country, 'seller', string(company_id)) AS (dimension, member)"
    return (
        attempts.select(
            bucket_start_ns("start_ns", HOUR).alias("bucket"),
            "is_created",
            F.expr(unpivot_expr),
        )
        .groupBy("bucket", "dimension", "member")
        .agg(*map(F.expr, _COUNT_EXPRS))
        .groupBy("bucket", "dimension")
        .agg(
            F.expr("min(struct(-failed, member, attempts, failed)) AS worst"),
            F.expr("sum(attempts) AS hour_attempts"),
            F.expr("sum(failed) AS hour_failed"),
        )
        .where(F.col("hour_failed") * 100 > F.col("hour_attempts") * threshold_pct)
        .select(
            "bucket",
            "dimension",
            "worst.member",
            "worst.attempts",
            "worst.failed",
            percent("worst.failed", "hour_failed").alias("share_pct"),
        )
    )

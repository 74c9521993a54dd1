"""Point-in-time health gauges. ``series`` computes them for every time step of a period.

``unique_sellers``       distinct sellers since midnight
``avg_attempt``          mean attempt latency over all history, zeros included
``stddev_attempt``       population standard deviation of attempt latency
``upper_bound_attempt``  the mean plus three standard deviations
``failure_rate``         percentage of the last minute's attempts that did not create an item
``created_items``        distinct created items in the last minute, per market segment
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import health
from shelfwatch.functions.clock import DAY, MINUTE, SECOND, to_epoch_ns, ns_to_timestamp
from shelfwatch.functions.columns import percent
from shelfwatch.functions.market import SEGMENTS, market_segment
from shelfwatch.operators.keyed import union_by_name

GAUGE_STEP = 10 * SECOND
DEFAULT_LOOKBACK = MINUTE
UNLABELLED_GAUGES = ("unique_sellers", *health.LATENCY_GAUGES, "failure_rate")


def compute_gauges_at(
    uploads: DataFrame,
    attempts: DataFrame,
    as_of: datetime,
    lookback: int = DEFAULT_LOOKBACK,
    history: int | None = None,
) -> DataFrame:
    """Return one row with all gauges at ``as_of``, ignoring later uploads and attempts.

    ``lookback`` overrides the default one-minute window. ``history`` sets a trailing window for the
    seller and latency gauges. Both are in nanoseconds.
    """
    as_of_ns = to_epoch_ns(as_of)
    sellers_since, latency_since = (
        (as_of_ns - as_of_ns % DAY, 0)
        if history is None
        else (as_of_ns - history, as_of_ns - history)
    )
    seller_count = uploads.where(F.col("ts").between(sellers_since, as_of_ns)).agg(
        F.countDistinct("company_id")
    )
    attempt_gauges = (
        attempts.where(F.col("start_ns").between(latency_since, as_of_ns))
        .withColumn("recent", F.col("start_ns") >= as_of_ns - lookback)
        # Group recently created items by id; all other attempts share a single null-keyed group.
        .groupBy(
            F.when(F.expr("recent AND is_created"), market_segment("country")).alias(
                "segment"
            ),
            F.expr("if(recent AND is_created, item_id, NULL)"),
        )
        .agg(
            *health.time_sum_aggs(),
            F.expr("count_if(recent) AS attempts"),
            F.expr("count_if(recent AND NOT is_created) AS failed"),
        )
        .agg(
            *health.pooled_latency_aggs(),
            percent(F.sum("failed"), F.sum("attempts")).alias("failure_rate"),
            *health.segment_count_aggs(),
        )
    )
    return attempt_gauges.select(
        ns_to_timestamp(F.lit(as_of_ns)).alias("eval_ts"),
        seller_count.scalar().alias("unique_sellers"),
        "*",
    )


def unpivot_gauges(gauges: DataFrame) -> DataFrame:
    """Unpivot gauge rows into a labelled time series: ``eval_ts``, ``metric``, ``segment``, ``value``."""
    samples = [
        *(f"('{name}', string(NULL), double({name}))" for name in UNLABELLED_GAUGES),
        *(
            f"('created_items', '{segment}', double({name}))"
            for segment, name in health.SEGMENT_COLUMNS.items()
        ),
    ]
    return gauges.selectExpr(
        "eval_ts", f"inline(array({', '.join(samples)})) AS (metric, segment, value)"
    )


def summarize_segments(attempts: DataFrame) -> DataFrame:
    """Summarize the volume, failure rate and latency of all attempts, with one row per market segment."""
    created_item = F.expr("if(is_created, item_id, NULL) AS created_item")
    item_totals = attempts.groupBy(
        market_segment("country").alias("segment"), created_item
    ).agg(*health.time_sum_aggs())
    all_segments = attempts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(SEGMENTS))).alias("segment")
    )
    failed_count = F.expr(
        "coalesce(sum(started) FILTER (WHERE created_item IS NULL), 0)"
    )
    return (
        union_by_name(item_totals, all_segments)
        .groupBy("segment")
        .agg(
            F.expr("coalesce(sum(started), 0) AS attempts"),
            F.expr("count(created_item) AS created_items"),
            percent(failed_count, F.sum("started")).alias("failure_rate"),
            *health.pooled_latency_aggs(),
        )
    )

"""Approximate aggregates using bounded-size sketches, for when exact state is too expensive."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clock import SECOND, ns_to_day, ns_to_month

# HyperLogLog precisions: the relative error is about 0.4% with 2**16 registers and 0.8% with 2**14.
DAILY_PRECISION = 16
SELLER_PRECISION = 14
# The relative error of quantile ranks is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
# This many counters keeps the frequency error below 0.04% of the total row count.
MAX_TRACKED_IDS = 10_000

SELLER_SKETCH_KEY = ("company_id", "month", "country", "measure", "entry")

# Sketches for a few very large groups are merged in two stages, so no task receives one from every input task.
_NUM_MERGE_BUCKETS = 64


def daily_sketches(uploads: DataFrame) -> DataFrame:
    """Compute the upload count and HyperLogLog sketches of sellers and items for each day."""
    return (
        uploads.groupBy(ns_to_day("ts").alias("day"), _merge_bucket())
        .agg(
            F.count("*").alias("uploads"),
            F.hll_sketch_agg("company_id", DAILY_PRECISION).alias("sellers"),
            F.hll_sketch_agg("item_id", DAILY_PRECISION).alias("items"),
        )
        .groupBy("day")
        .agg(
            F.sum("uploads").alias("uploads"),
            *(F.hll_union_agg(name).alias(name) for name in ("sellers", "items")),
        )
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sellers and items per day, per month and overall, using only ``daily_sketches`` output."""
    periods_expr = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', date(NULL)) AS (grain, period_start)"
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("uploads").alias("uploads"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("sellers", "items")
            ),
        )
    )


def build_seller_sketches(tries: DataFrame) -> DataFrame:
    """Build item sketches per month, seller and country: one per origin, one per category and one for created items."""
    unpivot_expr = """stack(3,
        'origin', origin, item_id,
        'category', string(category_id), item_id,
        'created', '', if(is_created, item_id, NULL)
    ) AS (measure, entry, item_id)"""
    return (
        tries.groupBy(
            "company_id",
            ns_to_month("ts").alias("month"),
            "country",
            "origin",
            "category_id",
            "item_id",
        )
        .agg(F.bool_or("is_created").alias("is_created"))
        .selectExpr("company_id", "month", "country", unpivot_expr)
        .groupBy(*SELLER_SKETCH_KEY)
        .agg(F.hll_sketch_agg("item_id", SELLER_PRECISION).alias("items"))
    )


def merge_sketches(sketches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge the output of ``build_seller_sketches`` into one sketch per key, without double-counting items."""
    return sketches.groupBy(*key).agg(F.hll_union_agg("items").alias("items"))


def estimate_wait_quantiles(
    statuses: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the wait from a created try to its publication, per day and overall (null ``day``)."""
    fractions = [pct / 100 for pct in percentiles]
    return (
        statuses.where("is_created AND up_ts > 0")
        .select(
            ns_to_day("ts").alias("day"), F.expr(f"(up_ts - ts) / {SECOND} AS wait")
        )
        .rollup("day")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("wait", fractions, RANK_ACCURACY).alias("waits"),
        )
        .select(
            "day",
            "n",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "waits")).alias(
                "pct", "wait_seconds"
            ),
        )
        .select("day", "pct", "n", "wait_seconds")
    )


def find_heavy_hitters(deliveries: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find, in one pass, the sellers and items whose estimated share of all rows is at least ``min_share``.

    Allowing for sketch error, the default finds every id with at least 0.5% of the rows and none below 0.4%.
    """
    return (
        deliveries.selectExpr(
            "stack(2, 'seller', company_id, 'item', item_id) AS (kind, id)"
        )
        .groupBy("kind", _merge_bucket())
        .agg(
            F.expr("count(*) AS total_rows"),
            F.expr(f"approx_top_k_accumulate(id, {MAX_TRACKED_IDS}) AS sketch"),
        )
        .groupBy("kind")
        .agg(
            F.expr("sum(total_rows) AS total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_IDS}) AS sketch"),
        )
        .selectExpr(
            "kind",
            f"inline(approx_top_k_estimate(sketch, {ceil(2 / min_share)})) AS (id, estimated_rows)",
            "total_rows",
        )
        .where(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _NUM_MERGE_BUCKETS).alias("lane")

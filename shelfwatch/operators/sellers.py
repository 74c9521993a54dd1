"""Sellers and categories over time: growth, retention, scorecards and calendar totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.clock import ns_to_day, ns_to_month
from shelfwatch.functions.columns import percent, sum_columns
from shelfwatch.runtime import checkpoint

CALENDAR_KEY = ("grain", "bucket_start", "company_id")


def media_total() -> Column:
    """Return a row's total number of media files across all kinds."""
    return F.expr("aggregate(map_values(media), 0L, (total, files) -> total + files)")


def compute_monthly_change(uploads: DataFrame) -> DataFrame:
    """Compute each seller's month-over-month change in distinct items. A churned seller gets a -100% row."""
    monthly_counts = checkpoint(
        uploads.groupBy("company_id", ns_to_month("ts").alias("month")).agg(
            F.countDistinct("item_id").alias("n")
        )
    )
    return (
        monthly_counts.selectExpr(
            "company_id",
            "stack(2, month, n, 0L, add_months(month, 1), 0L, n) AS (month, items, previous_items)",
        )
        .where(F.col("month") <= monthly_counts.agg(F.max("month")).scalar())
        .groupBy("company_id", "month")
        .agg(
            F.expr("sum(items) AS items"),
            F.expr("sum(previous_items) AS previous_items"),
        )
        .withColumn(
            "change_pct", percent(F.expr("items - previous_items"), "previous_items")
        )
    )


def compute_cohort_retention(uploads: DataFrame) -> DataFrame:
    """Compute weekly seller retention, with cohorts defined by each seller's first active week."""
    week_start = F.trunc(ns_to_day("ts"), "week")
    return (
        uploads.select("company_id", week_start.alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("company_id")))
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS weeks_since"),
        )
        .agg(F.count("*").alias("active_sellers"))
        .withColumn(
            "cohort_size",
            F.max("active_sellers").over(Window.partitionBy("cohort_week")),
        )
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_sellers",
            percent("active_sellers", "cohort_size").alias("retained_pct"),
        )
    )


def rank_categories(tries: DataFrame) -> DataFrame:
    """Rank each month's categories by the number of distinct items in the paired ``tries``."""
    listings = tries.groupBy(
        ns_to_month("ts").alias("month"), "category_id", "company_id", "item_id"
    ).agg(
        F.expr("count(*) AS tries"),
        F.expr("count_if(NOT is_created) AS failed"),
        F.sum(media_total()).alias("files"),
    )
    # Emit two rows per listing: one keyed by item, which holds the measures, and one keyed by seller.
    grouping_sets_expr = """stack(2,
        item_id, bigint(NULL), tries, failed, files,
        bigint(NULL), company_id, 0L, 0L, 0L
    ) AS (item_id, company_id, tries, failed, files)"""
    return (
        listings.selectExpr("month", "category_id", grouping_sets_expr)
        .groupBy("month", "category_id", "item_id", "company_id")
        .agg(*sum_columns("tries", "failed", "files"))
        .groupBy("month", "category_id")
        .agg(
            F.expr("sum(tries) AS tries"),
            F.expr("count(item_id) AS items"),
            F.expr("count(company_id) AS sellers"),
            F.expr("count_if(failed < tries) AS created_items"),
            percent(F.sum("failed"), F.sum("tries")).alias("failure_pct"),
            F.expr("sum(files) AS media_total"),
        )
        # Each window partition has only one row per category, regardless of the number of tries.
        .withColumn(
            "place",
            F.rank()
            .over(Window.partitionBy("month").orderBy(F.desc("items")))
            .cast("bigint"),
        )
    )


def calendar_totals(days: DataFrame) -> DataFrame:
    """Roll up ``tries`` and ``files`` per item, day and outcome to seller totals per calendar day and month."""
    periods_expr = (
        "stack(2, 'day', day, 'month', trunc(day, 'month')) AS (grain, bucket_start)"
    )
    return (
        days.selectExpr("*", periods_expr)
        .groupBy(*CALENDAR_KEY)
        .agg(
            F.expr("sum(tries) AS events"),
            F.expr("sum(if(is_created, tries, 0)) AS created_events"),
            F.expr("count(DISTINCT item_id) AS items"),
            F.expr("sum(files) AS media_total"),
        )
    )

"""Listing and seller queries: retries, backlog, growth, categories and media."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import media, retries, sellers
from shelfwatch.operators.activity import join_uploads_to_statuses
from shelfwatch.sources.inputs import Inputs


def retry_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each item's tries into retry cycles ending at publication, so a re-upload is timed separately."""
    return retries.build_retry_cycles(Inputs(spark, data_dir).events())


def success_by_try(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retry funnel: outcomes by origin and try number."""
    return retries.build_retry_funnel(Inputs(spark, data_dir).events())


def stuck_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items still unpublished as of the feed's latest event, with their wait times."""
    reader = Inputs(spark, data_dir)
    return retries.find_pending_items(
        reader.events(), reader.read("upload_events").agg(F.max("ts_ns"))
    )


def backlog_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings uploaded but not yet published at the end of each hour."""
    return retries.backlog(Inputs(spark, data_dir).events())


def item_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each item's seller, category and country."""
    return retries.build_attribute_history(Inputs(spark, data_dir).uploads())


def seller_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in item count per seller, including churned sellers."""
    return sellers.compute_monthly_change(Inputs(spark, data_dir).uploads())


def seller_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly seller retention, with cohorts defined by the week of first upload."""
    return sellers.compute_cohort_retention(Inputs(spark, data_dir).uploads())


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by item count per month, with seller count, failure rate and media volume."""
    reader = Inputs(spark, data_dir)
    return sellers.rank_categories(
        join_uploads_to_statuses(reader.uploads(), reader.statuses())
    )


def media_host_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage counts and the upload failure rate for each media host."""
    return media.compute_host_failures(Inputs(spark, data_dir).events())


def shared_media_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings connected by shared media URLs to find duplicates and relistings, including across sellers."""
    return media.group_items_by_shared_urls(Inputs(spark, data_dir).uploads())

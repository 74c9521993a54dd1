"""Approximate queries (distinct count, quantile and frequency sketches) and ML models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.clock import to_epoch_ns
from shelfwatch.models import clusters, delay, forecast, success
from shelfwatch.operators import sketches
from shelfwatch.operators.activity import join_uploads_to_statuses
from shelfwatch.plans.common import CUTOFF
from shelfwatch.runtime import checkpoint, new_scratch_path, stage
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.table import TableSpec
from shelfwatch.sources.warehouse import Warehouse, partition_by_date_month

DAILY_SKETCHES = TableSpec(
    "daily_sketches", "day date, uploads bigint, sellers binary, items binary", ("day",)
)

MONTHLY_SKETCHES = TableSpec(
    "monthly_sketches",
    "month date, company_id bigint, country string, measure string, entry string, items binary",
    sketches.SELLER_SKETCH_KEY,
    partition_by_date_month("month"),
    sketches.merge_sketches,
)


def approx_unique_sellers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write compact daily sketches and merge them to estimate distinct sellers and items over longer periods."""
    sketches_df = sketches.daily_sketches(Inputs(spark, data_dir).uploads())
    return sketches.estimate_distinct_by_period(
        Warehouse(spark, output).publish(DAILY_SKETCHES, sketches_df)
    )


def approx_monthly_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly HLL sketches per seller and estimate item counts. Sketch size is bounded regardless of volume."""
    reader = Inputs(spark, data_dir)
    sketches_df = sketches.build_seller_sketches(
        join_uploads_to_statuses(reader.uploads(), reader.statuses())
    )
    return (
        Warehouse(spark, output)
        .publish(MONTHLY_SKETCHES, sketches_df)
        .withColumn("items", F.hll_sketch_estimate("items"))
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall percentiles of the latency from a successful try to publication."""
    return sketches.estimate_wait_quantiles(Inputs(spark, data_dir).statuses())


def approx_heavy_uploaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers and items that account for at least 0.5% of raw upload records."""
    return sketches.find_heavy_hitters(Inputs(spark, data_dir).read("item_uploads"))


def upload_success_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train a publication success model on tries before ``cutoff``, save it to ``output`` and score the rest."""
    features_df = stage(success.with_traits(Inputs(spark, data_dir).events()))
    is_train = F.col("ts_ns") < to_epoch_ns(cutoff)
    model_path = output or new_scratch_path(spark, "model")
    success.train(features_df.where(is_train), model_path)
    return success.score(features_df.where(~is_train), model_path)


def publish_delay_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train a publication delay model on tries before ``cutoff``, save it to ``output`` and score the rest."""
    features_df = delay.extract_features(Inputs(spark, data_dir).events())
    is_train = F.col("ts_ns") < to_epoch_ns(cutoff)
    model_path = output or new_scratch_path(spark, "model")
    delay.train(features_df.where(is_train), model_path)
    return delay.score(features_df.where(~is_train), model_path)


def seller_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers into four clusters by volume, success rate, API usage and media usage."""
    return clusters.with_clusters(
        clusters.build_seller_profiles(Inputs(spark, data_dir).events())
    )


def upload_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly upload counts for the week starting at ``cutoff``."""
    hourly_counts_df = checkpoint(
        forecast.hourly_counts(Inputs(spark, data_dir).uploads())
    )
    return forecast.predict(
        forecast.fit(hourly_counts_df, cutoff), hourly_counts_df, cutoff
    )

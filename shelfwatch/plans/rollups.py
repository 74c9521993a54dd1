"""Queries that build the seller statistics and the change log, and roll them up to coarser grains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.clock import ns_to_day
from shelfwatch.functions.market import market_segment
from shelfwatch.jobs import rollups
from shelfwatch.operators import change_log
from shelfwatch.operators.seller_stats import (
    finalize_state,
    merge_finalized,
    build_monthly_state_from_facts,
    compute_statistics,
)
from shelfwatch.plans.common import build_monthly_warehouse
from shelfwatch.runtime import stage
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.warehouse import MONTHLY, Warehouse


def monthly_seller_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mergeable monthly state, and return item, media and latency statistics per seller and country."""
    return compute_statistics(
        finalize_state(build_monthly_warehouse(spark, data_dir, output)[MONTHLY].read())
    ).drop("observations")


def long_term_seller_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Finalize the stored monthly state into the compact long-term table, and return its statistics."""
    return compute_statistics(
        rollups.build_long_term(build_monthly_warehouse(spark, data_dir, output))
    ).drop("yyyymm")


def yearly_seller_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up the long-term table by seller and year, counting each item once per month and country."""
    long_term_df = rollups.build_long_term(
        build_monthly_warehouse(spark, data_dir, output)
    )
    return compute_statistics(
        merge_finalized(
            long_term_df.withColumn("year", F.year(ns_to_day("ts"))),
            ["year", "company_id"],
        )
    )


def market_rollup_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up the stored monthly state by market segment, counting each item once."""
    state_df = build_monthly_warehouse(spark, data_dir, output)[MONTHLY].read()
    return compute_statistics(
        finalize_state(
            state_df.withColumn("segment", market_segment("country")), ["segment"]
        )
    )


def seller_month_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up the stored monthly state by seller and month across all countries, counting each item once."""
    return compute_statistics(
        finalize_state(
            build_monthly_warehouse(spark, data_dir, output)[MONTHLY].read(),
            ["ts", "company_id"],
        )
    )


def monthly_stats_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly statistics that reproduce the bugs in legacy reports, for migration validation.

    In addition to the bugs described in ``build_monthly_state``, ``first_time`` is always 0 or 1.
    """
    inputs = Inputs(spark, data_dir)
    state_df = stage(
        build_monthly_state_from_facts(inputs.uploads(), inputs.statuses(), legacy=True)
    )
    return (
        compute_statistics(finalize_state(state_df))
        .drop("observations")
        .withColumn("first_time", F.least("first_time", F.lit(1)))
    )


def daily_change_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the change log, and return daily total, published and failed item counts per seller and origin."""
    return change_log.build_daily_count_maps(_store_change_log(spark, data_dir, output))


def change_log_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up the stored change log by month. An item with tries on several days is counted once."""
    return change_log.count_monthly_items(_store_change_log(spark, data_dir, output))


def _store_change_log(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return rollups.build_change_log(
        Warehouse(spark, output), inputs.uploads(), inputs.statuses()
    )

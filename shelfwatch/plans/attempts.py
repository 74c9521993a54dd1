"""Queries that compute attempt durations and maintain the attempts table."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.clock import SECOND
from shelfwatch.jobs import console, facts, refresh, rollups
from shelfwatch.operators.attempts import ATTEMPT_COLUMNS, compute_attempt_times
from shelfwatch.runtime import run_concurrently
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.warehouse import Warehouse

PREVIEW = f"""
    SELECT {", ".join(ATTEMPT_COLUMNS)} FROM attempts
    ORDER BY item_id, date_create, company_id, origin, country
    LIMIT 10
"""


def attempt_times(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each listing's first-seen time, publication status and time to publication in seconds."""
    reader = Inputs(spark, data_dir)
    return rollups.build_attempts(
        Warehouse(spark, output), reader.uploads(), reader.statuses()
    ).select(*ATTEMPT_COLUMNS)


def attempt_times_first_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempt times using each item's earliest status as the outcome, to identify first-try successes."""
    reader = Inputs(spark, data_dir)
    return compute_attempt_times(
        reader.uploads(), reader.statuses(), outcome="first"
    ).select(*ATTEMPT_COLUMNS)


def attempt_times_by_block(
    spark: SparkSession, data_dir: str, block_seconds: int = 10
) -> DataFrame:
    """Compute attempt times per ``block_seconds`` tumbling window, so a later retry is timed from its own start."""
    reader = Inputs(spark, data_dir)
    return compute_attempt_times(
        reader.uploads(), reader.statuses(), block=block_seconds * SECOND
    ).select("block_start", *ATTEMPT_COLUMNS)


def incremental_attempt_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact and attempts tables, upsert the event feed and return the attempts that changed."""
    reader = Inputs(spark, data_dir)
    return refresh.merge_events(
        _build_warehouse(reader, output), reader.read("upload_events")
    )


def sql_table_preview(
    spark: SparkSession, data_dir: str, output: str | None = None, sql: str = PREVIEW
) -> DataFrame:
    """Write the fact and attempts tables and run ``sql`` on them. The default returns the first ten attempts."""
    return console.run_sql(
        _build_warehouse(Inputs(spark, data_dir), output), sql, with_reports=False
    )


def _build_warehouse(reader: Inputs, output: str | None) -> Warehouse:
    warehouse = Warehouse(reader.spark, output)
    fact_dfs = reader.uploads(), reader.statuses()
    run_concurrently(
        reader.spark,
        lambda: facts.store(warehouse, *fact_dfs),
        lambda: rollups.build_attempts(warehouse, *fact_dfs),
    )
    return warehouse

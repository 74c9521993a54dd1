"""Queries that load, compact, scan and apply retention to the warehouse tables.

Each query writes its tables as plain partitioned Parquet to ``<output>/<table>``.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.clock import to_epoch_ns, ns_to_timestamp
from shelfwatch.jobs import facts, refresh, retention, rollups
from shelfwatch.operators import balance
from shelfwatch.operators.facts import ARRIVAL_COLUMNS, TRY_KEY, get_latest_facts
from shelfwatch.operators.keyed import latest, latest_counted, union_by_name
from shelfwatch.plans.common import AS_OF, CUTOFF, build_monthly_warehouse
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.schemas import INPUT_SCHEMAS
from shelfwatch.sources.table import TableSpec
from shelfwatch.sources.warehouse import (
    ATTEMPTS,
    ITEM_STATS,
    STATUSES,
    UPLOADS,
    Warehouse,
    partition_by_month,
    read_between,
)

COMPACTED_UPLOADS = TableSpec(
    "compacted_uploads",
    f"{INPUT_SCHEMAS['item_uploads']}, versions bigint",
    TRY_KEY,
    partition_by_month("ts"),
    partial(latest_counted, count="versions"),
)

SCAN_START = datetime(2025, 1, 31, 18, tzinfo=UTC)
SCAN_END = datetime(2025, 2, 3, tzinfo=UTC)


def store_item_attributes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the upload table from typed events, overwriting only the month partitions present in the input."""
    uploads_table = Warehouse(spark, output)[UPLOADS]
    uploads_table.replace_partitions(
        get_latest_facts(Inputs(spark, data_dir).read("upload_events"))
    )
    return uploads_table.read_plain().drop(*ARRIVAL_COLUMNS)


def store_item_statuses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Backfill the status table from the events received before ``cutoff``, then upsert the rest."""
    events_df = Inputs(spark, data_dir).read("upload_events")
    statuses_table = Warehouse(spark, output)[STATUSES]
    backfill_df, incremental_df = _split_at_cutoff(events_df, "received_at", cutoff)
    statuses_table.merge(get_latest_facts(backfill_df))
    statuses_table.merge(get_latest_facts(incremental_df))
    return statuses_table.read_plain().drop(*ARRIVAL_COLUMNS)


def status_range_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime = SCAN_START,
    end: datetime = SCAN_END,
) -> DataFrame:
    """Write the statuses partitioned by day, and read the range ``[start, end)`` with partition pruning."""
    statuses_table = Warehouse(spark, output)[STATUSES]
    statuses_table.replace_partitions(
        get_latest_facts(Inputs(spark, data_dir).read("item_statuses"))
    )
    in_range_df = read_between(statuses_table, to_epoch_ns(start), to_epoch_ns(end) - 1)
    return in_range_df.select(
        "item_id",
        "ts",
        ns_to_timestamp("ts").alias("event_time"),
        "is_created",
        "up_ts",
    )


def compact_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the uploads to one row per try, recording the number of source rows in ``versions``."""
    uploads_df = (
        Inputs(spark, data_dir).read("item_uploads").withColumn("versions", F.lit(1))
    )
    return Warehouse(spark, output).publish(
        COMPACTED_UPLOADS, COMPACTED_UPLOADS.combine(uploads_df, TRY_KEY)
    )


def item_stat_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Load the statistics written before ``cutoff``, upsert the rest, and return each item's change type."""
    warehouse = Warehouse(spark, output)
    backfill_df, incremental_df = _split_at_cutoff(
        Inputs(spark, data_dir).read("item_stat_writes"), "written_at", cutoff
    )
    warehouse[ITEM_STATS].merge(latest(backfill_df, ITEM_STATS.key))
    return refresh.upsert_item_stats(warehouse, incremental_df)


def fact_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the facts, expire those at least a day old at ``as_of``, and count the rows removed per day."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    facts.store(warehouse, inputs.uploads(), inputs.statuses())
    return retention.expire_facts(warehouse, as_of)


def rollup_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the seller statistics, then expire monthly rows after a month and long-term rows after a year."""
    warehouse = build_monthly_warehouse(spark, data_dir, output)
    rollups.build_long_term(warehouse)
    return retention.expire_rollups(warehouse, as_of)


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows and distinct keys per storage partition, to show skew and compaction savings."""
    inputs = Inputs(spark, data_dir)
    table_specs = {
        "item_uploads": UPLOADS,
        "item_statuses": STATUSES,
        "item_stat_writes": ITEM_STATS,
    }
    partition_stats = (
        balance.compute_partition_stats(
            inputs.read(name), name, spec.partitioning.value(), spec.key
        )
        for name, spec in table_specs.items()
    )
    return balance.with_skew_metrics(union_by_name(*partition_stats))


def attempt_file_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the attempts table, and return skew metrics and the item range of each data file."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    rollups.build_attempts(warehouse, inputs.uploads(), inputs.statuses())
    return balance.with_skew_metrics(
        balance.compute_file_stats(warehouse[ATTEMPTS].read_plain(), ATTEMPTS.name)
    )


def _split_at_cutoff(
    rows: DataFrame, timestamp_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col(timestamp_col) < ns_to_timestamp(
        F.lit(to_epoch_ns(cutoff))
    )
    return rows.where(is_before_cutoff), rows.where(~is_before_cutoff)

"""Retention jobs. Rows never expire automatically: every job takes the reference time as a parameter.

These jobs are for warehouses populated by batch jobs or plain ingestion. A stream that corrects rollups
needs a summary of the expiring facts, so it handles expiry itself; see ``streaming.expiry``.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clock import (
    DAY,
    epoch_ns_to_date,
    ns_to_day,
    ns_to_month,
    to_epoch_ns,
)
from shelfwatch.operators.keyed import union_by_name
from shelfwatch.runtime import checkpoint, run_concurrently
from shelfwatch.sources.table import Table
from shelfwatch.sources.warehouse import (
    LONG_TERM,
    MONTHLY,
    STATUSES,
    UPLOADS,
    Warehouse,
    get_partition_value,
)

FACT_RETENTION_NS = DAY
# Retention period of a rollup row in calendar months, counted from the start of its month.
ROLLUP_RETENTION_MONTHS = {MONTHLY: 1, LONG_TERM: 12}

_EXPIRY_WATERMARK_KEY = "facts_expired_through"


def require_full_history(warehouse: Warehouse) -> None:
    """Raise if any facts have expired, since rebuilding rollups would then silently lose history."""
    if (watermark := warehouse.mark(_EXPIRY_WATERMARK_KEY).read()) is not None:
        raise ValueError(
            f"the facts in {warehouse.root} have expired through {epoch_ns_to_date(watermark)}, so its rollups can't be rebuilt;"
            " use a new warehouse, or a stream with keep_days, which maintains rollups while facts expire"
        )


def remove_facts_through(warehouse: Warehouse, last_ns: int) -> None:
    """Advance the expiry watermark to ``last_ns``, then remove uploads and statuses at or before that time."""
    warehouse.mark(_EXPIRY_WATERMARK_KEY).advance(last_ns)
    run_concurrently(
        warehouse.spark,
        *(
            partial(expire_through, warehouse[spec], last_ns)
            for spec in (UPLOADS, STATUSES)
        ),
    )


def expire_through(table: Table, last_ns: int) -> None:
    """Remove the rows whose ``ts`` is at or before ``last_ns``.

    Older partitions are dropped without being read. The cutoff partition is rewritten only if it has expired rows.
    """
    cutoff_partition = get_partition_value(table.spec, last_ns)
    table.drop_partitions(
        partition for partition in table.partitions() if partition < cutoff_partition
    )
    cutoff_df = table.read([cutoff_partition])
    if not cutoff_df.where(F.col("ts") <= last_ns).isEmpty():
        table.replace_partitions(
            cutoff_df.where(F.col("ts") > last_ns), [cutoff_partition]
        )


def expire_months(table: Table, now_ns: int, months: int) -> None:
    """Drop the monthly partitions that started at least ``months`` calendar months before ``now_ns``."""
    today = epoch_ns_to_date(now_ns)
    age_months = {
        month: (today.year - month // 100) * 12 + today.month - month % 100
        for month in table.partitions()
    }
    table.drop_partitions(month for month in age_months if age_months[month] >= months)


def expire_facts(
    warehouse: Warehouse, as_of: datetime, lifetime: int = FACT_RETENTION_NS
) -> DataFrame:
    """Remove uploads and statuses at least ``lifetime`` nanoseconds old, and return row counts per table and day."""
    tables = {"item_uploads": warehouse[UPLOADS], "item_statuses": warehouse[STATUSES]}
    remove_expired = partial(
        remove_facts_through, warehouse, to_epoch_ns(as_of) - lifetime
    )
    report = _remove_with_row_counts(
        tables, ns_to_day("ts").alias("day"), remove_expired
    )
    return report.withColumn("rows_removed", F.expr("rows_before - rows_kept"))


def expire_rollups(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Remove monthly and long-term rows past their retention period, and return row counts per table and month."""

    def remove_expired() -> None:
        for spec, months in ROLLUP_RETENTION_MONTHS.items():
            expire_months(warehouse[spec], to_epoch_ns(as_of), months)

    tables = {spec.name: warehouse[spec] for spec in ROLLUP_RETENTION_MONTHS}
    return _remove_with_row_counts(
        tables,
        ns_to_month("ts").alias("month"),
        remove_expired,
        lambda df: df.select(*LONG_TERM.key).distinct(),
    )


def _remove_with_row_counts(
    tables: Mapping[str, Table],
    period: Column,
    remove_expired: Callable[[], None],
    rows_to_count: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Call ``remove_expired`` and return each table's row counts per period, before and after."""

    def count_rows(count_col: str) -> DataFrame:
        df = union_by_name(
            *(
                rows_to_count(table.read()).select(
                    F.lit(name).alias("table_name"), period
                )
                for name, table in tables.items()
            )
        )
        return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))

    counts_before = checkpoint(count_rows("rows_before"))
    remove_expired()
    return counts_before.join(
        count_rows("rows_kept"), counts_before.columns[:2], "left"
    ).fillna(0, "rows_kept")

"""Ad hoc SQL over a warehouse."""

from pyspark.sql import DataFrame

from shelfwatch.operators import change_log, seller_stats
from shelfwatch.sources.warehouse import (
    CHANGE_LOG,
    LONG_TERM,
    MONITOR_TABLES,
    MONTHLY,
    REPORT_TABLES,
    Warehouse,
)


def register_tables(warehouse: Warehouse) -> None:
    """Register each table as a temporary view of the same name. Tables that were never written are empty."""
    for spec in (*MONITOR_TABLES, *REPORT_TABLES):
        warehouse[spec].read().createOrReplaceTempView(spec.name)


def register_reports(warehouse: Warehouse) -> None:
    """Register views of the finalized rollup values, since the tables store mergeable aggregation state."""
    reports = {
        "monthly_stats": seller_stats.compute_statistics(
            seller_stats.finalize_state(warehouse[MONTHLY].read())
        ),
        "long_term_stats": seller_stats.compute_statistics(warehouse[LONG_TERM].read()),
        "daily_changes": change_log.build_daily_count_maps(
            warehouse[CHANGE_LOG].read()
        ),
    }
    for name, df in reports.items():
        df.createOrReplaceTempView(name)


def run_sql(warehouse: Warehouse, query: str, with_reports: bool = True) -> DataFrame:
    """Run a Spark SQL query against the current warehouse tables."""
    register_tables(warehouse)
    if with_reports:
        register_reports(warehouse)
    return warehouse.spark.sql(query)

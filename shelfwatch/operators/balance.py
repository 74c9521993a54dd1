"""Data skew statistics for storage partitions and files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import percent


def compute_partition_stats(
    df: DataFrame, table_name: str, partition_expr: Column, key: Sequence[str]
) -> DataFrame:
    """Count the rows and distinct keys in each partition of a table."""
    return (
        df.groupBy(*key)
        .count()
        .groupBy(partition_expr.cast("bigint").alias("partition_no"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("key_count"))
        .select(F.lit(table_name).alias("table_name"), "*")
    )


def compute_file_stats(df: DataFrame, table_name: str) -> DataFrame:
    """Return the row count, size in bytes and ``item_id`` range of each file that ``df`` scans."""
    return (
        df.groupBy("_metadata.file_path", "_metadata.file_size")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(item_id) AS first_item"),
            F.expr("max(item_id) AS last_item"),
        )
        .select(F.lit(table_name).alias("table_name"), "*")
    )


def with_skew_metrics(counts: DataFrame) -> DataFrame:
    """Add each ``row_count``'s share of its table, and its ratio to the table's mean."""
    table_window = Window.partitionBy("table_name")
    return counts.withColumns(
        {
            "share_pct": percent("row_count", F.sum("row_count").over(table_window)),
            "skew": F.col("row_count") / F.avg("row_count").over(table_window),
        }
    )

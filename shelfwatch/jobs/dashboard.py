"""Precompute dashboard panels into one small table of data points, so that viewers never scan the fact tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clock import (
    DAY,
    HOUR,
    bucket_start_ns,
    to_epoch_ns,
    ns_to_timestamp,
)
from shelfwatch.functions.columns import sum_columns
from shelfwatch.functions.market import market_segment
from shelfwatch.operators import change_log, charts, control, gauges, seller_stats
from shelfwatch.operators.attempts import compute_attempt_times
from shelfwatch.operators.keyed import skew_safe_lookup, build_key_filter, union_by_name
from shelfwatch.runtime import staged, run_concurrently
from shelfwatch.sources.warehouse import (
    ATTEMPTS,
    CHANGE_LOG,
    LONG_TERM,
    PANELS,
    STATUSES,
    UPLOADS,
    Warehouse,
)


def refresh_dashboard(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Recompute every panel from the stored tables and publish them together.

    ``gauges`` and the per-second ``last_hour`` panel only use data up to ``as_of``. The other
    panels cover the full history.
    """
    attempts = warehouse[ATTEMPTS].read()
    within_cutoff = F.col("ts") <= to_epoch_ns(as_of)
    # Only items with a status after as_of need their attempt times recomputed, from facts up to that cutoff.
    with staged(
        warehouse[STATUSES].read().where(~within_cutoff).select("item_id").distinct()
    ) as updated_items:
        item_filter = build_key_filter(updated_items, "item_id")
        facts = (
            warehouse[spec].read(narrow=lambda df: item_filter(df.where(within_cutoff)))
            for spec in (UPLOADS, STATUSES)
        )
        with staged(compute_attempt_times(*facts)) as recomputed:
            attempts_as_of = union_by_name(
                skew_safe_lookup(attempts, updated_items, ["item_id"], "left_anti"),
                recomputed,
            )
            warehouse[PANELS].overwrite(
                _build_panels(warehouse, attempts, attempts_as_of, as_of)
            )
    return warehouse[PANELS].read()


def _build_panels(
    warehouse: Warehouse,
    attempts: DataFrame,
    attempts_as_of: DataFrame,
    as_of: datetime,
) -> DataFrame:
    uploads = warehouse[UPLOADS].read()
    last_hour = attempts_as_of.where(
        F.col("start_ns").between(to_epoch_ns(as_of) - HOUR, to_epoch_ns(as_of))
    )
    builders = {
        "gauges": lambda: gauges.compute_gauges_at(
            uploads, attempts_as_of, as_of
        ).withColumnRenamed("eval_ts", "bucket"),
        "last_hour": lambda: charts.throughput(last_hour, [1]).drop("width_seconds"),
        "segments": lambda: gauges.summarize_segments(attempts).withColumnRenamed(
            "segment", "label"
        ),
        "throughput": lambda: charts.throughput(attempts, [3600]).drop("width_seconds"),
        "failure_control": lambda: control.build_failure_chart(attempts).drop("n"),
        "latency_control": lambda: control.build_latency_chart(attempts).drop("n"),
        "latency_histogram": lambda: _histogram(attempts),
        "failing_sellers": lambda: _failing_sellers(attempts),
        "active_sellers": lambda: _active_sellers(uploads),
        "try_outcomes": lambda: _try_outcomes(warehouse[STATUSES].read()),
        "items_by_origin": lambda: _items_by_origin(warehouse[CHANGE_LOG].read()),
        "months": lambda: _monthly_totals(warehouse[LONG_TERM].read()),
    }
    panel_dfs = run_concurrently(warehouse.spark, *builders.values())
    return union_by_name(*map(_unpivot_panel, builders, panel_dfs))


def _unpivot_panel(panel: str, rows: DataFrame) -> DataFrame:
    """Unpivot every column except ``bucket`` and ``label`` into a series."""
    id_columns = [name for name in ("bucket", "label") if name in rows.columns]
    numeric_df = rows.selectExpr(
        *id_columns,
        *(
            f"double({name}) AS {name}"
            for name in rows.columns
            if name not in id_columns
        ),
    )
    return numeric_df.unpivot(id_columns, None, "series", "value").withColumn(
        "panel", F.lit(panel)
    )


def _histogram(attempts: DataFrame) -> DataFrame:
    label = F.expr(
        "if(bin = 0, 'below 0 s', format_string('from %03d s', lower_seconds)) AS label"
    )
    return (
        charts.compute_latency_histogram(attempts)
        .groupBy(label)
        .agg(F.sum("n").alias("attempts"))
    )


def _failing_sellers(attempts: DataFrame) -> DataFrame:
    day_bucket = "timestamp_seconds(unix_date(day) * 86400L) AS bucket"
    return charts.rank_sellers_by_failures(attempts).selectExpr(
        day_bucket, "string(company_id) AS label", "failed", "failure_pct"
    )


def _active_sellers(uploads: DataFrame) -> DataFrame:
    return uploads.groupBy(bucket_start_ns("ts", DAY).alias("bucket")).agg(
        F.countDistinct("company_id").alias("sellers"), F.count("*").alias("uploads")
    )


def _try_outcomes(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy(bucket_start_ns("ts", DAY).alias("bucket")).agg(
        F.expr("count_if(is_created) AS created"),
        F.expr("count_if(NOT is_created) AS failed"),
    )


def _items_by_origin(state: DataFrame) -> DataFrame:
    return (
        change_log.count_daily_items(state)
        .groupBy(ns_to_timestamp("ts").alias("bucket"), F.col("origin").alias("label"))
        .agg(*sum_columns("items", "created_items", "tried_items"))
    )


def _monthly_totals(long_term: DataFrame) -> DataFrame:
    bucketed = long_term.withColumns(
        {"bucket": ns_to_timestamp("ts"), "label": market_segment("country")}
    )
    totals = seller_stats.compute_statistics(
        seller_stats.merge_finalized(bucketed, ["bucket", "label"])
    )
    return totals.selectExpr(
        "bucket",
        "label",
        "first_time AS created_items",
        "attempt_time_mean",
        "full_time_mean",
        "full_time_stddev",
    )

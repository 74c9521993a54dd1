"""Time series of gauges and counters.

Recomputing the gauges at each tick would scan the history once per tick. Instead, each attempt
and seller contributes to the few ticks that cover it, and running sums give the cumulative values.
After that step, the row count depends only on the time range, not on the event volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import health
from shelfwatch.functions.clock import DAY, HOUR, MINUTE, period_start
from shelfwatch.functions.columns import ceil_div, div, percent, sum_columns
from shelfwatch.functions.health import LATENCY_GAUGES, TIME_SUMS
from shelfwatch.functions.market import EVENT_TYPES, market_segment
from shelfwatch.operators.gauges import GAUGE_STEP, DEFAULT_LOOKBACK
from shelfwatch.operators.keyed import add_up, union_by_name
from shelfwatch.operators.running import total, with_running_aggregates
from shelfwatch.operators.ticks import (
    distinct_per_tick,
    explode_tick_range,
    explode_day_ticks,
    ticks_per_day,
    with_tick_range,
)
from shelfwatch.runtime import checkpoint, stage

_MAX_DAY_TASKS = 128
_CUMULATIVE_COLUMNS = (*TIME_SUMS, "new_sellers")
_WINDOWED_COLUMNS = ("attempts", "failed", "created_ru", "created_global")


def build_gauge_series(
    uploads: DataFrame, attempts: DataFrame, step: int = GAUGE_STEP
) -> DataFrame:
    """Compute the gauges at every tick of each day with an upload, using the attempts' final outcomes."""
    staged_attempts = stage(
        attempts.select("start_ns", "item_id", "country", "is_created", "attempt")
    )
    return accumulate_gauges(
        checkpoint(
            union_by_name(
                aggregate_attempts_by_tick(staged_attempts, step),
                count_new_sellers_by_tick(uploads, step),
            )
        ),
        step,
    )


def aggregate_attempts_by_tick(
    attempts: DataFrame, step: int = GAUGE_STEP, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Aggregate attempts into per-tick contributions, which are additive across different items.

    The time sums include an attempt only at its first tick; the other columns cover all
    attempts in the tick's window. ``attempts`` is read twice.
    """
    with_ticks = with_tick_range(attempts, "start_ns", step, lookback)
    created = with_ticks.where("is_created").withColumn(
        "segment", market_segment("country")
    )
    item_counts = (
        distinct_per_tick(created, ["segment", "item_id"])
        .groupBy("tick")
        .agg(*health.segment_count_aggs())
    )
    attempt_totals = (
        with_ticks.groupBy("first_tick", "last_tick")
        .agg(*health.time_sum_aggs(), F.expr("count_if(NOT is_created) AS failed"))
        .select("*", explode_tick_range())
        .selectExpr(
            "tick",
            *(f"if(tick = first_tick, {name}, NULL) AS {name}" for name in TIME_SUMS),
            "started AS attempts",
            "failed",
        )
    )
    return add_up(union_by_name(attempt_totals, item_counts), ["tick"])


def count_new_sellers_by_tick(uploads: DataFrame, step: int = GAUGE_STEP) -> DataFrame:
    """Count, for each tick, the sellers seen for the first time that day.

    A seller who first appears after the day's last tick is not counted, but still produces a
    zero-count row that marks the day as having uploads.
    """
    tick = ceil_div("first_ns", step)
    last_tick_of_day = (F.col("day_no") + 1) * ticks_per_day(step) - 1
    return (
        uploads.groupBy(div("ts", DAY).alias("day_no"), "company_id")
        .agg(F.min("ts").alias("first_ns"))
        .groupBy(F.least(tick, last_tick_of_day).alias("tick"))
        .agg(F.count_if(tick <= last_tick_of_day).alias("new_sellers"))
    )


def accumulate_gauges(contributions: DataFrame, step: int = GAUGE_STEP) -> DataFrame:
    """Compute the gauges at every tick, including empty ticks, of each day with a ``new_sellers`` value.

    ``contributions`` is the union of ``aggregate_attempts_by_tick`` and ``count_new_sellers_by_tick``, and is
    read twice. Each day starts from the totals of all preceding days, so days are accumulated in parallel.
    """
    daily_tick_count = ticks_per_day(step)
    with_day = contributions.selectExpr("*", f"tick div {daily_tick_count} AS day_no")
    return (
        _compute_intraday_totals(
            union_by_name(
                _compute_opening_totals(with_day, daily_tick_count), with_day
            ),
            daily_tick_count,
        )
        .select("*", *health.latency_columns())
        # Forward-fill ticks without contributions, setting their windowed columns to 0.
        .select("*", explode_tick_range())
        .withColumns(
            {
                name: F.expr(f"if(tick = first_tick, {name}, 0)")
                for name in _WINDOWED_COLUMNS
            }
        )
        .select(
            period_start("tick", step).alias("eval_ts"),
            F.expr("new_sellers AS unique_sellers"),
            *LATENCY_GAUGES,
            percent("failed", "attempts").alias("failure_rate"),
            "created_ru",
            "created_global",
        )
    )


def compact_contributions(
    contributions: DataFrame, cutoff_tick: int, step: int = GAUGE_STEP
) -> DataFrame:
    """Compact contributions through ``cutoff_tick`` into one row of totals, leaving later gauges unchanged."""
    day_start_tick = cutoff_tick - cutoff_tick % ticks_per_day(step)
    clamped = contributions.selectExpr(
        f"greatest(tick, {cutoff_tick}) AS tick",
        *TIME_SUMS,
        f"if(tick >= {day_start_tick}, new_sellers, 0) AS new_sellers",
        *(
            f"if(tick > {cutoff_tick}, {name}, 0) AS {name}"
            for name in _WINDOWED_COLUMNS
        ),
    )
    return add_up(clamped, ["tick"])


def compute_recent_gauges(
    contributions: DataFrame, step: int = GAUGE_STEP
) -> DataFrame:
    """Compute the trailing one-minute gauges from the output of ``aggregate_attempts_by_tick``."""
    return contributions.select(
        period_start("tick", step).alias("eval_ts"),
        "attempts",
        percent("failed", "attempts").alias("failure_rate"),
        "created_ru",
        "created_global",
    )


def compute_trailing_gauges(
    uploads: DataFrame, attempts: DataFrame, step: int = HOUR, lookback: int = DAY
) -> DataFrame:
    """Compute distinct sellers and latency over a trailing window, at every tick of each day with an upload."""
    seller_ranges = checkpoint(
        with_tick_range(uploads, "ts", step, lookback)
        .select("company_id", "first_tick", "last_tick", div("ts", DAY).alias("day_no"))
        .distinct()
    )
    tick_grid = (
        seller_ranges.select("day_no")
        .distinct()
        .select(explode_day_ticks("day_no", step), F.lit(True).alias("shown"))
    )
    seller_counts = (
        distinct_per_tick(seller_ranges, ["company_id"])
        .groupBy("tick")
        .agg(F.expr("count(*) AS unique_sellers"))
    )
    time_sums = (
        with_tick_range(attempts, "start_ns", step, lookback)
        .groupBy("first_tick", "last_tick")
        .agg(*health.time_sum_aggs())
        .select("*", F.expr("started AS attempts"), explode_tick_range())
    )
    return (
        union_by_name(tick_grid, seller_counts, time_sums)
        .groupBy(period_start("tick", step).alias("eval_ts"))
        .agg(
            F.bool_or("shown").alias("shown"),
            *sum_columns("unique_sellers", "attempts"),
            *health.pooled_latency_aggs(),
        )
        .where("shown")
        .drop("shown")
    )


def compare_live_and_final_failure_rates(
    attempts: DataFrame, step: int = GAUGE_STEP, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compare each tick's point-in-time failure rate with the final rate once all retries are known."""
    live_failures = F.expr("count_if(created_tick IS NULL OR created_tick > tick)")
    final_failures = F.expr("count_if(created_tick IS NULL)")
    return (
        with_tick_range(attempts, "start_ns", step, lookback)
        .select(
            ceil_div("created_ns", step).alias("created_tick"), explode_tick_range()
        )
        .groupBy(period_start("tick", step).alias("eval_ts"))
        .agg(
            F.count("*").alias("attempts"),
            percent(live_failures, F.count("*")).alias("live_failure_pct"),
            percent(final_failures, F.count("*")).alias("final_failure_pct"),
        )
    )


def count_events_by_type(events: DataFrame) -> DataFrame:
    """Count events per type and minute, with a running total per type. Unknown types count as OTHER."""
    event_type = F.when(F.col("event").isin(*EVENT_TYPES), F.col("event")).otherwise(
        "OTHER"
    )
    minute_counts = checkpoint(
        events.groupBy(
            event_type.alias("event_type"), div("ts_ns", MINUTE).alias("minute")
        ).count()
    )
    return with_running_aggregates(
        minute_counts,
        ["event_type"],
        "minute",
        div("minute", DAY // MINUTE),
        before=total("count"),
    ).select(
        "event_type",
        period_start("minute", MINUTE).alias("minute_start"),
        F.expr("count AS n"),
        F.expr("before + count AS total"),
    )


def _compute_opening_totals(
    contributions: DataFrame, daily_tick_count: int
) -> DataFrame:
    """Build a row at each day's first tick with the time sums of all preceding days and whether to output the day.

    The window is unpartitioned, but its input is only one row per day.
    """
    preceding_days = (
        "OVER (ORDER BY day_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        contributions.groupBy("day_no")
        .agg(*sum_columns(*TIME_SUMS), F.expr("count(new_sellers) AS shown"))
        .selectExpr(
            "day_no",
            f"day_no * {daily_tick_count} AS tick",
            "shown",
            *(f"sum({name}) {preceding_days} AS {name}" for name in TIME_SUMS),
        )
    )


def _compute_intraday_totals(
    contributions: DataFrame, daily_tick_count: int
) -> DataFrame:
    """Compute running totals at each tick with a contribution, valid from ``first_tick`` through ``last_tick``."""
    # Repartition explicitly, or Spark would size the partitions for these few rows rather than the exploded ticks.
    num_partitions = min(
        contributions.sparkSession.sparkContext.defaultParallelism, _MAX_DAY_TASKS
    )
    day_window = "PARTITION BY day_no ORDER BY tick"
    return (
        contributions.repartition(num_partitions, "day_no")
        .groupBy("day_no", "tick")
        .agg(*sum_columns(*_CUMULATIVE_COLUMNS, *_WINDOWED_COLUMNS, "shown"))
        .selectExpr(
            "tick AS first_tick",
            f"coalesce(lead(tick) OVER ({day_window}), (day_no + 1) * {daily_tick_count}) - 1 AS last_tick",
            *(
                f"sum({name}) OVER ({day_window} ROWS UNBOUNDED PRECEDING) AS {name}"
                for name in (*_CUMULATIVE_COLUMNS, "shown")
            ),
            *_WINDOWED_COLUMNS,
        )
        .where("shown > 0")
    )

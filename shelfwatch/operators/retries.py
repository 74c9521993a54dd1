"""Per-item event history: retry cycles, the retry funnel, the backlog and attribute versions.

A *cycle* is a sequence of tries that ends with a successful (created) try or with the item's last
try. An item that is resubmitted after publication starts a new cycle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.clock import DAY, HOUR, SECOND, period_start, ns_to_timestamp
from shelfwatch.functions.columns import div, collect_map, percent
from shelfwatch.functions.market import ERROR
from shelfwatch.operators.keyed import salted_join
from shelfwatch.operators.running import (
    RunningAggregate,
    last,
    running_streak,
    total,
    with_running_aggregates,
)
from shelfwatch.operators.ticks import explode_day_ticks
from shelfwatch.runtime import stage


def with_item_history(
    df: DataFrame, ts_col: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add aggregates over each item's preceding rows, ordered by ``ts_col`` (nanoseconds). ``df`` should be narrow."""
    return with_running_aggregates(df, ["item_id"], ts_col, **aggregates)


def build_retry_cycles(events: DataFrame) -> DataFrame:
    """Return one row per retry cycle in the current events, with its time to publication."""
    tries = events.select(
        "item_id", "ts_ns", "company_id", "event", "is_created", "up_ts"
    )
    with_cycle_counts = with_item_history(
        tries, "ts_ns", finished=total(F.col("is_created").cast("int"))
    )
    return with_cycle_counts.groupBy("item_id", F.expr("finished + 1 AS cycle_no")).agg(
        F.expr("min_by(company_id, ts_ns) AS company_id"),
        F.expr("min(ts_ns) AS first_ts"),
        F.expr("max(ts_ns) AS last_ts"),
        F.expr("count(*) AS tries"),
        F.expr(f"count_if(event = '{ERROR}') AS errors"),
        F.expr("bool_or(is_created) AS is_created"),
        F.expr(
            f"(max(up_ts) FILTER (WHERE is_created AND up_ts > 0) - min(ts_ns)) / {SECOND} AS publish_seconds"
        ),
    )


def build_retry_funnel(events: DataFrame) -> DataFrame:
    """Count successful, retried and abandoned tries by origin and position in the cycle.

    Each retry emits an extra row attributing its delay to the previous try, so history is scanned in one direction only.
    """
    with_history = with_item_history(
        events.select("item_id", "ts_ns", "origin", "is_created"),
        "ts_ns",
        failures=running_streak(~F.col("is_created")),
        previous_ts=last("ts_ns"),
        previous_origin=last("origin"),
    )
    unpivot_expr = """stack(2,
        origin, failures + 1, is_created, bigint(NULL),
        previous_origin, failures, boolean(NULL), ts_ns - previous_ts
    ) AS (origin, try_no, is_created, pause)"""
    return (
        with_history.selectExpr(unpivot_expr)
        .where("try_no > 0")
        .groupBy("origin", "try_no")
        .agg(
            F.expr("count(is_created) AS tries"),
            F.expr("count_if(is_created) AS created"),
            F.expr("count(pause) AS retried"),
            F.expr("count_if(NOT is_created) - count(pause) AS given_up"),
            percent(F.count_if("is_created"), F.count("is_created")).alias(
                "success_pct"
            ),
            F.expr(f"avg(pause) / {SECOND} AS mean_pause_seconds"),
        )
    )


def find_pending_items(events: DataFrame, now: DataFrame) -> DataFrame:
    """Return the items whose last cycle is still open, with the time waited as of ``now``.

    ``now`` is a single-row, single-column DataFrame holding epoch nanoseconds.
    """
    tries = stage(
        events.select("item_id", "ts_ns", "company_id", "event", "is_created")
    )
    successes = (
        tries.where("is_created")
        .groupBy("item_id")
        .agg(F.max("ts_ns").alias("last_created"))
    )
    return (
        salted_join(tries.where("NOT is_created"), successes, "item_id", "left")
        .where("last_created IS NULL OR ts_ns > last_created")
        .groupBy("item_id", "last_created")
        .agg(
            F.expr("max_by((company_id, event), ts_ns) AS latest"),
            F.expr("count(*) AS failed_tries"),
            F.expr("min(ts_ns) AS since"),
        )
        .select(
            "item_id",
            "latest.company_id",
            F.expr("latest.event AS last_event"),
            "failed_tries",
            ns_to_timestamp("since").alias("waiting_since"),
            div(now.scalar() - F.col("since"), SECOND).alias("waiting_seconds"),
            F.expr("last_created IS NOT NULL AS created_before"),
        )
    )


def backlog(events: DataFrame) -> DataFrame:
    """Count the cycles opened, closed and still open for every hour of each day with an event."""
    daily_totals = (
        with_item_history(
            events.select("item_id", "ts_ns", "is_created"),
            "ts_ns",
            previous_created=last("is_created"),
        )
        .groupBy(div("ts_ns", DAY).alias("day_no"), div("ts_ns", HOUR).alias("tick"))
        .agg(
            F.expr("count_if(coalesce(previous_created, true)) AS opened"),
            F.expr("count_if(is_created) AS closed"),
        )
        .groupBy("day_no")
        .agg(
            collect_map("tick", "(opened, closed)").alias("hours"),
            F.expr("sum(opened - closed) AS growth"),
        )
    )
    # This window is unpartitioned, but its input is only one row per day.
    preceding_days = Window.orderBy("day_no").rowsBetween(Window.unboundedPreceding, -1)
    intraday_change = F.sum(F.col("opened") - F.col("closed")).over(
        Window.partitionBy("day_no").orderBy("tick")
    )
    return (
        daily_totals.withColumn(
            "carried", F.coalesce(F.sum("growth").over(preceding_days), F.lit(0))
        )
        .select("*", explode_day_ticks("day_no", HOUR))
        .withColumns(
            {
                name: F.expr(f"coalesce(hours[tick].{name}, 0)")
                for name in ("opened", "closed")
            }
        )
        .select(
            period_start("tick", HOUR).alias("bucket"),
            "opened",
            "closed",
            (F.col("carried") + intraday_change).alias("backlog"),
        )
    )


def build_attribute_history(uploads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each item's seller, category and country."""
    attributes = F.col("attributes")
    item_attributes = uploads.select(
        "item_id",
        "ts",
        F.struct("company_id", "category_id", "country").alias("attributes"),
    )
    with_changes = stage(
        with_item_history(item_attributes, "ts", previous=last(attributes)).select(
            "item_id",
            "ts",
            F.when(~attributes.eqNullSafe(F.col("previous")), attributes).alias(
                "changed_to"
            ),
        )
    )
    change_flag = F.col("changed_to").isNotNull().cast("int")
    with_change_counts = with_item_history(
        with_changes, "ts", earlier=total(change_flag)
    )
    # The upload that starts a version is also assigned to the previous version, to set its valid_to.
    return (
        with_change_counts.withColumn("own", F.col("earlier") + change_flag)
        .selectExpr("*", "explode(sequence(greatest(earlier, 1), own)) AS version_no")
        .groupBy("item_id", "version_no")
        .agg(
            F.expr("min_by(changed_to, ts) AS attributes"),
            F.expr("min(ts) AS valid_from"),
            F.expr("max(ts) FILTER (WHERE version_no < own) AS valid_to"),
            F.expr("count_if(version_no = own) AS tries"),
        )
        .select(
            "item_id", "version_no", "attributes.*", "valid_from", "valid_to", "tries"
        )
    )

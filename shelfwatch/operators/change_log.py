"""The change log: the items each seller uploaded per day, and their outcomes.

The state has one row per day, seller, country, origin and item, with three counters: ``listed``,
``created`` and ``tried`` (failed). The counters are additive, so states merge by summing per key,
and an item is counted when its sum is positive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clock import DAY, ns_to_day, ns_to_month
from shelfwatch.functions.columns import div, collect_map, sum_columns
from shelfwatch.operators.attempts import with_outcomes
from shelfwatch.operators.keyed import aggregate_by_key

SELLER_DAY_KEY = ("ts", "company_id", "country")
STATE_KEY = ("company_id", "ts", "country", "origin", "item_id")

_ITEM_COUNT_EXPRS = (
    "count_if(listed > 0) AS items",
    "count_if(created > 0) AS created_items",
    "count_if(tried > 0) AS tried_items",
)


def build_change_log_state(uploads: DataFrame, statuses: DataFrame) -> DataFrame:
    """Build state rows for the current uploads whose item has a status on any day."""
    listings = (
        uploads.withColumn("ts", div("ts", DAY) * DAY).select(*STATE_KEY).distinct()
    )
    return with_outcomes(listings, "ts", statuses, "inner").selectExpr(
        *STATE_KEY,
        "1L AS listed",
        "bigint(ever_created) AS created",
        "bigint(ever_failed) AS tried",
    )


def count_daily_items(state: DataFrame) -> DataFrame:
    """Count listed, created and tried items per day, seller, country and origin. Expects one row per state key."""
    return state.groupBy(*SELLER_DAY_KEY, "origin").agg(*map(F.expr, _ITEM_COUNT_EXPRS))


def build_daily_count_maps(state: DataFrame) -> DataFrame:
    """Collect the output of ``count_daily_items`` into maps keyed by origin, omitting zero counts."""
    count_cols = {
        "origins": "items",
        "item_origins": "created_items",
        "try_item_origins": "tried_items",
    }
    map_aggs = (
        collect_map("origin", col, f"{col} > 0").alias(name)
        for name, col in count_cols.items()
    )
    return aggregate_by_key(count_daily_items(state), SELLER_DAY_KEY, *map_aggs)


def count_monthly_items(state: DataFrame) -> DataFrame:
    """Count items and their distinct upload days per month, seller and origin, across all countries."""
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(ns_to_day("ts"))
    )
    return (
        state.groupBy(
            ns_to_month("ts").alias("month"), "company_id", "origin", "item_id"
        )
        .agg(
            *sum_columns("listed", "created", "tried"), F.bit_or(day_bit).alias("days")
        )
        .groupBy("month", "company_id", "origin")
        .agg(
            *map(F.expr, _ITEM_COUNT_EXPRS), F.expr("sum(bit_count(days)) AS item_days")
        )
    )

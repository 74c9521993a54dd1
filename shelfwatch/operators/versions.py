"""Point-in-time versions of attempts, using only the data available at each tick.

A *version* of an attempt is valid from tick ``since`` up to, but excluding, tick ``until``, which is
null for the latest version. A row with a ``sign`` of -1 retracts a previously counted version.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.clock import SECOND
from shelfwatch.functions.health import SEGMENT_COLUMNS, TIME_SUMS, time_sum_aggs
from shelfwatch.functions.market import market_segment
from shelfwatch.operators.attempts import ATTEMPT_KEY
from shelfwatch.operators.gauges import GAUGE_STEP, DEFAULT_LOOKBACK
from shelfwatch.operators.keyed import skew_safe_lookup, union_by_name
from shelfwatch.operators.ticks import explode_tick_range, with_tick_range

VERSION_COLUMNS = (
    "item_id",
    "country",
    "start_ns",
    "is_created",
    "attempt",
    "since",
    "until",
    "sign",
)


def build_attempt_versions(tries: DataFrame) -> DataFrame:
    """Build the version history of attempts from ``tries``, each of which is visible from its ``tick`` onwards.

    Tries are pre-aggregated by tick, so each window partition has at most one row per tick.
    """
    item_window, attempt_window = (
        Window.partitionBy(*key).orderBy("tick") for key in (["item_id"], ATTEMPT_KEY)
    )
    is_created = F.bool_or("is_created").over(item_window)
    published_ts = F.max("up_ts").over(item_window)
    outcomes = (
        tries.groupBy("item_id", "tick")
        .agg(F.expr("bool_or(is_created) AS is_created"), F.expr("max(up_ts) AS up_ts"))
        .select(
            "item_id",
            "tick",
            F.struct(is_created.alias("created"), published_ts.alias("up_ts")).alias(
                "known"
            ),
        )
        .withColumn("earlier", F.lag("known").over(item_window))
        .where("known IS DISTINCT FROM earlier")
        .withColumn("known_until", F.lead("tick").over(item_window))
        .selectExpr("item_id", "known", "tick AS known_since", "known_until")
    )
    start_times = (
        tries.where("company_id IS NOT NULL")
        .groupBy(*ATTEMPT_KEY, "tick")
        .agg(F.min("ts").alias("start_ns"))
        .withColumn(
            "earlier",
            F.min("start_ns").over(
                attempt_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where("earlier IS NULL OR start_ns < earlier")
        .withColumn("next_tick", F.lead("tick").over(attempt_window))
    )
    return skew_safe_lookup(start_times, outcomes, ["item_id"], "inner").selectExpr(
        "item_id",
        "country",
        "start_ns",
        "known.created AS is_created",
        f"if(known.up_ts > 0, (known.up_ts - start_ns) div {SECOND}, 0) AS attempt",
        "greatest(tick, known_since) AS since",
        "least(next_tick, known_until) AS until",
        "1 AS sign",
    )


def aggregate_versions_by_tick(
    versions: DataFrame, step: int = GAUGE_STEP, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Aggregate versions into additive per-tick contributions, like those of ``series.aggregate_attempts_by_tick``."""
    versions = versions.where("until IS NULL OR since < until")
    time_sums = (
        versions.selectExpr(
            "attempt", "stack(2, since, sign, until, -sign) AS (tick, sign)"
        )
        .where("tick IS NOT NULL")
        .groupBy("tick", "sign")
        .agg(*time_sum_aggs())
        .selectExpr(
            "tick", *(f"if(sign > 0, {name}, -{name}) AS {name}" for name in TIME_SUMS)
        )
    )
    valid_tick_range = {
        "first_tick": F.greatest("first_tick", "since"),
        "last_tick": F.expr("least(last_tick, until - 1)"),
    }
    windowed_counts = (
        with_tick_range(versions, "start_ns", step, lookback)
        .withColumns(valid_tick_range)
        .where("first_tick <= last_tick")
        .select("*", explode_tick_range())
        .groupBy(
            "tick",
            "sign",
            "item_id",
            "is_created",
            market_segment("country").alias("segment"),
        )
        .agg(F.expr("sum(sign) AS attempts"))
        .selectExpr(
            "tick",
            "attempts",
            "if(is_created, 0, attempts) AS failed",
            *(
                f"if(is_created AND segment = '{key}', sign, 0) AS {name}"
                for key, name in SEGMENT_COLUMNS.items()
            ),
        )
    )
    return union_by_name(time_sums, windowed_counts)

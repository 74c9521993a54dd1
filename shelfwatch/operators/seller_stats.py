"""Monthly and long-term statistics per seller.

Merging exact distinct counts requires the underlying item ids. Rather than one unbounded set per
seller, the monthly *state* stores narrow per-item rows in which every measure is additive. States
therefore merge with a plain union, a correction is a row of negative values, and even the largest
seller is spread across tasks by item.

*Finalizing* a state replaces the item ids with counts. Finalized rows can still be summed, but an
item is then counted once for each row that included it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import moments
from shelfwatch.functions.clock import SECOND, ns_to_day, day_start_ns
from shelfwatch.functions.columns import collect_map, sum_columns
from shelfwatch.operators.activity import (
    daily_activity,
    synthesise_statuses,
    synthesise_uploads,
)
from shelfwatch.operators.attempts import compute_attempt_times
from shelfwatch.operators.keyed import (
    add_up,
    aggregate_by_key,
    skew_safe_lookup,
    negate_measures,
    union_by_name,
)
from shelfwatch.runtime import stage

SELLER_MONTH_KEY = ("ts", "company_id", "country")
STATE_KEY = (*SELLER_MONTH_KEY, "item_id", "day", "category_id", "origin", "media_kind")
TIME_SUM_COLUMNS = (
    "attempt_sum",
    "attempt_squares",
    "full_sum",
    "full_squares_whole",
    "full_squares_rest",
)
MOMENT_COLUMNS = ("observations", *TIME_SUM_COLUMNS)

# The map columns of a finalized row, each with the key and value columns of its exploded entries. A
# media kind with 0 files stays in the map as long as any try lists it, which ``media_tries`` tracks.
_MAP_COLUMNS = {
    "media": ("media_kind", "n"),
    "media_tries": ("media_kind", "tries"),
    "categories": ("category_id", "n"),
    "origins": ("origin", "n"),
}
_ENTRY_KEY = ("category_id", "origin", "media_kind")


def build_monthly_state_from_facts(
    uploads: DataFrame, statuses: DataFrame, legacy: bool = False
) -> DataFrame:
    """Build the monthly state in a single pass over the current facts. See ``build_monthly_state``."""
    activity = stage(daily_activity(uploads, statuses, legacy))
    return build_monthly_state(
        activity,
        compute_attempt_times(
            synthesise_uploads(activity), synthesise_statuses(activity)
        ),
        legacy,
    )


def build_monthly_state(
    activity: DataFrame, attempts: DataFrame, legacy: bool = False
) -> DataFrame:
    """Build the mergeable monthly state from the output of ``daily_activity``.

    Each try yields one observation of the durations of every attempt its item started that day, or
    a single pair of zeros if there is none. Tries and attempts are pre-aggregated by item and day
    and then multiplied, which avoids a many-to-many join.

    ``legacy`` reproduces two bugs in older reports: only tries in the first second of the day match
    their attempts, and media are counted once per observation.
    """
    observations_per_try = F.coalesce("attempts", F.lit(1))
    return skew_safe_lookup(
        activity.where("tries > 0"),
        _sum_daily_times(attempts),
        ["item_id", "attempt_day"],
    ).select(
        day_start_ns(F.trunc("day", "month")).alias("ts"),
        *STATE_KEY[1:],
        "tries",
        "created_tries",
        (observations_per_try * F.col("files")).alias("files") if legacy else "files",
        (observations_per_try * F.col("observers")).alias("observations"),
        *(
            F.expr(f"coalesce({name} * observers, 0) AS {name}")
            for name in TIME_SUM_COLUMNS
        ),
    )


def finalize_state(
    state: DataFrame, key: Sequence[str] = SELLER_MONTH_KEY
) -> DataFrame:
    """Aggregate the state to one row per ``key``, replacing item ids with distinct counts.

    An item is counted once per key, however many rows contain it. ``state`` is read twice,
    for different columns, so it should be materialized.
    """
    return _assemble_finalized(
        union_by_name(_count_distinct_items(state, key), _aggregate_totals(state, key)),
        key,
    )


def update_finalized(
    finalized: DataFrame, state: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Incrementally update finalized rows with signed ``deltas`` to their state.

    ``state`` must already include the deltas. Only the changed items' rows are needed, so a seller's other
    items are not recounted. A row whose tries were all retracted is returned with no observations.
    """
    key = SELLER_MONTH_KEY
    previous_state = union_by_name(state, negate_measures(deltas, STATE_KEY))
    entries = union_by_name(
        _explode_finalized(finalized, key),
        _count_distinct_items(state, key),
        negate_measures(
            _count_distinct_items(previous_state, key), [*key, *_ENTRY_KEY]
        ),
        _aggregate_totals(deltas, key),
    )
    return _assemble_finalized(
        union_by_name(add_up(entries, [*key, *_ENTRY_KEY]), finalized.select(*key)), key
    )


def merge_finalized(finalized: DataFrame, key: Sequence[str]) -> DataFrame:
    """Roll up finalized rows to a coarser ``key`` and count the ``active_months`` of each group."""
    months = finalized.select(*key, F.col("ts").alias("month")).distinct()
    entries = add_up(_explode_finalized(finalized, key), [*key, *_ENTRY_KEY])
    return _assemble_finalized(
        union_by_name(entries, months), key, F.count("month").alias("active_months")
    )


def compute_statistics(finalized: DataFrame) -> DataFrame:
    """Convert the time sums of finalized rows to means and population standard deviations in seconds."""
    count_col = "observations"
    full_stddev = moments.stddev_ns(
        count_col, "full_sum", "full_squares_whole", "full_squares_rest"
    )
    return finalized.selectExpr(
        *(
            name
            for name in finalized.columns
            if name not in (*MOMENT_COLUMNS, "media_tries")
        ),
        f"{moments.mean(count_col, 'attempt_sum')} AS attempt_time_mean",
        f"{moments.stddev(count_col, 'attempt_sum', 'attempt_squares')} AS attempt_time_stddev",
        f"{moments.mean(count_col, 'full_sum')} / {SECOND} AS full_time_mean",
        f"{full_stddev} / {SECOND} AS full_time_stddev",
        count_col,
    )


def _sum_daily_times(attempts: DataFrame) -> DataFrame:
    terms = (
        moments.to_decimal("attempt"),
        moments.exact_square("attempt"),
        moments.to_decimal("full_ns"),
        *moments.square_parts("full_ns"),
    )
    return attempts.groupBy("item_id", ns_to_day("start_ns").alias("attempt_day")).agg(
        F.expr("count(*) AS attempts"),
        *(
            F.expr(f"sum({term}) AS {name}")
            for name, term in zip(TIME_SUM_COLUMNS, terms, strict=True)
        ),
    )


def _count_distinct_items(state: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count distinct items per category and per origin, as well as distinct created items."""
    # An item counts towards its category, its origin and, if created, the group where both are null.
    grouping_sets_expr = """inline(array(
        named_struct('category_id', category_id, 'origin', string(NULL), 'support', tries),
        named_struct('category_id', bigint(NULL), 'origin', origin, 'support', tries),
        named_struct('category_id', bigint(NULL), 'origin', string(NULL), 'support', created_tries)
    ))"""
    return (
        state.selectExpr(*key, "item_id", grouping_sets_expr)
        .where("support != 0")
        .groupBy(*key, "category_id", "origin", "item_id")
        .agg(F.expr("sum(support) AS support"))
        .where("support > 0")
        .groupBy(*key, "category_id", "origin")
        .agg(F.expr("count(*) AS n"))
        .selectExpr(
            "*", "if(category_id IS NULL AND origin IS NULL, n, 0) AS first_time"
        )
    )


def _aggregate_totals(state: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum files, tries and the moment columns by key and media kind."""
    return state.groupBy(*key, "media_kind").agg(
        F.expr("sum(files) AS n"), *sum_columns("tries", *MOMENT_COLUMNS)
    )


def _explode_finalized(finalized: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode each finalized row into one row per map entry, plus one for its scalar measures."""
    entries = (
        finalized.selectExpr(*key, f"explode({name}) AS ({', '.join(entry_cols)})")
        for name, entry_cols in _MAP_COLUMNS.items()
    )
    return union_by_name(
        *entries, finalized.selectExpr(*key, "first_time", *MOMENT_COLUMNS)
    )


def _assemble_finalized(
    entries: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Build one finalized row per key from entries already aggregated by category, origin or media kind."""
    map_aggs = (
        collect_map(
            key_col, value_col, f"{key_col} IS NOT NULL AND (n > 0 OR tries > 0)"
        ).alias(name)
        for name, (key_col, value_col) in _MAP_COLUMNS.items()
    )
    return aggregate_by_key(
        entries,
        key,
        *extra_aggs,
        *sum_columns("first_time"),
        *map_aggs,
        *sum_columns(*MOMENT_COLUMNS),
    )

"""Attempts: when a listing was first seen, whether it was published and how long that took.

An attempt is all uploads of one item by one seller, from one country, through one origin. Its
outcome belongs to the item as a whole. Both sides are reduced before they meet, so an item with
a million tries costs one row in the join and not a million squared.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clock import MICROSECOND, SECOND, bucket_start_ns, ns_to_day
from shelfwatch.operators.keyed import add_up, skew_safe_lookup

ATTEMPT_KEY = ("item_id", "company_id", "country", "origin")
ATTEMPT_COLUMNS = ("date_create", *ATTEMPT_KEY, "is_created", "attempt", "full_time")

_OUTCOME_COLUMNS = {"ever": "ever_created", "first": "first_created"}


def get_attempt_starts(uploads: DataFrame, *also_by: str) -> DataFrame:
    """Each attempt's first upload time, ``start_ns``, and its number of ``tries``."""
    return uploads.groupBy(*also_by, *ATTEMPT_KEY).agg(
        F.expr("min(ts) AS start_ns"), F.expr("count(*) AS tries")
    )


def aggregate_item_outcomes(statuses: DataFrame, *also_by: str) -> DataFrame:
    """All that its statuses say about an item, in one row. Unused columns are never computed."""
    return statuses.groupBy("item_id", *also_by).agg(
        F.expr("bool_or(is_created) AS ever_created"),
        F.expr("bool_or(NOT is_created) AS ever_failed"),
        F.expr("min_by(is_created, ts) AS first_created"),
        F.expr("min(ts) FILTER (WHERE is_created) AS created_ns"),
        F.expr("max(up_ts) FILTER (WHERE up_ts > 0) AS last_up_ns"),
        F.expr("max(up_ts) FILTER (WHERE is_created) AS published_ns"),
    )


def with_outcomes(
    rows: DataFrame, ns: str, statuses: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``item_outcomes``. Statuses that name a day ``seen_from`` count only for rows whose ``ns`` is on it."""
    if "seen_from" not in statuses.columns:
        return skew_safe_lookup(
            rows, aggregate_item_outcomes(statuses), ["item_id"], how
        )
    dated = rows.withColumn("seen_from", ns_to_day(ns))
    return skew_safe_lookup(
        dated,
        aggregate_item_outcomes(statuses, "seen_from"),
        ["item_id", "seen_from"],
        how,
    )


def compute_attempt_times(
    uploads: DataFrame,
    statuses: DataFrame,
    outcome: Literal["ever", "first"] = "ever",
    block: int | None = None,
) -> DataFrame:
    """One row per attempt of the current ``uploads``.

    ``attempt`` is the whole seconds from the start to the item's latest publication time, and is
    negative if the item was published before this attempt began. ``full_time`` looks only at
    created statuses, keeps its fraction and is never below 0. Both are 0 without a publication.

    With ``outcome="first"`` the item's earliest status decides ``is_created``, not any of them.
    With ``block``, in nanoseconds, each block of time gets attempts of its own.
    """
    if block:
        starts = get_attempt_starts(
            uploads.withColumn("block_start", bucket_start_ns("ts", block)),
            "block_start",
        )
    else:
        starts = get_attempt_starts(uploads)
    is_created = f"coalesce({_OUTCOME_COLUMNS[outcome]}, false)"
    full_ns = f"if({is_created}, greatest(published_ns - start_ns, 0), 0)"
    return with_outcomes(starts, "start_ns", statuses).selectExpr(
        *starts.columns,
        "created_ns",
        f"timestamp_micros(start_ns div {MICROSECOND}) AS date_create",
        f"{is_created} AS is_created",
        f"coalesce((last_up_ns - start_ns) div {SECOND}, 0) AS attempt",
        f"{full_ns} AS full_ns",
        f"{full_ns} / {SECOND} AS full_time",
    )


def classify_changes(signed: DataFrame) -> DataFrame:
    """Turn attempt rows with a ``sign`` into one inserted, deleted or updated row per attempt."""
    values = [name for name in ATTEMPT_COLUMNS if name not in ATTEMPT_KEY]
    change = (
        F.when(F.min("sign") > 0, "inserted")
        .when(F.max("sign") < 0, "deleted")
        .otherwise("updated")
    )
    return (
        add_up(signed.select(*ATTEMPT_COLUMNS, "sign"), ATTEMPT_COLUMNS)
        .groupBy(*ATTEMPT_KEY)
        .agg(
            *(F.max_by(name, "sign").alias(name) for name in values),
            change.alias("change"),
        )
        .select(*ATTEMPT_COLUMNS, "change")
    )

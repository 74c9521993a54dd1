"""Daily activity: a rollup of tries per item, day and combination of attributes.

The rollup holds everything that attempts, seller statistics and the change log need from the
fact tables, and a heavily retried item takes no more rows in it than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clock import DAY, SECOND, ns_to_day

ACTIVITY_KEY = (
    "item_id",
    "day",
    "company_id",
    "country",
    "origin",
    "category_id",
    "media_kind",
    "attempt_day",
)

# Counts cover only uploads matched to a status, while timestamps also cover unmatched uploads and statuses.
# A try is exploded into one row per media kind, and only the first counts towards ``observers``.
ACTIVITY_MEASURES = {
    "tries": "count_if(paired)",
    "created_tries": "count_if(paired AND is_created)",
    "files": "coalesce(sum(files) FILTER (WHERE paired), 0)",
    "observers": "count_if(paired AND coalesce(media_no, 0) = 0)",
    "first_ts": "min(ts)",
    "created_up_ts": "max(up_ts) FILTER (WHERE is_created)",
    "failed_up_ts": "max(up_ts) FILTER (WHERE NOT is_created)",
}


def join_uploads_to_statuses(
    uploads: DataFrame, statuses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each current upload to its own status; ``how="full"`` also keeps unmatched rows."""
    return uploads.join(
        statuses.select("item_id", "ts", "is_created", "up_ts"), ["ts", "item_id"], how
    )


def daily_activity(
    uploads: DataFrame, statuses: DataFrame, legacy: bool = False
) -> DataFrame:
    """Aggregate the current uploads and statuses into daily activity.

    ``attempt_day`` is the day whose attempts a try is associated with. This is the try's own day,
    but with ``legacy`` it is set only for tries in the first second of the day.
    """
    day = ns_to_day("ts")
    derived_cols = {
        "day": day,
        "attempt_day": F.when(F.col("ts") % DAY < SECOND, day) if legacy else day,
        "paired": F.expr("company_id IS NOT NULL AND is_created IS NOT NULL"),
    }
    return (
        join_uploads_to_statuses(uploads, statuses, "full")
        .selectExpr("*", "posexplode_outer(media) AS (media_no, media_kind, files)")
        .withColumns(derived_cols)
        .groupBy(*ACTIVITY_KEY)
        .agg(
            *(
                F.expr(f"{measure} AS {name}")
                for name, measure in ACTIVITY_MEASURES.items()
            )
        )
    )


def synthesise_uploads(activity: DataFrame) -> DataFrame:
    """Build a minimal set of uploads that starts the same attempts and lists the same items on the same days."""
    return activity.where("company_id IS NOT NULL").withColumnRenamed("first_ts", "ts")


def synthesise_statuses(
    activity: DataFrame, horizon_days: int | None = None
) -> DataFrame:
    """Build a minimal set of statuses preserving whether each item was ever created or failed, and its last publish time.

    With a horizon, statuses are built for each day the item was active (``seen_from``) and cover
    its tries up to ``horizon_days`` after that day.
    """
    unpivot_expr = (
        "stack(2, true, created_up_ts, false, failed_up_ts) AS (is_created, up_ts)"
    )
    if horizon_days is None:
        return activity.selectExpr("item_id", "first_ts AS ts", unpivot_expr).where(
            "up_ts IS NOT NULL"
        )
    ts_cols = ("created_up_ts", "failed_up_ts")
    window_spec = f"PARTITION BY item_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND {horizon_days} FOLLOWING"
    return (
        activity.groupBy("item_id", "day")
        .agg(
            F.min("first_ts").alias("ts"),
            *(F.max(name).alias(name) for name in ts_cols),
        )
        .withColumns(
            {name: F.expr(f"max({name}) OVER ({window_spec})") for name in ts_cols}
        )
        .selectExpr("item_id", "day AS seen_from", "ts", unpivot_expr)
        .where("up_ts IS NOT NULL")
    )


def compact_activity(activity: DataFrame) -> DataFrame:
    """Compact activity to one row per attempt and month, preserving attempt times and zeroing the counts."""
    null_dimensions = {"category_id": None, "media_kind": None, "attempt_day": None}
    zero_counts = dict.fromkeys(("tries", "created_tries", "files", "observers"), 0)
    return (
        activity.groupBy(
            "item_id", "company_id", "country", "origin", F.trunc("day", "month")
        )
        .agg(
            *(F.min(name).alias(name) for name in ("day", "first_ts")),
            *(F.max(name).alias(name) for name in ("created_up_ts", "failed_up_ts")),
        )
        .withColumns(
            {
                name: F.lit(value)
                for name, value in (null_dimensions | zero_counts).items()
            }
        )
        .select(*ACTIVITY_KEY, *ACTIVITY_MEASURES)
    )

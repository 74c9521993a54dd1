"""Data quality checks for the feed: validation rules, redeliveries, late data and unmatched facts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.clock import (
    ns_to_day,
    seconds_between,
    ns_to_timestamp,
    utc_date,
)
from shelfwatch.functions.columns import percent
from shelfwatch.functions.market import ERROR, ORIGINS, SAVE, UPDATE
from shelfwatch.operators.keyed import skew_safe_lookup, union_by_name
from shelfwatch.sources.schemas import EVENT_FIELDS

# Exclusive upper bound of each delay band, in seconds.
DELAY_BANDS = {"early": 0, "second": 1, "minute": 60, "hour": 3_600, "day": 86_400}


def get_validation_rules() -> dict[str, Column]:
    """Return the conditions that flag an invalid event, keyed by the reported rule name."""
    is_created = F.col("is_created")
    event = F.col("event")
    up_ts = F.col("up_ts")
    return {
        "missing_id": F.expr("0 IN (ts_ns, item_id, company_id, category_id)"),
        "unknown_origin": ~F.col("origin").isin(*ORIGINS),
        "bad_country": ~F.col("country").rlike(r"\A[A-Z]{2}\z"),
        "wrong_event": F.when(is_created, event != SAVE).otherwise(
            ~event.isin(UPDATE, ERROR)
        ),
        "no_publish_time": is_created & (up_ts == 0),
        "stray_publish_time": ~is_created & (up_ts > 0),
        "published_early": (up_ts > 0) & (up_ts < F.col("ts_ns")),
    }


def with_rule_violations(
    events: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add a ``rules`` column listing the rules that each event violates."""
    violations = (
        F.when(is_violated, name)
        for name, is_violated in (rules or get_validation_rules()).items()
    )
    return events.withColumn("rules", F.array_compact(F.array(*violations)))


def delay_seconds() -> Column:
    """Return the delay in seconds between the event time and ``received_at``."""
    return seconds_between(ns_to_timestamp("ts_ns"), "received_at")


def compute_delay_profile(deliveries: DataFrame) -> DataFrame:
    """Compute each day's distribution of deliveries across delay bands."""
    delay = F.col("delay")
    band = F.coalesce(
        *(
            F.when(delay < upper_bound, name)
            for name, upper_bound in DELAY_BANDS.items()
        ),
        F.lit("beyond"),
    )
    return (
        deliveries.withColumn("delay", delay_seconds())
        .groupBy(utc_date("received_at").alias("day"), band.alias("band"))
        .agg(F.count("*").alias("n"), F.max(delay).alias("max_delay_seconds"))
        .select(
            "day",
            "band",
            "n",
            percent("n", F.sum("n").over(Window.partitionBy("day"))).alias("share_pct"),
            "max_delay_seconds",
        )
    )


def count_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Count each day's redelivered events, and how many of them changed content or outcome.

    Deliveries are compared by SHA-256 digest to avoid shuffling their payloads.
    """
    digest_columns = (
        (
            F.sort_array(F.map_entries(name)).alias(name)
            if data_type.startswith("map")
            else name
        )
        for name, data_type in EVENT_FIELDS.items()
    )
    return (
        deliveries.withColumn(
            "digest", F.unhex(F.sha2(F.to_json(F.struct(*digest_columns)), 256))
        )
        .groupBy("item_id", "ts_ns")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr("min(digest) != max(digest) AS changed"),
            F.expr(
                "min_by(is_created, arrival_seq) != max_by(is_created, arrival_seq) AS flipped"
            ),
        )
        .groupBy(ns_to_day("ts_ns").alias("day"))
        .agg(
            F.expr("sum(deliveries) AS deliveries"),
            F.expr("count(*) AS events"),
            F.expr("count_if(deliveries > 1) AS repeated"),
            F.expr("count_if(changed) AS changed"),
            F.expr("count_if(flipped) AS flipped"),
        )
    )


def find_restated_days(deliveries: DataFrame) -> DataFrame:
    """Return the daily item counts per seller that late-arriving data changed after the day closed."""
    on_time_filter = "FILTER (WHERE in_time)"
    tries = (
        deliveries.withColumn("in_time", utc_date("received_at") <= ns_to_day("ts_ns"))
        .groupBy("item_id", "ts_ns")
        .agg(
            F.expr(
                f"max_by(company_id, arrival_seq) {on_time_filter} AS seller_at_close"
            ),
            F.expr(
                f"max_by(is_created, arrival_seq) {on_time_filter} AS created_at_close"
            ),
            F.expr("max_by(company_id, arrival_seq) AS seller_final"),
            F.expr("max_by(is_created, arrival_seq) AS created_final"),
        )
    )
    unpivot_expr = """stack(2,
        seller_at_close, created_at_close, boolean(NULL),
        seller_final, boolean(NULL), created_final
    ) AS (company_id, at_close, final)"""
    return (
        tries.select(ns_to_day("ts_ns").alias("day"), "item_id", F.expr(unpivot_expr))
        .where("company_id IS NOT NULL")
        .groupBy("day", "company_id", "item_id")
        .agg(F.expr("bool_or(at_close) AS at_close"), F.expr("bool_or(final) AS final"))
        .groupBy("day", "company_id")
        .agg(
            F.expr("count(at_close) AS items_at_close"),
            F.expr("count(final) AS items_final"),
            F.expr("count_if(at_close) AS created_at_close"),
            F.expr("count_if(final) AS created_final"),
        )
        .where("items_at_close != items_final OR created_at_close != created_final")
    )


def find_unmatched_tries(uploads: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return tries that appear in only one of the two fact tables. Both inputs may contain redeliveries."""
    combined_facts = union_by_name(
        uploads.select("item_id", "ts", "arrival_seq", "company_id"),
        statuses.select("item_id", "ts", "arrival_seq", "is_created"),
    )
    in_both_tables = "count(company_id) > 0 AND count(is_created) > 0"
    unmatched_tries = (
        combined_facts.groupBy("item_id", "ts")
        .agg(
            F.expr(f"{in_both_tables} AS paired"),
            F.expr("max_by(company_id, arrival_seq) AS company_id"),
            F.expr("max_by(is_created, arrival_seq) AS is_created"),
        )
        .where("NOT paired")
    )
    item_match_flags = combined_facts.groupBy("item_id").agg(
        F.expr(f"{in_both_tables} AS item_known")
    )
    return skew_safe_lookup(
        unmatched_tries, item_match_flags, ["item_id"], "inner"
    ).selectExpr(
        "item_id",
        "ts",
        "if(company_id IS NULL, 'no_upload', 'no_status') AS problem",
        "company_id",
        "is_created",
        "item_known",
    )

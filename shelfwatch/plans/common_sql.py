"""Shared fragments of the DuckDB reference SQL that defines each query's expected result.

The reference SQL favours readability over speed. It uses the many-to-many joins, range joins
and unbounded per-key windows that the Spark plans avoid, and so validates those optimisations.
"""

SECOND = 1_000_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
AS_OF = "epoch_ns(TIMESTAMP '2025-02-03 12:00:00')"
CUTOFF = "TIMESTAMPTZ '2025-01-27 00:00:00+00'"
SEGMENT = "CASE WHEN country IS NULL OR country = 'RU' THEN 'RU' ELSE 'Global' END"


def ns_to_timestamp(ns: str) -> str:
    """Return SQL that converts epoch nanoseconds to a timestamp."""
    return f"make_timestamp(CAST(({ns}) // 1000 AS BIGINT))"


def day(ns: str) -> str:
    """Return SQL that converts epoch nanoseconds to a date."""
    return f"CAST({ns_to_timestamp(ns)} AS DATE)"


def month(ns: str) -> str:
    """Return SQL that truncates epoch nanoseconds to the first day of the month."""
    return f"CAST(date_trunc('month', {ns_to_timestamp(ns)}) AS DATE)"


def bucket(ns: str, width: int | str) -> str:
    """Return SQL that floors epoch nanoseconds to the start timestamp of a ``width``-nanosecond bucket."""
    return ns_to_timestamp(f"{ns} - {ns} % ({width})")


def select_latest_rows(table: str, key: str) -> str:
    """Return SQL that deduplicates ``table`` by ``key``, keeping the row with the highest ``arrival_seq``."""
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY arrival_seq DESC) = 1"


EVENTS_CTE = f"events AS ({select_latest_rows('upload_events', 'item_id, ts_ns')})"

STORED_FACTS_CTES = f"""
uploads AS ({select_latest_rows("item_uploads", "item_id, ts")}),
statuses AS ({select_latest_rows("item_statuses", "item_id, ts")})"""

EVENT_FACTS_CTES = f"""{EVENTS_CTE},
uploads AS (SELECT ts_ns AS ts, item_id, company_id, category_id, origin, media, country FROM events),
statuses AS (SELECT ts_ns AS ts, item_id, is_created, up_ts FROM events)"""

ATTEMPT_AGGREGATES = f"""
    min(u.ts) AS start_ns, {ns_to_timestamp("min(u.ts)")} AS date_create, count(DISTINCT u.ts) AS tries,
    coalesce(bool_or(s.is_created), false) AS is_created,
    coalesce(arg_min(s.is_created, s.ts), false) AS first_created,
    coalesce((max(s.up_ts) FILTER (s.up_ts > 0) - min(u.ts)) // {SECOND}, 0) AS attempt,
    greatest(max(s.up_ts) FILTER (s.is_created AND s.up_ts > 0) - min(u.ts), 0) / 1e9 AS full_time"""

ATTEMPTS_CTE = f"""
attempts AS (
    SELECT item_id, company_id, country, origin, {ATTEMPT_AGGREGATES}
    FROM uploads u LEFT JOIN statuses s USING (item_id)
    GROUP BY item_id, company_id, country, origin
)"""

WITH_ATTEMPTS = f"WITH {STORED_FACTS_CTES}, {ATTEMPTS_CTE}"

ATTEMPT_COLUMNS = (
    "date_create, item_id, company_id, country, origin, is_created, attempt, full_time"
)

LATENCY_AGGREGATES = """avg(attempt) AS avg_attempt, stddev_pop(attempt) AS stddev_attempt,
    avg(attempt) + 3 * stddev_pop(attempt) AS upper_bound_attempt"""

FAILURE_PCT = (
    "100.0::DOUBLE * count(*) FILTER (NOT is_created) / nullif(count(is_created), 0)"
)

BREACH_CONDITION = """coalesce(NOT isnan(value) AND NOT isnan(threshold) AND CASE op
    WHEN '>' THEN value > threshold WHEN '<' THEN value < threshold WHEN '==' THEN value = threshold END, false)"""

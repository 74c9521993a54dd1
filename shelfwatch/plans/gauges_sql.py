"""DuckDB reference SQL for the gauge queries."""

from shelfwatch.plans.common_sql import (
    AS_OF,
    ATTEMPTS_CTE,
    BREACH_CONDITION,
    DAY,
    EVENTS_CTE,
    FAILURE_PCT,
    HOUR,
    LATENCY_AGGREGATES,
    MINUTE,
    SECOND,
    SEGMENT,
    STORED_FACTS_CTES,
    WITH_ATTEMPTS,
    bucket,
    ns_to_timestamp,
)
from shelfwatch.plans.messages_sql import MESSAGE_FACTS_CTES

CREATED_ITEM_COUNTS = f"""count(DISTINCT item_id) FILTER (is_created AND {SEGMENT} = 'RU') AS created_ru,
    count(DISTINCT item_id) FILTER (is_created AND {SEGMENT} = 'Global') AS created_global"""

# Explode each attempt into one row per 10-second tick whose trailing one-minute window contains its start time.
COVERED_TICKS_CTE = f"""
covered AS (
    SELECT * FROM (SELECT *, start_ns - start_ns % {10 * SECOND} + unnest(range(7)) * {10 * SECOND} AS tick
        FROM attempts)
    WHERE start_ns BETWEEN tick - {MINUTE} AND tick
)"""

# Unpivot ``gauges`` into samples labelled by metric and segment.
SELECT_SAMPLES = """
SELECT eval_ts,
    unnest(['unique_sellers', 'avg_attempt', 'stddev_attempt', 'upper_bound_attempt', 'failure_rate',
        'created_items', 'created_items']) AS metric,
    unnest([NULL, NULL, NULL, NULL, NULL, 'RU', 'Global']) AS segment,
    unnest([unique_sellers, avg_attempt, stddev_attempt, upper_bound_attempt, failure_rate,
        created_ru, created_global]::DOUBLE[]) AS value
FROM gauges"""


def _build_ticks_cte(step: int) -> str:
    day_starts_sql = f"SELECT DISTINCT ts - ts % {DAY} AS midnight FROM uploads"
    return f"ticks AS (SELECT unnest(range(midnight, midnight + {DAY}, {step})) AS tick FROM ({day_starts_sql}))"


def _build_current_gauges_query(facts_ctes: str) -> str:
    return f"""
WITH {facts_ctes},
known_uploads AS (FROM uploads WHERE ts <= {AS_OF}),
known_statuses AS (FROM statuses WHERE ts <= {AS_OF}),
gauges AS (
    WITH uploads AS (FROM known_uploads), statuses AS (FROM known_statuses), {ATTEMPTS_CTE}
    SELECT {ns_to_timestamp(AS_OF)} AS eval_ts, *
    FROM (SELECT count(DISTINCT company_id) AS unique_sellers FROM uploads WHERE ts // {DAY} = {AS_OF} // {DAY})
    POSITIONAL JOIN (SELECT {LATENCY_AGGREGATES} FROM attempts)
    POSITIONAL JOIN (SELECT {FAILURE_PCT} AS failure_rate, {CREATED_ITEM_COUNTS}
        FROM attempts WHERE start_ns >= {AS_OF} - {MINUTE})
)
{SELECT_SAMPLES}"""


def build_gauge_series_query(step: int) -> str:
    """Return SQL that computes all gauges every ``step`` nanoseconds on each day that has uploads."""
    return f"""{WITH_ATTEMPTS}, {_build_ticks_cte(step)},
sellers AS (
    SELECT DISTINCT day_no, joined, count(*) OVER (PARTITION BY day_no ORDER BY joined) AS unique_sellers
    FROM (SELECT ts // {DAY} AS day_no, min(ts) AS joined FROM uploads GROUP BY day_no, company_id)
),
history AS (
    SELECT start_ns, avg(attempt) OVER w AS avg_attempt, stddev_pop(attempt) OVER w AS stddev_attempt
    FROM attempts WINDOW w AS (ORDER BY start_ns)
),
recent AS (
    SELECT tick, {FAILURE_PCT} AS failure_rate, {CREATED_ITEM_COUNTS}
    FROM ticks JOIN attempts ON start_ns BETWEEN tick - {MINUTE} AND tick GROUP BY tick
)
SELECT {ns_to_timestamp("tick")} AS eval_ts, coalesce(unique_sellers, 0) AS unique_sellers, avg_attempt, stddev_attempt,
    avg_attempt + 3 * stddev_attempt AS upper_bound_attempt, failure_rate,
    coalesce(created_ru, 0) AS created_ru, coalesce(created_global, 0) AS created_global
FROM ticks
ASOF LEFT JOIN sellers ON tick // {DAY} = day_no AND tick >= joined
ASOF LEFT JOIN history ON tick >= start_ns
LEFT JOIN recent USING (tick)"""


HEALTH_GAUGES = _build_current_gauges_query(STORED_FACTS_CTES)

MONITOR_END_TO_END = f"""
SELECT metric, segment, value, coalesce(string_agg(alert, ',' ORDER BY alert) FILTER ({BREACH_CONDITION}), '') AS breached
FROM ({_build_current_gauges_query(MESSAGE_FACTS_CTES)}) LEFT JOIN alert_rules USING (metric) GROUP BY ALL"""

METRIC_SERIES_BACKFILL = build_gauge_series_query(10 * SECOND)

SEGMENT_HEALTH = f"""{WITH_ATTEMPTS}
SELECT segment, count(item_id) AS attempts, count(DISTINCT item_id) FILTER (is_created) AS created_items,
    {FAILURE_PCT} AS failure_rate, {LATENCY_AGGREGATES}
FROM (VALUES ('RU'), ('Global')) segments(segment) LEFT JOIN attempts ON segment = {SEGMENT} GROUP BY segment"""

TRAILING_DAY_GAUGES = f"""{WITH_ATTEMPTS}, {_build_ticks_cte(HOUR)}
SELECT {ns_to_timestamp("tick")} AS eval_ts, * EXCLUDE (tick)
FROM (
    SELECT tick, count(DISTINCT company_id) AS unique_sellers
    FROM ticks LEFT JOIN uploads ON ts BETWEEN tick - {DAY} AND tick GROUP BY tick
) JOIN (
    SELECT tick, count(item_id) AS attempts, {LATENCY_AGGREGATES}
    FROM ticks LEFT JOIN attempts ON start_ns BETWEEN tick - {DAY} AND tick GROUP BY tick
) USING (tick)"""

POINT_IN_TIME_FAILURE_RATE = f"""{WITH_ATTEMPTS}, {COVERED_TICKS_CTE}
SELECT {ns_to_timestamp("tick")} AS eval_ts, count(*) AS attempts, 100 * avg((NOT known)::INT) AS live_failure_pct,
    {FAILURE_PCT} AS final_failure_pct
FROM (
    SELECT *, EXISTS (FROM statuses s WHERE s.item_id = c.item_id AND s.is_created AND s.ts <= c.tick) AS known
    FROM covered c
) GROUP BY tick"""

EVENT_TYPE_COUNTERS = f"""WITH {EVENTS_CTE}
SELECT *, (sum(n) OVER (PARTITION BY event_type ORDER BY minute_start))::BIGINT AS total FROM (
    SELECT if(event IN ('SAVE', 'UPDATE', 'ERROR'), event, 'OTHER') AS event_type,
        {bucket("ts_ns", MINUTE)} AS minute_start, count(*) AS n
    FROM events GROUP BY ALL
)"""

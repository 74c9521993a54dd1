"""DuckDB reference SQL for the streaming query results after all input has been processed."""

from shelfwatch.plans.alerts_sql import FIRED_ALERTS
from shelfwatch.plans.common_sql import (
    ATTEMPT_COLUMNS,
    ATTEMPT_AGGREGATES,
    ATTEMPTS_CTE,
    DAY,
    EVENT_FACTS_CTES,
    EVENTS_CTE,
    FAILURE_PCT,
    SECOND,
    STORED_FACTS_CTES,
    bucket,
    select_latest_rows,
    day,
    month,
    ns_to_timestamp,
)
from shelfwatch.plans.gauges_sql import COVERED_TICKS_CTE, CREATED_ITEM_COUNTS
from shelfwatch.plans.listings_sql import MEDIA_TOTAL
from shelfwatch.plans.messages_sql import MEDIA_URL_COUNTS, MESSAGE_FACTS_CTES
from shelfwatch.plans.quality_sql import DELAY_SECONDS
from shelfwatch.plans.rollups_sql import (
    DAILY_ITEM_COUNTS,
    SELLER_MONTH_KEY,
    build_seller_stats_query,
)

STREAM_INGEST = (
    f"WITH {MESSAGE_FACTS_CTES} SELECT * FROM uploads JOIN statuses USING (ts, item_id)"
)

PUBLISH_AND_INGEST = f"""
SELECT ts_ns AS ts, item_id, company_id, category_id, origin, media, country,
    coalesce(url_by_media, MAP {{}}) AS url_by_media, is_created, coalesce(up_ts, 0) AS up_ts
FROM upload_requests LEFT JOIN (
    SELECT request_seq, map_from_entries(list((url_key, n))) AS url_by_media FROM ({MEDIA_URL_COUNTS}) GROUP BY ALL
) USING (request_seq)
WHERE least(ts_ns, item_id, company_id, category_id, up_ts) >= 0
QUALIFY row_number() OVER (PARTITION BY item_id, ts_ns ORDER BY request_seq DESC) = 1"""

STREAM_DEDUP_EVENTS = f"""WITH {EVENTS_CTE}
SELECT item_id, ts_ns, arrival_seq, company_id, origin, country, event, is_created, up_ts, deliveries
FROM events JOIN (SELECT item_id, ts_ns, count(*) AS deliveries FROM upload_events GROUP BY ALL)
    USING (item_id, ts_ns)"""

STREAM_ITEM_STATS = f"""
SELECT item_id, arrival_seq, written_at, stat, item_id // 10000000 AS bucket
FROM ({select_latest_rows("item_stat_writes", "item_id")})"""

STREAM_UPLOAD_STATUS_JOIN = f"""WITH {STORED_FACTS_CTES}
SELECT item_id, ts, company_id, origin, country, s.arrival_seq IS NOT NULL AS has_status,
    coalesce(is_created, false) AS is_created, coalesce(up_ts, 0) AS up_ts
FROM uploads LEFT JOIN statuses s USING (item_id, ts)"""

STREAM_ATTEMPT_TIMES = (
    f"WITH {EVENT_FACTS_CTES}, {ATTEMPTS_CTE} SELECT {ATTEMPT_COLUMNS} FROM attempts"
)

STREAM_CHANGE_LOG = f"WITH {EVENT_FACTS_CTES} {DAILY_ITEM_COUNTS}"

STREAM_CALENDAR_BUCKETS = f"""WITH {EVENTS_CTE}
SELECT grain, bucket_start, company_id, count(*) AS events, count(*) FILTER (is_created) AS created_events,
    count(DISTINCT item_id) AS items, {MEDIA_TOTAL}
FROM (SELECT *, unnest(['day', 'month']) AS grain, unnest([{day("ts_ns")}, {month("ts_ns")}]) AS bucket_start
    FROM events)
GROUP BY ALL"""

STREAM_MINUTE_GAUGES = f"""WITH {EVENT_FACTS_CTES}, {ATTEMPTS_CTE}, {COVERED_TICKS_CTE}
SELECT {ns_to_timestamp("tick")} AS eval_ts, count(*) AS attempts, {FAILURE_PCT} AS failure_rate, {CREATED_ITEM_COUNTS}
FROM covered GROUP BY tick"""

STREAM_UNIQUE_SELLERS = f"""WITH {EVENTS_CTE}
SELECT *, (sum(new_sellers) OVER (PARTITION BY bucket::DATE ORDER BY bucket))::BIGINT AS unique_sellers FROM (
    SELECT {bucket("joined", 10 * SECOND)} AS bucket, count(*) AS new_sellers
    FROM (SELECT min(ts_ns) AS joined FROM events GROUP BY company_id, ts_ns // {DAY}) GROUP BY ALL
)"""

STREAM_LATE_EVENTS = f"""
SELECT day, origin, count(*) FILTER (kind = 'on time') AS on_time, count(*) FILTER (kind = 'late') AS late,
    count(*) FILTER (kind = 'expired') AS expired, count(DISTINCT item_id) FILTER (kind <> 'expired') AS items
FROM (
    SELECT *, {day("ts_ns")} AS day,
        CASE WHEN {DELAY_SECONDS} >= 86400 THEN 'expired' WHEN received_at::DATE > day THEN 'late'
            ELSE 'on time' END AS kind
    FROM upload_events
) GROUP BY ALL"""

STREAM_ROLLUP_CASCADE = f"SELECT * EXCLUDE (active_months) FROM ({build_seller_stats_query(EVENT_FACTS_CTES, SELLER_MONTH_KEY)})"

STREAM_DAILY_TRIES = f"""WITH {EVENTS_CTE}
SELECT {bucket("ts_ns", DAY)} AS window_start, count(*) AS tries, {ns_to_timestamp("min(ts_ns)")} AS first_try,
    {ns_to_timestamp("max(ts_ns)")} AS last_try
FROM events GROUP BY ALL"""

_TIMELY_FACTS = EVENT_FACTS_CTES.replace(
    "upload_events", f"upload_events WHERE received_at::DATE <= {day('ts_ns')} + 1"
)

_ATTEMPTS_BY_THE_NEXT_DAY = f"""
attempts AS (
    SELECT u.item_id, company_id, country, origin, {ATTEMPT_AGGREGATES}
    FROM (SELECT item_id, company_id, country, origin, min(ts) AS ts FROM uploads GROUP BY ALL) u
        JOIN statuses s ON s.item_id = u.item_id AND s.ts // {DAY} <= u.ts // {DAY} + 1
    GROUP BY u.item_id, company_id, country, origin
)"""

STREAM_ROLLUPS_WITH_EXPIRY = f"""
SELECT * EXCLUDE (active_months, today), {day("ts")} < date_trunc('month', today - 2) AS sealed
FROM ({build_seller_stats_query(_TIMELY_FACTS, SELLER_MONTH_KEY, attempts=_ATTEMPTS_BY_THE_NEXT_DAY)}),
    (SELECT max(received_at)::DATE AS today FROM upload_events)
WHERE {day("ts")} + INTERVAL 1 YEAR > today"""

STREAM_ALERTS = FIRED_ALERTS

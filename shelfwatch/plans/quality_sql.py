"""DuckDB reference SQL for the data quality queries."""

from shelfwatch.plans.common_sql import (
    EVENTS_CTE,
    STORED_FACTS_CTES,
    select_latest_rows,
    day,
)

DELAY_SECONDS = "(epoch_us(received_at) - ts_ns // 1000) / 1e6"

EVENT_VALIDATION = """
SELECT * FROM (
    SELECT arrival_seq, unnest([
        CASE WHEN ts_ns = 0 OR item_id = 0 OR company_id = 0 OR category_id = 0 THEN 'missing_id' END,
        CASE WHEN origin NOT IN ('upload/ui', 'upload/api', 'update/manual') THEN 'unknown_origin' END,
        CASE WHEN NOT regexp_full_match(country, '[A-Z][A-Z]') THEN 'bad_country' END,
        CASE WHEN if(is_created, event <> 'SAVE', event NOT IN ('UPDATE', 'ERROR')) THEN 'wrong_event' END,
        CASE WHEN is_created AND up_ts = 0 THEN 'no_publish_time' END,
        CASE WHEN NOT is_created AND up_ts > 0 THEN 'stray_publish_time' END,
        CASE WHEN up_ts > 0 AND up_ts < ts_ns THEN 'published_early' END
    ]) AS rule, item_id, ts_ns FROM upload_events
) WHERE rule IS NOT NULL"""

REDELIVERY_AUDIT = f"""
SELECT {day("ts_ns")} AS day, sum(n)::BIGINT AS deliveries, count(*) AS events, count(*) FILTER (n > 1) AS repeated,
    count(*) FILTER (variants > 1) AS changed, count(*) FILTER (flips) AS flipped
FROM (
    SELECT ts_ns, count(*) AS n, arg_min(is_created, arrival_seq) <> arg_max(is_created, arrival_seq) AS flips,
        count(DISTINCT (company_id, category_id, origin, list_sort(map_entries(media)), country,
            list_sort(map_entries(url_by_media)), event, attempt_id, request_id, up_ts, is_created, origin_id,
            data)) AS variants
    FROM upload_events GROUP BY item_id, ts_ns
) GROUP BY ALL"""

ARRIVAL_DELAY_PROFILE = f"""
SELECT day, band, n, 100 * n / sum(n) OVER (PARTITION BY day) AS share_pct, max_delay_seconds FROM (
    SELECT received_at::DATE AS day,
        CASE WHEN delay < 0 THEN 'early' WHEN delay < 1 THEN 'second' WHEN delay < 60 THEN 'minute'
            WHEN delay < 3600 THEN 'hour' WHEN delay < 86400 THEN 'day' ELSE 'beyond' END AS band,
        count(*) AS n, max(delay) AS max_delay_seconds
    FROM (SELECT received_at, {DELAY_SECONDS} AS delay FROM upload_events) GROUP BY ALL
)"""

LATE_EVENT_RESTATEMENT = f"""WITH {EVENTS_CTE},
in_time AS (FROM upload_events WHERE received_at < {day("ts_ns")} + INTERVAL 1 DAY),
views AS (SELECT true AS at_close, * FROM ({select_latest_rows("in_time", "item_id, ts_ns")}) UNION ALL SELECT false, *
    FROM events)
SELECT {day("ts_ns")} AS day, company_id,
    count(DISTINCT item_id) FILTER (at_close) AS items_at_close,
    count(DISTINCT item_id) FILTER (NOT at_close) AS items_final,
    count(DISTINCT item_id) FILTER (at_close AND is_created) AS created_at_close,
    count(DISTINCT item_id) FILTER (NOT at_close AND is_created) AS created_final
FROM views GROUP BY 1, 2 HAVING items_at_close <> items_final OR created_at_close <> created_final"""

FACT_RECONCILIATION = f"""WITH {STORED_FACTS_CTES}
SELECT item_id, ts, 'no_status' AS problem, company_id, NULL::BOOLEAN AS is_created,
    item_id IN (SELECT item_id FROM statuses) AS item_known
FROM uploads ANTI JOIN statuses USING (item_id, ts)
UNION ALL
SELECT item_id, ts, 'no_upload', NULL, is_created, item_id IN (SELECT item_id FROM uploads)
FROM statuses ANTI JOIN uploads USING (item_id, ts)"""

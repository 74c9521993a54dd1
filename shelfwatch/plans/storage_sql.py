"""DuckDB reference SQL for the storage queries."""

from shelfwatch.plans.common_sql import (
    AS_OF,
    CUTOFF,
    DAY,
    EVENTS_CTE,
    STORED_FACTS_CTES,
    select_latest_rows,
    day,
    month,
    ns_to_timestamp,
)
from shelfwatch.plans.rollups_sql import TRIES_CTE

STORE_ITEM_ATTRIBUTES = f"""WITH {EVENTS_CTE}
SELECT ts_ns AS ts, item_id, company_id, category_id, origin, media, country, url_by_media,
    strftime({day("ts_ns")}, '%Y%m')::INT AS yyyymm
FROM events"""

STORE_ITEM_STATUSES = f"""WITH {EVENTS_CTE}
SELECT ts_ns AS ts, item_id, is_created, up_ts, strftime({day("ts_ns")}, '%Y%m%d')::INT AS yyyymmdd FROM events"""

STATUS_RANGE_SCAN = f"""WITH {STORED_FACTS_CTES}
SELECT item_id, ts, {ns_to_timestamp("ts")} AS event_time, is_created, up_ts FROM statuses
WHERE ts >= epoch_ns(TIMESTAMP '2025-01-31 18:00:00') AND ts < epoch_ns(TIMESTAMP '2025-02-03 00:00:00')"""

COMPACT_UPLOADS = f"""WITH {STORED_FACTS_CTES}
SELECT u.*, versions
FROM uploads u JOIN (SELECT item_id, ts, count(*) AS versions FROM item_uploads GROUP BY ALL) USING (item_id, ts)"""

ITEM_STAT_UPSERT = f"""
SELECT item_id, stat, item_id // 10000000 AS bucket,
    CASE WHEN written_at < {CUTOFF} THEN 'kept'
        WHEN item_id IN (SELECT item_id FROM item_stat_writes WHERE written_at < {CUTOFF}) THEN 'updated'
        ELSE 'inserted' END AS change
FROM ({select_latest_rows("item_stat_writes", "item_id")})"""

FACT_RETENTION = f"""WITH {STORED_FACTS_CTES}
SELECT table_name, {day("ts")} AS day, count(*) AS rows_before, count(*) FILTER (ts > {AS_OF} - {DAY}) AS rows_kept,
    rows_before - rows_kept AS rows_removed
FROM (SELECT 'item_uploads' AS table_name, ts FROM uploads UNION ALL SELECT 'item_statuses', ts FROM statuses)
GROUP BY 1, 2"""

ROLLUP_RETENTION = f"""WITH {STORED_FACTS_CTES}, {TRIES_CTE}
SELECT table_name, month, count(*) AS rows_before, count(*) FILTER (epoch_ns(month + lifetime) > {AS_OF}) AS rows_kept
FROM (
    SELECT month, unnest(['monthly', 'long_term']) AS table_name,
        unnest([INTERVAL 1 MONTH, INTERVAL 1 YEAR]) AS lifetime
    FROM (SELECT DISTINCT {month("ts")} AS month, company_id, country FROM tries)
) GROUP BY ALL"""

PARTITION_BALANCE = f"""
WITH placed AS (
    SELECT 'item_uploads' AS table_name, strftime({day("ts")}, '%Y%m')::BIGINT AS partition_no, item_id, ts
    FROM item_uploads
    UNION ALL SELECT 'item_statuses', strftime({day("ts")}, '%Y%m%d')::BIGINT, item_id, ts FROM item_statuses
    UNION ALL SELECT 'item_stat_writes', item_id // 10000000, item_id, 0 FROM item_stat_writes
)
SELECT *, 100 * row_count / sum(row_count) OVER w AS share_pct, row_count / avg(row_count) OVER w AS skew
FROM (SELECT table_name, partition_no, count(*) AS row_count, count(DISTINCT (item_id, ts)) AS key_count
    FROM placed GROUP BY ALL)
WINDOW w AS (PARTITION BY table_name)"""

"""DuckDB reference SQL for the attempt queries."""

from shelfwatch.plans.common_sql import (
    ATTEMPT_COLUMNS,
    ATTEMPT_AGGREGATES,
    ATTEMPTS_CTE,
    EVENTS_CTE,
    SECOND,
    STORED_FACTS_CTES,
    WITH_ATTEMPTS,
    bucket,
    select_latest_rows,
)

ATTEMPT_TIMES = f"{WITH_ATTEMPTS} SELECT {ATTEMPT_COLUMNS} FROM attempts"

ATTEMPT_TIMES_FIRST_OUTCOME = f"""{WITH_ATTEMPTS}
SELECT date_create, item_id, company_id, country, origin, first_created AS is_created, attempt,
    if(first_created, full_time, 0) AS full_time
FROM attempts"""

ATTEMPT_TIMES_BY_BLOCK = f"""WITH {STORED_FACTS_CTES}
SELECT block_start, {ATTEMPT_COLUMNS} FROM (
    SELECT {bucket("u.ts", 10 * SECOND)} AS block_start, item_id, company_id, country, origin, {ATTEMPT_AGGREGATES}
    FROM uploads u LEFT JOIN statuses s USING (item_id)
    GROUP BY 1, 2, 3, 4, 5
)"""

SQL_TABLE_PREVIEW = f"{ATTEMPT_TIMES} ORDER BY item_id, date_create, company_id, origin, country NULLS FIRST LIMIT 10"

INCREMENTAL_ATTEMPT_REFRESH = f"""
WITH {EVENTS_CTE},
added AS (SELECT ts_ns AS ts, * FROM events),
earlier AS ({ATTEMPT_TIMES}),
later AS (
    WITH uploads AS (
        SELECT ts, item_id, company_id, country, origin
        FROM ({select_latest_rows("item_uploads", "item_id, ts")}) ANTI JOIN added USING (item_id, ts)
        UNION ALL SELECT ts, item_id, company_id, country, origin FROM added
    ), statuses AS (
        SELECT ts, item_id, is_created, up_ts
        FROM ({select_latest_rows("item_statuses", "item_id, ts")}) ANTI JOIN added USING (item_id, ts)
        UNION ALL SELECT ts, item_id, is_created, up_ts FROM added
    ), {ATTEMPTS_CTE}
    SELECT {ATTEMPT_COLUMNS} FROM attempts
)
SELECT n.*, if(o.item_id IS NULL, 'inserted', 'updated') AS change
FROM (FROM later EXCEPT FROM earlier) n
LEFT JOIN earlier o ON n.item_id = o.item_id AND n.company_id = o.company_id AND n.origin = o.origin
    AND n.country IS NOT DISTINCT FROM o.country
UNION ALL
SELECT o.*, 'deleted'
FROM earlier o
ANTI JOIN later n ON n.item_id = o.item_id AND n.company_id = o.company_id AND n.origin = o.origin
    AND n.country IS NOT DISTINCT FROM o.country"""

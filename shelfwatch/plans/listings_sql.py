"""DuckDB reference SQL for the listing and seller queries."""

from shelfwatch.plans.common_sql import (
    DAY,
    EVENTS_CTE,
    FAILURE_PCT,
    HOUR,
    SECOND,
    STORED_FACTS_CTES,
    day,
    month,
    ns_to_timestamp,
)
from shelfwatch.plans.rollups_sql import TRIES_CTE

MEDIA_TOTAL = "coalesce(sum(list_sum(map_values(media))), 0)::BIGINT AS media_total"

_WITH_CYCLES = f"""WITH {EVENTS_CTE},
in_cycles AS (
    SELECT *, count(*) FILTER (is_created) OVER w - is_created::INT + 1 AS cycle_no, lead(ts_ns) OVER w AS next_ns
    FROM events WINDOW w AS (PARTITION BY item_id ORDER BY ts_ns)
)"""

RETRY_CYCLES = f"""{_WITH_CYCLES}
SELECT item_id, cycle_no, arg_min(company_id, ts_ns) AS company_id, min(ts_ns) AS first_ts, max(ts_ns) AS last_ts,
    count(*) AS tries, count(*) FILTER (event = 'ERROR') AS errors, arg_max(is_created, ts_ns) AS is_created,
    CASE WHEN arg_max(is_created AND up_ts > 0, ts_ns)
        THEN (arg_max(up_ts, ts_ns) - min(ts_ns)) / 1e9 END AS publish_seconds
FROM in_cycles GROUP BY item_id, cycle_no"""

SUCCESS_BY_TRY = f"""{_WITH_CYCLES}
SELECT origin, try_no, count(*) AS tries, count(*) FILTER (is_created) AS created,
    count(next_ns) FILTER (NOT is_created) AS retried, count(*) FILTER (NOT is_created AND next_ns IS NULL) AS given_up,
    100 * avg(is_created::INT) AS success_pct, avg(next_ns - ts_ns) FILTER (NOT is_created) / 1e9 AS mean_pause_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY item_id, cycle_no ORDER BY ts_ns) AS try_no FROM in_cycles)
GROUP BY ALL"""

STUCK_ITEMS = f"""WITH {EVENTS_CTE},
marked AS (SELECT *, max(ts_ns) FILTER (is_created) OVER (PARTITION BY item_id) AS created_ns FROM events)
SELECT item_id, arg_max(company_id, ts_ns) AS company_id, arg_max(event, ts_ns) AS last_event, count(*) AS failed_tries,
    {ns_to_timestamp("min(ts_ns)")} AS waiting_since,
    ((SELECT max(ts_ns) FROM events) - min(ts_ns)) // {SECOND} AS waiting_seconds,
    count(created_ns) > 0 AS created_before
FROM marked WHERE created_ns IS NULL OR ts_ns > created_ns GROUP BY item_id"""

BACKLOG_SERIES = f"""
WITH cycles AS ({RETRY_CYCLES}),
hours AS (SELECT day_no * 24 + unnest(range(24)) AS hour_no
    FROM (SELECT DISTINCT ts_ns // {DAY} AS day_no FROM upload_events))
SELECT *, (sum(opened - closed) OVER (ORDER BY bucket))::BIGINT AS backlog FROM (
    SELECT {ns_to_timestamp(f"hour_no * {HOUR}")} AS bucket,
        (SELECT count(*) FROM cycles WHERE first_ts // {HOUR} = hour_no) AS opened,
        (SELECT count(*) FROM cycles WHERE is_created AND last_ts // {HOUR} = hour_no) AS closed
    FROM hours
)"""

ITEM_ATTRIBUTE_HISTORY = f"""WITH {STORED_FACTS_CTES},
marked AS (
    SELECT *, lag(ts) OVER w IS NULL OR company_id <> lag(company_id) OVER w OR category_id <> lag(category_id) OVER w
        OR country IS DISTINCT FROM lag(country) OVER w AS changes
    FROM uploads WINDOW w AS (PARTITION BY item_id ORDER BY ts)
),
versions AS (
    SELECT item_id, version_no, company_id, category_id, country, min(ts) AS valid_from, count(*) AS tries
    FROM (SELECT *, count(*) FILTER (changes) OVER (PARTITION BY item_id ORDER BY ts) AS version_no FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (tries), lead(valid_from) OVER (PARTITION BY item_id ORDER BY version_no) AS valid_to, tries
FROM versions"""

SELLER_MONTH_CHANGE = f"""WITH {STORED_FACTS_CTES},
months AS (SELECT company_id, {month("ts")} AS month, count(DISTINCT item_id) AS n FROM uploads GROUP BY ALL),
moved AS (SELECT company_id, (month + INTERVAL 1 MONTH)::DATE AS month, n AS previous FROM months)
SELECT company_id, month, coalesce(n, 0) AS items, coalesce(previous, 0) AS previous_items,
    100 * (coalesce(n, 0) - previous) / previous AS change_pct
FROM months FULL JOIN moved USING (company_id, month) WHERE month <= (SELECT max(month) FROM months)"""

SELLER_COHORTS = f"""WITH {STORED_FACTS_CTES},
weeks AS (SELECT DISTINCT company_id, date_trunc('week', {day("ts")})::DATE AS week FROM uploads),
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT company_id, min(week) AS cohort_week FROM weeks GROUP BY ALL)
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size, count(*) AS active_sellers,
    100 * count(*) / cohort_size AS retained_pct
FROM weeks JOIN firsts USING (company_id) GROUP BY 1, 2, 3"""

CATEGORY_SCORECARD = f"""WITH {STORED_FACTS_CTES}, {TRIES_CTE}
SELECT *, rank() OVER (PARTITION BY month ORDER BY items DESC) AS place FROM (
    SELECT {month("ts")} AS month, category_id, count(*) AS tries, count(DISTINCT item_id) AS items,
        count(DISTINCT company_id) AS sellers, count(DISTINCT item_id) FILTER (is_created) AS created_items,
        {FAILURE_PCT} AS failure_pct, {MEDIA_TOTAL}
    FROM tries GROUP BY ALL
)"""

MEDIA_HOST_FAILURES = f"""WITH {EVENTS_CTE},
links AS (
    SELECT arrival_seq, company_id, is_created, entry.key[strpos(entry.key, ':') + 1:] AS url, entry.value AS n
    FROM (SELECT *, unnest(map_entries(url_by_media)) AS entry FROM events)
)
SELECT CASE WHEN contains(url, '://') THEN translate(regexp_split_to_array(url[strpos(url, '://') + 3:], '[/:?#]')[1],
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS host,
    count(DISTINCT url) AS urls, sum(n)::BIGINT AS links, count(DISTINCT arrival_seq) AS tries,
    100 * count(DISTINCT arrival_seq) FILTER (NOT is_created) / tries AS failure_pct,
    count(DISTINCT company_id) AS sellers
FROM links GROUP BY 1"""

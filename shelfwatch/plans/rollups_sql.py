"""DuckDB reference SQL for the rollup queries."""

from shelfwatch.plans.common_sql import (
    ATTEMPTS_CTE,
    DAY,
    SECOND,
    SEGMENT,
    STORED_FACTS_CTES,
    day,
    month,
)

TRIES_CTE = "tries AS (SELECT u.*, s.is_created FROM uploads u JOIN statuses s USING (item_id, ts))"
SELLER_MONTH_KEY = (
    f"{{ts: epoch_ns({month('ts')}), company_id: company_id, country: country}}"
)


def build_seller_stats_query(
    facts_ctes: str,
    group_key: str,
    item: str = "item_id",
    matches: str = "true",
    media_from: str = "keyed",
    attempts: str = ATTEMPTS_CTE,
) -> str:
    """Build the SQL for seller statistics grouped by the ``group_key`` struct, counting distinct ``item`` values."""
    return f"""
WITH {facts_ctes}, {attempts}, {TRIES_CTE},
keyed AS (SELECT *, {group_key} AS k, {item} AS item FROM tries),
observed AS (
    SELECT t.k, t.media, coalesce(a.attempt, 0) AS attempt, coalesce(a.full_time, 0) AS full_time
    FROM keyed t LEFT JOIN attempts a ON a.item_id = t.item_id AND {day("a.start_ns")} = {day("t.ts")} AND {matches}
),
totals AS (
    SELECT k, count(DISTINCT {month("ts")}) AS active_months, count(DISTINCT item) FILTER (is_created) AS first_time
    FROM keyed GROUP BY k
),
media_sums AS (
    SELECT k, map_from_entries(list((kind, n))) AS media FROM (
        SELECT k, entry.key AS kind, sum(entry.value)::BIGINT AS n
        FROM (SELECT k, unnest(map_entries(media)) AS entry FROM {media_from}) GROUP BY ALL
    ) GROUP BY k
),
category_items AS (
    SELECT k, map_from_entries(list((category_id, n))) AS categories
    FROM (SELECT k, category_id, count(DISTINCT item) AS n FROM keyed GROUP BY ALL) GROUP BY k
),
origin_items AS (
    SELECT k, map_from_entries(list((origin, n))) AS origins
    FROM (SELECT k, origin, count(DISTINCT item) AS n FROM keyed GROUP BY ALL) GROUP BY k
),
moments AS (
    SELECT k, avg(attempt) AS attempt_time_mean, stddev_pop(attempt) AS attempt_time_stddev,
        avg(full_time) AS full_time_mean, stddev_pop(full_time) AS full_time_stddev, count(*) AS observations
    FROM observed GROUP BY k
)
SELECT unnest(k), active_months, first_time, coalesce(media, MAP {{}}) AS media, categories, origins,
    moments.* EXCLUDE (k)
FROM totals JOIN category_items USING (k) JOIN origin_items USING (k) JOIN moments USING (k) LEFT JOIN media_sums
    USING (k)"""


LONG_TERM_SELLER_STATS = f"SELECT * EXCLUDE (active_months) FROM ({build_seller_stats_query(STORED_FACTS_CTES, SELLER_MONTH_KEY)})"

MONTHLY_SELLER_STATS = (
    f"SELECT * EXCLUDE (observations) FROM ({LONG_TERM_SELLER_STATS})"
)

MONTHLY_STATS_LITERAL = f"""
SELECT * EXCLUDE (active_months, observations) REPLACE (least(first_time, 1) AS first_time)
FROM ({build_seller_stats_query(STORED_FACTS_CTES, SELLER_MONTH_KEY, matches=f"t.ts % {DAY} < {SECOND}", media_from="observed")})"""

YEARLY_SELLER_TOTALS = build_seller_stats_query(
    STORED_FACTS_CTES,
    f"{{year: year({day('ts')})::INT, company_id: company_id}}",
    item=f"[item_id::TEXT, {month('ts')}::TEXT, country]",
)

_SEGMENT_KEY = f"{{segment: {SEGMENT}}}"

MARKET_ROLLUP_MERGE = f"SELECT * EXCLUDE (active_months) FROM ({build_seller_stats_query(STORED_FACTS_CTES, _SEGMENT_KEY)})"

_CROSS_COUNTRY_KEY = f"{{ts: epoch_ns({month('ts')}), company_id: company_id}}"

SELLER_MONTH_TOTALS = f"SELECT * EXCLUDE (active_months) FROM ({build_seller_stats_query(STORED_FACTS_CTES, _CROSS_COUNTRY_KEY)})"

_ITEM_COUNTS = """count(DISTINCT item_id) AS items,
    count(DISTINCT item_id) FILTER (s.is_created) AS created_items,
    count(DISTINCT item_id) FILTER (NOT s.is_created) AS tried_items"""

DAILY_ITEM_COUNTS = f"""
SELECT {day("u.ts")} AS day, company_id, country, origin, {_ITEM_COUNTS}
FROM uploads u JOIN statuses s USING (item_id) GROUP BY ALL"""

DAILY_CHANGE_LOG = f"""WITH {STORED_FACTS_CTES}
SELECT epoch_ns(day) AS ts, company_id, country,
    map_from_entries(list((origin, items))) AS origins,
    coalesce(map_from_entries(list((origin, created_items)) FILTER (created_items > 0)), MAP {{}}) AS item_origins,
    coalesce(map_from_entries(list((origin, tried_items)) FILTER (tried_items > 0)), MAP {{}}) AS try_item_origins
FROM ({DAILY_ITEM_COUNTS}) GROUP BY ALL"""

CHANGE_LOG_BY_MONTH = f"""WITH {STORED_FACTS_CTES}
SELECT {month("u.ts")} AS month, company_id, origin, {_ITEM_COUNTS},
    count(DISTINCT (item_id, u.ts // {DAY})) AS item_days
FROM uploads u JOIN statuses s USING (item_id) GROUP BY ALL"""

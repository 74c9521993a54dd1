"""DuckDB reference SQL for the chart queries."""

from shelfwatch.plans.common_sql import (
    FAILURE_PCT,
    HOUR,
    SECOND,
    WITH_ATTEMPTS,
    bucket,
    day,
)

_HOUR_BUCKET = f"{bucket('start_ns', HOUR)} AS bucket"

THROUGHPUT_SERIES = f"""{WITH_ATTEMPTS}
SELECT width_seconds, {bucket("start_ns", f"width_seconds::BIGINT * {SECOND}")} AS bucket, count(*) AS n,
    count(*) FILTER (is_created) AS n_created, {FAILURE_PCT} AS failure_pct, avg(attempt) AS avg_attempt
FROM (SELECT *, unnest([1, 60, 3600]) AS width_seconds FROM attempts) GROUP BY ALL"""

LATENCY_HISTOGRAM = f"""{WITH_ATTEMPTS},
binned AS (
    SELECT origin, CASE WHEN attempt < 0 THEN 0 WHEN attempt >= 120 THEN 25 ELSE attempt // 5 + 1 END AS own_bin,
        unnest(range(26))::INT AS bin
    FROM attempts WHERE is_created
)
SELECT origin, bin, if(bin = 0, NULL, 5 * (bin - 1)) AS lower_seconds, count(*) FILTER (own_bin = bin) AS n,
    100 * avg((own_bin <= bin)::INT) AS cumulative_pct
FROM binned GROUP BY ALL"""

LATENCY_PERCENTILES = f"""{WITH_ATTEMPTS}
SELECT day, origin, n, times[(n * 50 + 99) // 100] AS p50, times[(n * 90 + 99) // 100] AS p90,
    times[(n * 99 + 99) // 100] AS p99, times[n] AS slowest
FROM (
    SELECT {day("start_ns")} AS day, origin, count(*) AS n, list(attempt ORDER BY attempt) AS times
    FROM attempts WHERE is_created GROUP BY ALL
)"""

LATENCY_CONTROL_CHART = f"""{WITH_ATTEMPTS}
SELECT *, value < lower_limit OR value > upper_limit AS breach FROM (
    SELECT *, avg(value) OVER () AS centre, centre - 3 * stddev_pop(value) OVER () AS lower_limit,
        centre + 3 * stddev_pop(value) OVER () AS upper_limit
    FROM (SELECT {_HOUR_BUCKET}, count(*) AS n, avg(attempt) AS value FROM attempts GROUP BY ALL)
)"""

FAILURE_CONTROL_CHART = f"""{WITH_ATTEMPTS}
SELECT *, least(centre + 3 * sqrt(centre * (100 - centre) / n), 100) AS upper_limit, failure_pct > upper_limit AS breach
FROM (
    SELECT {_HOUR_BUCKET}, count(*) AS n, {FAILURE_PCT} AS failure_pct, (SELECT {FAILURE_PCT} FROM attempts) AS centre
    FROM attempts GROUP BY bucket
)"""

SLOW_ATTEMPTS = f"""{WITH_ATTEMPTS}
SELECT item_id, company_id, country, origin, date_create, attempt, tries,
    avg(attempt) OVER () + 3 * stddev_pop(attempt) OVER () AS upper_bound
FROM attempts QUALIFY attempt > upper_bound"""

TOP_FAILING_SELLERS = f"""{WITH_ATTEMPTS}
SELECT day, row_number() OVER (PARTITION BY day ORDER BY failed DESC, company_id) AS place, * EXCLUDE (day),
    100 * failed / sum(failed) OVER (PARTITION BY day) AS day_share_pct
FROM (
    SELECT {day("start_ns")} AS day, company_id, count(*) AS attempts, count(*) FILTER (NOT is_created) AS failed,
        {FAILURE_PCT} AS failure_pct
    FROM attempts GROUP BY ALL
) WHERE failed > 0 QUALIFY place <= 10"""

INCIDENT_ATTRIBUTION = f"""{WITH_ATTEMPTS},
members AS (
    SELECT bucket, dimension, member, count(*) AS attempts, count(*) FILTER (NOT is_created) AS failed FROM (
        SELECT {_HOUR_BUCKET}, is_created, unnest(['origin', 'country', 'seller']) AS dimension,
            unnest([origin, country, company_id::TEXT]) AS member
        FROM attempts
    ) GROUP BY ALL
)
SELECT *, 100 * failed / sum(failed) OVER w AS share_pct FROM members
WINDOW w AS (PARTITION BY bucket, dimension)
QUALIFY 2 * sum(failed) OVER w > sum(attempts) OVER w
    AND row_number() OVER (PARTITION BY bucket, dimension ORDER BY failed DESC, member NULLS FIRST) = 1"""

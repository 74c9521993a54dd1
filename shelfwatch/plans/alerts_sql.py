"""DuckDB reference SQL for the alert and sample queries."""

from shelfwatch.plans.common_sql import BREACH_CONDITION, SECOND
from shelfwatch.plans.gauges_sql import SELECT_SAMPLES, build_gauge_series_query

_HELD_SECONDS = "(epoch_us(eval_ts) - epoch_us(active_since)) / 1e6"
_FIRED_AT = f"min(eval_ts) FILTER ({_HELD_SECONDS} >= for_seconds) AS fired_at"
_DISTINCT_SAMPLES_CTE = """
samples AS (SELECT DISTINCT * REPLACE (if(isnan(value), NULL, value) AS value) FROM metric_samples)"""


def _build_run_ctes(
    samples: str = "metric_samples", rules: str = "alert_rules", rule_key: str = "alert"
) -> str:
    return f"""
evaluations AS (
    SELECT {rule_key}, deployment_id, eval_ts, bool_or(breach) AS holds, min(value) FILTER (breach) AS value,
        max(value) FILTER (breach) AS max_value, min(segment) FILTER (breach) AS segment
    FROM (SELECT *, {BREACH_CONDITION} AS breach FROM {samples} JOIN {rules} USING (metric)) GROUP BY ALL
),
linked AS (
    SELECT *, lead(eval_ts) OVER w AS next_ts,
        coalesce(lag(holds) OVER w AND eval_ts <= lag(eval_ts) OVER w + INTERVAL 15 SECOND, false) AS goes_on
    FROM evaluations WINDOW w AS (PARTITION BY {rule_key}, deployment_id ORDER BY eval_ts)
),
runs AS (
    SELECT *, max(eval_ts) FILTER (NOT goes_on) OVER (PARTITION BY {rule_key},
        deployment_id ORDER BY eval_ts) AS active_since
    FROM linked JOIN {rules} USING ({rule_key}) WHERE holds
)"""


ALERT_STATES = f"""WITH {_build_run_ctes()}
SELECT alert, deployment_id, eval_ts, if({_HELD_SECONDS} >= for_seconds, 'firing', 'pending') AS state, active_since,
    value, severity, component, replace(summary, '{{{{ $value }}}}', value::TEXT) AS summary
FROM runs"""

_BOARD_TIME = "TIMESTAMPTZ '2025-02-03 12:00:00+00'"

ALERT_BOARD = f"""WITH known AS (FROM metric_samples WHERE eval_ts <= {_BOARD_TIME}), {_build_run_ctes("known")},
newest AS (
    SELECT alert, deployment_id, max(eval_ts) FILTER (known.metric = alert_rules.metric) AS eval_ts
    FROM alert_rules, known GROUP BY ALL
),
active AS (
    SELECT alert, deployment_id, eval_ts, if({_HELD_SECONDS} >= for_seconds, 'firing', 'pending') AS state,
        active_since, value
    FROM runs WHERE eval_ts >= {_BOARD_TIME} - INTERVAL 15 SECOND
),
fired AS (
    SELECT alert, deployment_id, count(fired_at) AS fired_runs, max(fired_at) AS last_fired_at
    FROM (SELECT alert, deployment_id, active_since, {_FIRED_AT} FROM runs GROUP BY ALL) GROUP BY ALL
)
SELECT alert, deployment_id, coalesce(state, 'inactive') AS state, eval_ts AS last_eval_ts, active_since, value,
    coalesce(fired_runs, 0) AS fired_runs, last_fired_at, severity, component,
    replace(summary, '{{{{ $value }}}}', value::TEXT) AS summary, description
FROM newest JOIN alert_rules USING (alert) LEFT JOIN active USING (alert, deployment_id, eval_ts)
    LEFT JOIN fired USING (alert, deployment_id)"""

ALERT_EPISODES = f"""WITH {_build_run_ctes()}
SELECT alert, deployment_id, active_since, {_FIRED_AT}, max(eval_ts) AS last_ts,
    min(value) AS min_value, max(max_value) AS max_value,
    arg_max(CASE WHEN next_ts IS NULL THEN 'open' WHEN next_ts <= eval_ts + INTERVAL 15 SECOND THEN 'cleared'
        ELSE 'gap' END,
        eval_ts) AS ending
FROM runs GROUP BY ALL"""

FIRED_ALERTS = f"""WITH {_build_run_ctes()}
SELECT alert, deployment_id, active_since, {_FIRED_AT}, severity, component
FROM runs GROUP BY ALL HAVING fired_at IS NOT NULL"""

ALERT_THRESHOLD_BACKTEST = f"""
WITH variants AS (
    SELECT * REPLACE (threshold * (threshold_pct / 100) AS threshold)
    FROM (SELECT *, unnest([75, 100, 125]) AS threshold_pct FROM alert_rules)
), {_build_run_ctes(rules="variants", rule_key="alert, threshold_pct")}
SELECT alert, threshold_pct, hold_pct,
    count(DISTINCT (deployment_id, active_since)) FILTER (holds) AS runs,
    count(DISTINCT (deployment_id, active_since))
        FILTER ({_HELD_SECONDS} >= for_seconds * hold_pct / 100) AS fired_runs,
    count(*) FILTER ({_HELD_SECONDS} >= for_seconds * hold_pct / 100) AS firing_ticks
FROM (SELECT alert, threshold_pct, unnest([50, 100, 200]) AS hold_pct FROM variants)
LEFT JOIN runs USING (alert, threshold_pct) GROUP BY ALL"""

IDLE_SEGMENT_ALERT = f"""
WITH idle_rule AS (SELECT 'idle' AS alert, 'created_items' AS metric, '==' AS op, 0::DOUBLE AS threshold),
segments AS (FROM metric_samples WHERE segment IN ('Global', 'RU')), {_build_run_ctes("segments", "idle_rule")}
SELECT deployment_id, eval_ts, segment AS idle_segment, active_since,
    if({_HELD_SECONDS} >= 600, 'firing', 'pending') AS state
FROM runs"""

ALERTS_FROM_UPLOADS = f"""
WITH gauges AS ({build_gauge_series_query(15 * SECOND)}),
replayed AS (SELECT 0 AS deployment_id, * FROM ({SELECT_SAMPLES})), {_build_run_ctes("replayed")}
SELECT alert, active_since, {_FIRED_AT}, max(eval_ts) AS last_ts, severity
FROM runs GROUP BY ALL HAVING fired_at IS NOT NULL"""

METRIC_DOWNSAMPLE = f"""WITH {_DISTINCT_SAMPLES_CTE}
SELECT deployment_id, metric, segment, time_bucket(INTERVAL 5 MINUTE, eval_ts) AS bucket, count(*) AS samples,
    count(value) AS usable, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    arg_max(value, eval_ts) AS latest_value
FROM samples GROUP BY ALL"""

METRIC_GAPS = f"""WITH {_DISTINCT_SAMPLES_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY deployment_id, metric, segment ORDER BY eval_ts) AS place
    FROM samples)
SELECT deployment_id, metric, segment, lag(eval_ts) OVER w AS gap_start, eval_ts AS gap_end,
    (epoch_us(eval_ts) - lag(epoch_us(eval_ts)) OVER w) / 1e6 AS gap_seconds,
    place - lag(place) OVER w - 1 AS unusable_samples
FROM numbered WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY deployment_id, metric, segment ORDER BY eval_ts)
QUALIFY gap_seconds > 15"""

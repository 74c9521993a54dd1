"""Alert evaluation: a rule is pending from its first breach and fires once its hold time has elapsed.

A *run* is a sequence of consecutive evaluations that breach a rule. It ends at a non-breaching
evaluation or at a gap of more than one evaluation interval.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwatch.functions.clock import HOUR, SECOND, period_number, seconds_between
from shelfwatch.functions.columns import ColumnOrName
from shelfwatch.functions.market import GLOBAL, HOME, SEGMENTS
from shelfwatch.operators.keyed import union_by_name

EVALUATION_STEP = 15 * SECOND
IDLE_SECONDS = 600
VALUE_PLACEHOLDER = "{{ $value }}"
DEPLOYMENT_KEY = ("deployment_id",)


def breaches_threshold() -> Column:
    """Return whether a sample's ``value`` satisfies its rule's ``op`` and ``threshold``. NaN never does."""
    return F.expr("""NOT isnan(value) AND NOT isnan(threshold) AND CASE op
            WHEN '>' THEN value > threshold
            WHEN '<' THEN value < threshold
            WHEN '==' THEN value = threshold
        END""")


def has_held(seconds: Column | int) -> Column:
    """Return whether the run has lasted at least ``seconds`` as of this evaluation."""
    return seconds_between("active_since", "eval_ts") >= seconds


def evaluate_rules(
    samples: DataFrame, rules: DataFrame, by: Sequence[str] = DEPLOYMENT_KEY
) -> DataFrame:
    """Return one evaluation per rule, ``by`` key and timestamp at which the rule's metric was sampled.

    ``value`` and ``max_value`` are the minimum and maximum of the breaching samples across
    segments, or null if the rule isn't breached.
    """
    breach_value = F.when(breaches_threshold(), F.col("value"))
    return (
        samples.join(rules, "metric")
        .groupBy("alert", *by, "for_seconds", "eval_ts")
        .agg(F.min(breach_value).alias("value"), F.max(breach_value).alias("max_value"))
    )


def assign_runs(
    evaluations: DataFrame, series_key: Sequence[str], condition: Column
) -> DataFrame:
    """Return evaluations matching ``condition``, with run start ``active_since`` and next sample time ``next_ts``.

    Runs are detected within each hour, then linked across hour boundaries by a second window
    over one row per hour. This avoids sorting a long series in a single task.
    """
    hour_key = [*series_key, "hour"]
    hour_window = Window.partitionBy(*hour_key).orderBy("eval_ts")
    hourly_runs = (
        evaluations.withColumn("hour", period_number("eval_ts", HOUR))
        # The join below implies this filter; applying it here lets both sides reuse the same shuffle.
        .where("hour IS NOT NULL")
        .repartition(*hour_key)
        .withColumn("holds", condition)
        .withColumns(
            {
                "since": _latest_run_start(hour_window),
                "next_ts": F.lead("eval_ts").over(hour_window),
            }
        )
    )
    return (
        hourly_runs.where("holds")
        .join(_link_hourly_runs(hourly_runs, series_key), hour_key)
        .selectExpr(
            *evaluations.columns,
            "coalesce(since, head_since) AS active_since",
            "coalesce(next_ts, next_hour_ts) AS next_ts",
        )
    )


def assign_short_runs(evaluations: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Return evaluations where ``holds`` is true, with ``active_since``. Each series must already be short."""
    window = Window.partitionBy(*series_key).orderBy("eval_ts")
    first_ts = F.min("eval_ts").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return evaluations.withColumn(
        "active_since", F.coalesce(_latest_run_start(window), first_ts)
    ).where("holds")


def find_breach_runs(
    samples: DataFrame, rules: DataFrame, by: Sequence[str] = DEPLOYMENT_KEY
) -> DataFrame:
    """Evaluate the rules over the samples and assign each breach to its run."""
    return assign_runs(
        evaluate_rules(samples, rules, by),
        [*by, "alert", "for_seconds"],
        F.expr("value IS NOT NULL"),
    )


def states(
    runs: DataFrame, rules: DataFrame, by: Sequence[str] = DEPLOYMENT_KEY
) -> DataFrame:
    """Mark each breach as pending or firing, and add its rule's labels and rendered summary."""
    summary = F.replace(
        "summary", F.lit(VALUE_PLACEHOLDER), F.col("value").cast("string")
    )
    return runs.join(
        rules.select("alert", "severity", "component", "summary"), "alert"
    ).select(
        "alert",
        *by,
        "eval_ts",
        _alert_state(F.col("for_seconds")),
        "active_since",
        "value",
        "severity",
        "component",
        summary.alias("summary"),
    )


def get_fired_alerts(runs: DataFrame, by: Sequence[str] = DEPLOYMENT_KEY) -> DataFrame:
    """Return one row per run that lasted long enough to fire, with ``fired_at`` and ``last_ts``."""
    return (
        runs.groupBy("alert", *by, "active_since")
        .agg(*_run_time_aggregates())
        .where("fired_at IS NOT NULL")
    )


def last_evaluations(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every rule for every sampled deployment, with its metric's latest sample time there, or null."""
    latest_samples = samples.groupBy(*DEPLOYMENT_KEY, "metric").agg(
        F.max("eval_ts").alias("last_eval_ts")
    )
    all_rules = rules.agg(F.collect_list(F.struct(*rules.columns))).scalar()
    deployments = (
        latest_samples.select(*DEPLOYMENT_KEY).distinct().withColumn("rules", all_rules)
    )
    return deployments.select(*DEPLOYMENT_KEY, F.inline("rules")).join(
        latest_samples, [*DEPLOYMENT_KEY, "metric"], "left"
    )


def summarise_episodes(
    runs: DataFrame, by: Sequence[str] = DEPLOYMENT_KEY
) -> DataFrame:
    """Return one row per run with its start and firing times, minimum and maximum values, and end reason."""
    next_ts = F.max_by("next_ts", "eval_ts")
    end_reason = (
        F.when(next_ts.isNull(), "open")
        .when(_is_adjacent(F.max("eval_ts"), next_ts), "cleared")
        .otherwise("gap")
    )
    return runs.groupBy("alert", *by, "active_since").agg(
        *_run_time_aggregates(),
        F.min("value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        end_reason.alias("ending"),
    )


def backtest(
    samples: DataFrame,
    rules: DataFrame,
    threshold_pcts: Sequence[int] = (75, 100, 125),
    hold_pcts: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Count how often each rule would have fired with scaled thresholds and hold times.

    Runs depend only on the threshold, so they are computed once for all hold times.
    """
    exploded_rules = rules.select(
        "*", F.explode(F.lit(list(threshold_pcts))).alias("threshold_pct")
    )
    variants = exploded_rules.withColumn(
        "threshold", F.expr("threshold * (threshold_pct / 100)")
    )
    hold_pct = F.explode(F.lit(list(hold_pcts))).alias("hold_pct")
    variant_key = ["alert", "threshold_pct", "hold_pct"]
    runs = (
        find_breach_runs(samples, variants, ["threshold_pct", *DEPLOYMENT_KEY])
        .select("*", hold_pct)
        .groupBy(*variant_key, *DEPLOYMENT_KEY, "active_since")
        .agg(
            F.count_if(has_held(F.expr("double(for_seconds) * hold_pct / 100"))).alias(
                "firing"
            )
        )
    )
    return (
        union_by_name(runs, variants.select("alert", "threshold_pct", hold_pct))
        .groupBy(*variant_key)
        .agg(
            F.expr("count(firing) AS runs"),
            F.expr("count_if(firing > 0) AS fired_runs"),
            F.expr("coalesce(sum(firing), 0) AS firing_ticks"),
        )
    )


def find_idle_segments(
    samples: DataFrame, for_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Return the evaluations at which a market segment created no items. Both segments share one timer."""

    def is_idle(segment: str) -> Column:
        return F.bool_or((F.col("segment") == segment) & (F.col("value") == 0))

    evaluations = (
        samples.where(
            (F.col("metric") == "created_items") & F.col("segment").isin(*SEGMENTS)
        )
        .groupBy("deployment_id", "eval_ts")
        .agg(
            F.when(is_idle(GLOBAL), GLOBAL)
            .when(is_idle(HOME), HOME)
            .alias("idle_segment")
        )
    )
    runs = assign_runs(evaluations, DEPLOYMENT_KEY, F.expr("idle_segment IS NOT NULL"))
    return runs.select(
        "deployment_id",
        "eval_ts",
        "idle_segment",
        "active_since",
        _alert_state(for_seconds),
    )


def with_breached_rules(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``breached``, a comma-separated list of the rules each sample breaches, ignoring hold times."""
    alert_names = F.sort_array(
        F.collect_list(F.when(breaches_threshold(), F.col("alert")))
    )
    return (
        samples.join(rules, "metric", "left")
        .groupBy(*samples.columns)
        .agg(F.array_join(alert_names, ",").alias("breached"))
    )


def _latest_run_start(window: WindowSpec) -> Column:
    """Return the latest time a new run could have started, or null if none follows the window's first row."""
    is_run_start = ~_continues_run(
        F.lag("holds").over(window), F.lag("eval_ts").over(window), "eval_ts"
    )
    return F.max(F.when(is_run_start, F.col("eval_ts"))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _link_hourly_runs(hourly_runs: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """For each hour, return the run start for its first evaluation and the next hour's first timestamp."""
    window = Window.partitionBy(*series_key).orderBy("hour")
    is_continuation = _continues_run(
        F.lag("last_holds").over(window), F.lag("last_ts").over(window), "first_ts"
    )
    previous_start = F.max(F.coalesce("last_since", "head_since")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hourly_runs.groupBy(*series_key, "hour")
        .agg(
            F.expr("min(eval_ts) AS first_ts"),
            F.expr("max(eval_ts) AS last_ts"),
            F.expr("max_by(holds, eval_ts) AS last_holds"),
            F.expr("max(since) AS last_since"),
        )
        .withColumn(
            "head_since", F.when(is_continuation, None).otherwise(F.col("first_ts"))
        )
        .select(
            *series_key,
            "hour",
            F.coalesce("head_since", previous_start).alias("head_since"),
            F.lead("first_ts").over(window).alias("next_hour_ts"),
        )
    )


def _run_time_aggregates() -> list[Column]:
    fired_at = F.min(F.when(has_held(F.col("for_seconds")), F.col("eval_ts")))
    return [fired_at.alias("fired_at"), F.max("eval_ts").alias("last_ts")]


def _is_adjacent(earlier_ts: ColumnOrName, later_ts: ColumnOrName) -> Column:
    return seconds_between(earlier_ts, later_ts) <= EVALUATION_STEP // SECOND


def _continues_run(
    previous_holds: Column, previous_ts: Column, ts: ColumnOrName
) -> Column:
    """Return whether an evaluation extends the previous one's run, or null if there is no previous one."""
    return previous_holds & _is_adjacent(previous_ts, ts)


def _alert_state(for_seconds: Column | int) -> Column:
    return F.when(has_held(for_seconds), "firing").otherwise("pending").alias("state")

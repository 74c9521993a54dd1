"""Test edge cases in alert transitions to the pending and firing states."""

import math

import pytest

from shelfwatch.plans import alerts
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.rules import build_standard_rules
from tests.builders import make_rule, sample, write_tables
from tests.compare import assert_rows, records

START = sample(0, None)["eval_ts"].replace(tzinfo=None)
SECONDS = range(0, 481, 15)


def get_run_start_seconds(rows, state):
    """Return, per deployment, when each alert run first entered `state`, in seconds since START."""
    run_starts = {}
    for row in sorted(rows, key=lambda row: row["eval_ts"]):
        if row["state"] == state:
            run_starts.setdefault(row["deployment_id"], {}).setdefault(
                row["active_since"], (row["eval_ts"] - START).seconds
            )
    return {
        deployment_id: list(runs.values()) for deployment_id, runs in run_starts.items()
    }


@pytest.mark.parametrize(
    "interruption",
    [[40], [None], [math.nan], []],
    ids=["clear", "null", "nan", "missed"],
)
def test_any_interruption_resets_pending_timer(spark, tmp_path, interruption):
    steady = [sample(second, 51) for second in SECONDS]
    at_threshold = [sample(second, 50, deployment_id=2) for second in SECONDS]
    interrupted = [
        sample(second, value, deployment_id=3)
        for second in SECONDS
        for value in (interruption if second == 150 else [51])
    ]
    rules = [make_rule("failing", "failure_rate", ">", 50, 300)]
    rows = records(
        alerts.alert_states(
            spark,
            write_tables(
                tmp_path,
                metric_samples=steady + at_threshold + interrupted,
                alert_rules=rules,
            ),
        )
    )
    assert get_run_start_seconds(rows, "pending") == {1: [0], 3: [0, 165]}
    assert get_run_start_seconds(rows, "firing") == {1: [300], 3: [465]}
    assert {row["summary"] for row in rows} == {"now 51.0, again 51.0"}


def test_timer_continues_when_idle_segment_changes(spark, tmp_path):
    samples = [
        sample(
            second,
            float((segment == "Global") == (second > 300)),
            "created_items",
            segment=segment,
        )
        for second in range(0, 601, 15)
        for segment in ("Global", "RU")
    ]
    rows = records(
        alerts.idle_segment_alert(spark, write_tables(tmp_path, metric_samples=samples))
    )
    assert get_run_start_seconds(rows, "firing") == {1: [600]}
    assert {row["idle_segment"] for row in rows} == {"Global", "RU"}


def test_standard_rules_match_sample_table(spark, data_root):
    sample_df = Inputs(spark, str(data_root / "sf0.001")).read("alert_rules")
    standard_df = build_standard_rules(spark)
    assert standard_df.dtypes == sample_df.dtypes
    assert_rows(
        *(
            df.select("metric", "op", "threshold", "for_seconds", "severity")
            for df in (standard_df, sample_df)
        )
    )

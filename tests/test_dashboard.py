"""Tests for dashboard panel values and the alert board."""

from datetime import timedelta

import pytest

from shelfwatch.functions.clock import SECOND
from shelfwatch.jobs import console
from shelfwatch.plans import alerts, charts, charts_sql, gauges, gauges_sql, rollups_sql
from shelfwatch.plans.common_sql import (
    AS_OF,
    DAY,
    HOUR,
    SEGMENT,
    STORED_FACTS_CTES,
    bucket,
    month,
    ns_to_timestamp,
)
from shelfwatch.sources.warehouse import PANELS
from tests import awkward
from tests.builders import at, event, ns, make_rule, sample, write_tables, write_tries
from tests.compare import assert_rows, records, run_sql

_THROUGHPUT_AS_OF_SQL = charts_sql.THROUGHPUT_SERIES.replace(
    " QUALIFY", f" WHERE ts <= {AS_OF} QUALIFY"
)
_MONTHLY_STATS_SQL = rollups_sql.build_seller_stats_query(
    STORED_FACTS_CTES,
    f"{{bucket: {month('ts')}::TIMESTAMP, label: {SEGMENT}}}",
    item="[item_id::TEXT, company_id::TEXT, country]",
)

PANEL_SQL = {
    "gauges": f"""PIVOT (SELECT eval_ts AS bucket, coalesce('created_' || lower(segment), metric) AS name, value
        FROM ({gauges_sql.HEALTH_GAUGES})) ON name USING first(value)""",
    "last_hour": f"""SELECT * EXCLUDE (width_seconds) FROM ({_THROUGHPUT_AS_OF_SQL})
        WHERE width_seconds = 1 AND bucket >= {ns_to_timestamp(f"{AS_OF} - {HOUR}")}""",
    "segments": f"SELECT * RENAME (segment AS label) FROM ({gauges_sql.SEGMENT_HEALTH})",
    "throughput": f"SELECT * EXCLUDE (width_seconds) FROM ({charts_sql.THROUGHPUT_SERIES}) WHERE width_seconds = 3600",
    "failure_control": f"SELECT * EXCLUDE (n) FROM ({charts_sql.FAILURE_CONTROL_CHART})",
    "latency_control": f"SELECT * EXCLUDE (n) FROM ({charts_sql.LATENCY_CONTROL_CHART})",
    "latency_histogram": f"""SELECT if(bin = 0, 'below 0 s', printf('from %03d s', lower_seconds)) AS label,
        sum(n) AS attempts FROM ({charts_sql.LATENCY_HISTOGRAM}) GROUP BY ALL""",
    "failing_sellers": f"""SELECT day::TIMESTAMP AS bucket, company_id::TEXT AS label, failed, failure_pct
        FROM ({charts_sql.TOP_FAILING_SELLERS})""",
    "active_sellers": f"""WITH {STORED_FACTS_CTES} SELECT {bucket("ts", DAY)} AS bucket,
        count(DISTINCT company_id) AS sellers, count(*) AS uploads FROM uploads GROUP BY ALL""",
    "try_outcomes": f"""WITH {STORED_FACTS_CTES} SELECT {bucket("ts", DAY)} AS bucket,
        count(*) FILTER (is_created) AS created, count(*) FILTER (NOT is_created) AS failed
        FROM statuses GROUP BY ALL""",
    "items_by_origin": f"""WITH {STORED_FACTS_CTES} SELECT day::TIMESTAMP AS bucket, origin AS label, sum(items) AS items,
        sum(created_items) AS created_items, sum(tried_items) AS tried_items
        FROM ({rollups_sql.DAILY_ITEM_COUNTS}) GROUP BY ALL""",
    "months": f"""SELECT bucket, label, first_time AS created_items, attempt_time_mean, full_time_mean,
        full_time_stddev FROM ({_MONTHLY_STATS_SQL})""",
}


@pytest.fixture(scope="module")
def drawn(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("dashboard"), **awkward.tables(seed=3)
    )
    return data_dir, records(charts.dashboard_refresh(spark, data_dir))


def test_dashboard_has_expected_panels_and_no_duplicate_points(drawn):
    _, points = drawn
    assert {point["panel"] for point in points} == set(PANEL_SQL)
    assert len({tuple(point[name] for name in PANELS.key) for point in points}) == len(
        points
    )


@pytest.mark.parametrize("panel", PANEL_SQL)
def test_panel_values(drawn, panel):
    data_dir, points = drawn
    expected = [
        (
            panel,
            name,
            row.get("bucket"),
            row.get("label"),
            None if value is None else float(value),
        )
        for row in records(run_sql(data_dir, PANEL_SQL[panel]))
        for name, value in row.items()
        if name not in ("bucket", "label")
    ]
    assert expected
    assert_rows(
        [tuple(point.values()) for point in points if point["panel"] == panel], expected
    )


def test_gauges_ignore_success_after_evaluation_time(spark, tmp_path):
    noon = ns("2025-02-03 12:00")
    events = [
        event(1, noon - SECOND),
        event(1, noon + SECOND, is_created=True),
        event(2, noon, is_created=True),
    ]
    data_dir = write_tries(tmp_path, events)
    failure_rate_df = charts.dashboard_refresh(spark, data_dir).where(
        "panel = 'gauges' AND series = 'failure_rate'"
    )
    assert_rows(failure_rate_df.select("value"), [(50.0,)])
    assert_rows(
        gauges.health_gauges(spark, data_dir)
        .where("metric = 'failure_rate'")
        .select("value"),
        [(50.0,)],
    )


def test_alert_board_and_sql_console_read_stored_alerts(spark, tmp_path, warehouse):
    values = {0: 60, 15: 60, 30: 60, 45: 10, 60: 70, 75: 70, 90: 80, 105: 10}
    samples = [sample(second, value) for second, value in values.items()]
    samples += [
        sample(85, 55, deployment_id=2),
        sample(84, 99, deployment_id=3),
        sample(101, 99, deployment_id=4),
    ]
    rules = [
        make_rule("failing", "failure_rate", ">", 50, 30),
        make_rule("unsampled", "other", ">", 0, 0),
    ]
    start = at("2025-01-31 23:55").replace(tzinfo=None)

    def to_timestamp(offset_seconds):
        return start + timedelta(seconds=offset_seconds)

    data_dir = write_tables(tmp_path, metric_samples=samples * 2, alert_rules=rules)
    board_df = alerts.alert_board(spark, data_dir, warehouse.root, to_timestamp(100))
    assert_rows(
        board_df.select(board_df.columns[:8]),
        [
            (
                "failing",
                1,
                "firing",
                to_timestamp(90),
                to_timestamp(60),
                80.0,
                2,
                to_timestamp(90),
            ),
            (
                "failing",
                2,
                "pending",
                to_timestamp(85),
                to_timestamp(85),
                55.0,
                0,
                None,
            ),
            ("failing", 3, "inactive", to_timestamp(84), None, None, 0, None),
            *(
                ("unsampled", deployment, "inactive", None, None, None, 0, None)
                for deployment in (1, 2, 3)
            ),
        ],
    )
    assert_rows(
        console.run_sql(warehouse, "SELECT fired_at FROM fired_alerts"),
        [(to_timestamp(30),), (to_timestamp(90),)],
    )

"""Tests against hand-calculated results for ten events spanning a month boundary."""

from datetime import datetime
from pathlib import Path

import pytest

from shelfwatch.functions.clock import SECOND
from shelfwatch.operators.gauges import compute_gauges_at
from shelfwatch.plans import alerts, attempts, gauges, listings, messages, rollups
from shelfwatch.plans.common import load_attempts
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.warehouse import METRICS
from tests.builders import (
    at,
    event,
    make_message,
    ns,
    read_tables,
    make_rule,
    write_tables,
    write_tries,
)
from tests.compare import assert_rows, records, rows_of

UI = "upload/ui"
API = "upload/api"
MANUAL = "update/manual"
JANUARY = ns("2024-01-01")
JANUARY_31 = ns("2024-01-31")
FEBRUARY = ns("2024-02-01")

# Fields: timestamp, item, seller, category, origin, country, media, seconds to publication (None if not created).
TRIES = [
    ("2024-01-31 10:00:00", 1, 10, 7, UI, "RU", {"jpg": 2}, None),
    ("2024-01-31 10:00:30", 1, 10, 7, UI, "RU", {"jpg": 1, "mp4": 1}, 7.9),
    ("2024-01-31 10:00:40", 2, 10, 7, API, "RU", {}, None),
    ("2024-01-31 11:00:00", 6, 10, 8, UI, "RU", {}, 20),
    ("2024-01-31 23:59:50", 3, 10, 8, API, "CN", {"jpg": 1}, None),
    ("2024-02-01 00:00:00", 4, 20, 9, MANUAL, None, {"jpg": 1}, 5),
    ("2024-02-01 00:00:10", 3, 10, 8, API, "CN", {"jpg": 3}, 10),
    ("2024-02-01 00:00:20.5", 4, 20, 9, UI, None, {}, None),
    ("2024-02-01 00:00:25", 5, 30, 9, UI, "US", {}, None),
    ("2024-01-31 10:00:30", 1, 10, 7, UI, "RU", {"jpg": 1, "mp4": 1}, 7.9),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    def build_event(
        timestamp,
        item_id,
        company_id,
        category_id,
        origin,
        country,
        media,
        delay_seconds,
    ):
        outcome = (
            {"is_created": True, "up_ts": ns(timestamp) + int(delay_seconds * SECOND)}
            if delay_seconds
            else {}
        )
        return event(
            item_id,
            ns(timestamp),
            company_id=company_id,
            category_id=category_id,
            origin=origin,
            country=country,
            media=media,
            **outcome,
        )

    return write_tries(
        tmp_path_factory.mktemp("example"), [build_event(*row) for row in TRIES]
    )


def test_attempts_span_first_try_to_last_publication(spark, example):
    parse_time = datetime.fromisoformat
    expected = [
        (parse_time("2024-01-31 10:00:00"), 1, 10, "RU", UI, True, 37, 37.9),
        (parse_time("2024-01-31 10:00:40"), 2, 10, "RU", API, False, 0, 0.0),
        (parse_time("2024-01-31 11:00:00"), 6, 10, "RU", UI, True, 20, 20.0),
        (parse_time("2024-01-31 23:59:50"), 3, 10, "CN", API, True, 30, 30.0),
        (parse_time("2024-02-01 00:00:00"), 4, 20, None, MANUAL, True, 5, 5.0),
        (parse_time("2024-02-01 00:00:20.5"), 4, 20, None, UI, True, -15, 0.0),
        (parse_time("2024-02-01 00:00:25"), 5, 30, "US", UI, False, 0, 0.0),
    ]
    assert_rows(attempts.attempt_times(spark, example), expected)


def test_first_outcome_counts_only_items_created_without_retry(spark, example):
    rows = records(attempts.attempt_times_first_outcome(spark, example))
    assert {row["item_id"] for row in rows if row["is_created"]} == {4, 6}
    assert [
        (row["attempt"], row["full_time"]) for row in rows if row["item_id"] == 1
    ] == [(37, 0.0)]


def test_monthly_statistics(spark, example):
    expected = [
        (
            JANUARY,
            10,
            "RU",
            2,
            {"jpg": 3, "mp4": 1},
            {7: 2, 8: 1},
            {API: 1, UI: 2},
            23.5,
            15.239751,
            23.95,
            15.639773,
        ),
        (JANUARY, 10, "CN", 0, {"jpg": 1}, {8: 1}, {API: 1}, 30.0, 0.0, 30.0, 0.0),
        (FEBRUARY, 10, "CN", 1, {"jpg": 3}, {8: 1}, {API: 1}, 0.0, 0.0, 0.0, 0.0),
        (
            FEBRUARY,
            20,
            None,
            1,
            {"jpg": 1},
            {9: 1},
            {MANUAL: 1, UI: 1},
            -5.0,
            10.0,
            2.5,
            2.5,
        ),
        (FEBRUARY, 30, "US", 0, {}, {9: 1}, {UI: 1}, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows(rollups.monthly_seller_stats(spark, example), expected)


def test_monthly_statistics_with_legacy_bugs(spark, example):
    expected = [
        (
            JANUARY,
            10,
            "RU",
            1,
            {"jpg": 3, "mp4": 1},
            {7: 2, 8: 1},
            {API: 1, UI: 2},
            0.0,
            0.0,
            0.0,
            0.0,
        ),
        (JANUARY, 10, "CN", 0, {"jpg": 1}, {8: 1}, {API: 1}, 0.0, 0.0, 0.0, 0.0),
        (FEBRUARY, 10, "CN", 1, {"jpg": 3}, {8: 1}, {API: 1}, 0.0, 0.0, 0.0, 0.0),
        (
            FEBRUARY,
            20,
            None,
            1,
            {"jpg": 2},
            {9: 1},
            {MANUAL: 1, UI: 1},
            -3.333333,
            8.498366,
            1.666667,
            2.357023,
        ),
        (FEBRUARY, 30, "US", 0, {}, {9: 1}, {UI: 1}, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows(rollups.monthly_stats_literal(spark, example), expected)


def test_change_log(spark, example):
    expected = [
        (JANUARY_31, 10, "RU", {API: 1, UI: 2}, {UI: 2}, {API: 1, UI: 1}),
        (JANUARY_31, 10, "CN", {API: 1}, {API: 1}, {API: 1}),
        (FEBRUARY, 10, "CN", {API: 1}, {API: 1}, {API: 1}),
        (
            FEBRUARY,
            20,
            None,
            {MANUAL: 1, UI: 1},
            {MANUAL: 1, UI: 1},
            {MANUAL: 1, UI: 1},
        ),
        (FEBRUARY, 30, "US", {UI: 1}, {}, {UI: 1}),
    ]
    assert_rows(rollups.daily_change_log(spark, example), expected)


def gauge_values(spark, data_dir, as_of):
    return {
        row["segment"] or row["metric"]: row["value"]
        for row in records(gauges.health_gauges(spark, data_dir, as_of=at(as_of)))
    }


def test_gauges(spark, example):
    latency = {
        "avg_attempt": 11,
        "stddev_attempt": 17.204651,
        "upper_bound_attempt": 62.613952,
    }
    expected = latency | {"unique_sellers": 3, "failure_rate": 25, "Global": 1, "RU": 1}
    assert gauge_values(spark, example, "2024-02-01 00:00:30") == pytest.approx(
        expected
    )


def test_gauge_lookback_window_includes_lower_bound(spark, example):
    uploads_df = Inputs(spark, example).uploads()
    attempts_df = load_attempts(spark, example)
    [row] = records(
        compute_gauges_at(
            uploads_df,
            attempts_df,
            at("2024-02-01 00:00:30.5"),
            10 * SECOND,
            history=10 * SECOND,
        )
    )
    assert (row["unique_sellers"], row["avg_attempt"], row["failure_rate"]) == (
        2,
        -7.5,
        50,
    )


def test_gauges_are_zero_or_null_for_empty_input(spark, tmp_path):
    null_gauges = dict.fromkeys(
        ["avg_attempt", "stddev_attempt", "upper_bound_attempt", "failure_rate"]
    )
    assert gauge_values(spark, write_tables(tmp_path), "2024-02-01") == null_gauges | {
        "unique_sellers": 0,
        "Global": 0,
        "RU": 0,
    }


def test_yearly_totals_count_each_item_once_per_month_and_country(spark, example):
    totals_df = rollups.yearly_seller_totals(spark, example).where("company_id = 10")
    # Item 1 contributes 37 s twice, item 2 no time, item 6 20 s, and item 3 30 s in January but no time in February.
    assert_rows(
        totals_df.drop("attempt_time_stddev", "full_time_mean", "full_time_stddev"),
        [
            (
                2024,
                10,
                2,
                3,
                {"jpg": 7, "mp4": 1},
                {7: 2, 8: 3},
                {UI: 2, API: 3},
                (2 * 37 + 20 + 30) / 6,
                6,
            )
        ],
    )


def test_backfill_uses_final_outcomes_and_is_idempotent(spark, example, warehouse):
    for _ in range(2):
        ticks_df = gauges.metric_series_backfill(spark, example, warehouse.root)
    metrics_by_time = {
        str(row[0]): row[1:]
        for row in rows_of(ticks_df.drop("stddev_attempt", "upper_bound_attempt"))
    }
    assert metrics_by_time["2024-01-31 09:59:50"] == (0, None, None, 0, 0)
    assert metrics_by_time["2024-01-31 10:00:00"] == (1, 37, 0, 1, 0)
    assert metrics_by_time["2024-01-31 10:01:00"] == (1, 18.5, 50, 1, 0)
    assert metrics_by_time["2024-01-31 10:01:10"] == (1, 18.5, 100, 0, 0)
    assert metrics_by_time["2024-02-01 00:00:30"] == (3, 11, 25, 1, 1)

    stored_df = warehouse[METRICS].read_plain()
    assert stored_df.count() == 2 * 8640 * 7
    assert_rows(
        stored_df.where("metric = 'failure_rate' AND value = 25").selectExpr(
            "count(*)"
        ),
        [(3,)],
    )


def test_replayed_alerts_fire_after_hold_duration_and_span_midnight(
    spark, example, tmp_path
):
    rules = [
        make_rule("failing", "failure_rate", ">", 75, 15),
        make_rule("few", "unique_sellers", "<", 3, 3600),
    ]
    data_dir = write_tables(
        tmp_path, **read_tables(Path(example)) | {"alert_rules": rules}
    )
    fired_alerts = {
        row[0]: [*map(str, row[1:4])]
        for row in rows_of(alerts.alerts_from_uploads(spark, data_dir))
    }
    assert fired_alerts == {
        "failing": [
            "2024-01-31 10:01:15",
            "2024-01-31 10:01:30",
            "2024-01-31 10:01:30",
        ],
        "few": ["2024-01-31 00:00:00", "2024-01-31 01:00:00", "2024-02-01 00:00:15"],
    }


def test_retry_cycles_success_funnel_and_stuck_items(spark, example):
    assert_rows(
        listings.retry_cycles(spark, example).select(
            "item_id", "cycle_no", "tries", "publish_seconds"
        ),
        [
            (1, 1, 2, 37.9),
            (2, 1, 1, None),
            (3, 1, 2, 30.0),
            (4, 1, 1, 5.0),
            (4, 2, 1, None),
            (5, 1, 1, None),
        ]
        + [(6, 1, 1, 20.0)],
    )
    assert_rows(
        listings.success_by_try(spark, example).drop("success_pct"),
        [
            (UI, 1, 4, 1, 1, 2, 30.0),
            (UI, 2, 1, 1, 0, 0, None),
            (API, 1, 2, 0, 1, 1, 20.0),
            (API, 2, 1, 1, 0, 0, None),
            (MANUAL, 1, 1, 1, 0, 0, None),
        ],
    )
    assert_rows(
        listings.stuck_items(spark, example).select(
            "item_id", "failed_tries", "waiting_seconds", "created_before"
        ),
        [(2, 1, 14 * 3600 - 15, False), (4, 1, 4, True), (5, 1, 0, False)],
    )


def test_consumer_lag_uses_end_offset_at_poll_time(spark, tmp_path):
    def make_poll(minute, offset):
        assignments = [
            {"topic": "made_up", "partition_id": 0, "current_offset": offset}
        ]
        snapshot = {
            "host": "h",
            "consumer_id": "c",
            "source_table": "listing_feed",
            "num_messages_read": 0,
        }
        return snapshot | {
            "assignments": assignments,
            "last_poll_time": at(f"2025-01-01 10:{minute}"),
        }

    raw_messages = [
        make_message(None, msg_offset=n, broker_ts=at(f"2025-01-01 10:{minute}"))
        for n, minute in ((4, 20), (9, 40))
    ]
    polls = [
        make_poll(10, 0),
        make_poll(20, 1),
        make_poll(20, 2),
        make_poll(30, 7),
        make_poll(50, 7),
        make_poll(55, -1),
    ]
    lag_df = messages.consumer_lag(
        spark,
        write_tables(tmp_path, topic_messages=raw_messages, consumer_snapshots=polls),
    )
    assert_rows(
        lag_df.select("current_offset", "end_offset", "offset_lag"),
        [(0, None, None), (2, 5, 3), (7, 5, 0), (7, 10, 3)],
    )

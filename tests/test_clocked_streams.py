"""Tests for time-dependent streaming queries: retention, windowing and the live monitor."""

import random
import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.clock import DAY, SECOND
from shelfwatch.jobs import facts
from shelfwatch.operators import change_log
from shelfwatch.plans import gauges, streams, streams_sql
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.rules import build_standard_rules
from shelfwatch.sources.warehouse import (
    ATTEMPTS,
    CHANGE_LOG,
    LIVE_ALERTS,
    METRICS,
    MONTHLY,
    STATUSES,
    UPLOADS,
)
from shelfwatch.streaming import cascade, expiry, live
from tests import awkward
from tests.builders import (
    add_file,
    at,
    event,
    make_message,
    ns_to_datetime,
    ns,
    make_rule,
    write_tables,
    write_tries,
)
from tests.compare import assert_matches_sql, assert_rows, records
from tests.failures import expect_publish_failure


def test_expiry_finalizes_old_days_and_preserves_long_retry_durations(
    spark, tmp_path, warehouse
):
    start = ns("2025-01-30 10:00")
    data_dir = write_tables(
        tmp_path,
        upload_events=[event(1, start, media={"image": 2}), event(2, start + 4 * DAY)],
    )
    with expect_publish_failure("expiring_rollups_clock"):
        streams.stream_rollups_with_expiry(spark, data_dir, warehouse.root)
    late_event = event(3, start)
    add_file(
        data_dir,
        "upload_events",
        [event(1, start + 4 * DAY, is_created=True), late_event],
    )
    result = streams.stream_rollups_with_expiry(spark, data_dir, warehouse.root)

    expected = [
        (ns("2025-01-01"), 0, {"image": 2}, {7: 1}, True),
        (ns("2025-02-01"), 1, {}, {7: 2}, False),
    ]
    assert_rows(
        result.select("ts", "first_time", "media", "categories", "sealed"), expected
    )
    assert_rows(
        warehouse.rows(ATTEMPTS).select("item_id", "attempt"),
        [(1, 4 * 86_400 + 5), (2, 0)],
    )
    assert_rows(
        warehouse.rows(expiry.LATE_FACTS).select("arrival_seq"),
        [(late_event["arrival_seq"],)],
    )
    daily_df = change_log.count_daily_items(warehouse.rows(CHANGE_LOG)).select(
        "ts", "items", "created_items", "tried_items"
    )
    assert_rows(daily_df, [(ns("2025-01-30"), 1, 0, 1), (ns("2025-02-03"), 2, 1, 2)])
    assert [warehouse[spec].partitions() for spec in (UPLOADS, STATUSES, MONTHLY)] == [
        [202502],
        [20250203],
        [202502],
    ]


@pytest.mark.parametrize("batches", [1, 6])
@pytest.mark.parametrize(
    "query", [streams.stream_rollups_with_expiry, streams.stream_daily_tries]
)
def test_result_is_independent_of_micro_batch_boundaries(
    spark, tmp_path, warehouse, query, batches
):
    rng, start = random.Random(4), ns("2025-01-27")
    tries = [(rng.randrange(25), start + rng.randrange(9 * DAY)) for _ in range(120)]
    arrivals = sorted(
        (ts + int(rng.expovariate(2 / DAY)), item_id, ts)
        for item_id, ts in tries + tries[:30]
    )
    events = [
        event(
            item_id,
            ts,
            received_at=ns_to_datetime(arrival_ts),
            company_id=rng.randrange(2),
            is_created=rng.random() < 0.2,
        )
        for arrival_ts, item_id, ts in [
            (ns("2023-12-01"), 1, ns("2023-12-01")),
            (start, 99, ns("2030-01-01")),
            *arrivals,
        ]
    ]
    data_dir = write_tables(tmp_path)
    for offset in range(0, len(events), batch_size := -(-len(events) // batches)):
        add_file(data_dir, "upload_events", events[offset : offset + batch_size])
        result = query(spark, data_dir, warehouse.root)
    assert_matches_sql(result, data_dir, getattr(streams_sql, query.__name__.upper()))


def test_out_of_order_backlog_does_not_drop_on_time_events(spark, tmp_path, warehouse):
    rng, start = random.Random(7), ns("2025-01-27")
    events = [
        event(n % 12, start + n * DAY // 4, is_created=rng.random() < 0.2)
        for n in range(35)
    ]
    late_event = event(99, start, received_at=ns_to_datetime(start + 5 * DAY))
    shuffled = rng.sample([*events, late_event], 36)
    data_dir = write_tables(tmp_path)
    for offset in range(6):
        add_file(data_dir, "upload_events", shuffled[offset::6])
    stream_df = Inputs(spark, data_dir).stream("upload_events", batch_bytes=1)
    query = expiry.start_rollups_stream_with_retention(stream_df, warehouse)
    query.awaitTermination()

    assert query.lastProgress["batchId"] >= 5
    assert_rows(
        warehouse.rows(expiry.LATE_FACTS).select("arrival_seq"),
        [(late_event["arrival_seq"],)],
    )
    assert_matches_sql(
        expiry.read_long_term_statistics(warehouse),
        data_dir,
        streams_sql.STREAM_ROLLUPS_WITH_EXPIRY,
    )
    assert warehouse[STATUSES].partitions() == [20250203, 20250204]


def test_running_stream_keeps_expiring_partitions_after_backlog(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path, upload_events=[event(1, ns("2025-01-10"))])
    query = expiry.start_rollups_stream_with_retention(
        Inputs(spark, data_dir).stream("upload_events"), warehouse, "1 second"
    )
    try:
        add_file(data_dir, "upload_events", [event(2, ns("2025-01-14"))])
        deadline = time.monotonic() + 120
        while (
            not any(progress["numInputRows"] for progress in query.recentProgress)
            and time.monotonic() < deadline
        ):
            query.awaitTermination(1)
    finally:
        query.stop()
    assert warehouse[STATUSES].partitions() == [20250114]


def test_finalized_activity_is_compacted_to_one_row_per_attempt(
    spark, tmp_path, warehouse
):
    retries = [
        event(1, ns("2025-01-01") + day * DAY, category_id=day, media={"a": 1, "b": 2})
        for day in range(20)
    ]
    data_dir = write_tables(
        tmp_path, upload_events=[*retries, event(2, ns("2025-01-30"))]
    )
    streams.stream_rollups_with_expiry(spark, data_dir, warehouse.root)
    assert_rows(
        warehouse.rows(cascade.ACTIVITY).select("item_id", "first_ts"),
        [(1, ns("2025-01-01")), (2, ns("2025-01-30"))],
    )


def test_rollup_cascade_includes_backfilled_facts(spark, tmp_path, warehouse):
    events = awkward.tables(seed=5)["upload_events"]
    backfill = Inputs(spark, write_tries(tmp_path / "backfill", events[::2]))
    facts.store(warehouse, backfill.uploads(), backfill.statuses())
    result = streams.stream_rollup_cascade(
        spark, write_tries(tmp_path / "feed", events[1::2]), warehouse.root
    )
    assert_matches_sql(
        result, write_tries(tmp_path / "all", events), streams_sql.STREAM_ROLLUP_CASCADE
    )


def to_messages(events):
    return [make_message(row, broker_ts=row["received_at"]) for row in events]


@pytest.mark.parametrize("strides", [1, 3])
def test_live_metrics_match_batch_gauges_for_events_received_by_each_tick(
    spark, tmp_path, warehouse, strides
):
    noon = ns("2025-02-03 12:00")
    events = [
        event(1, noon - 20 * SECOND),
        event(1, noon + 15 * SECOND, is_created=True),
        event(1, noon + 32 * SECOND, is_created=True, country="CN", company_id=20),
        event(2, noon - 5 * SECOND, is_created=True),
        event(2, noon - 5 * SECOND, received_at=ns_to_datetime(noon + 25 * SECOND)),
        event(3, noon - 2 * SECOND, is_created=True),
        event(3, noon - 30 * SECOND, received_at=ns_to_datetime(noon + 12 * SECOND)),
        event(
            4,
            noon + 28 * SECOND,
            company_id=30,
            received_at=ns_to_datetime(noon - 8 * SECOND),
        ),
    ]
    data_dir = write_tables(tmp_path / "topic", topic_messages=to_messages(events))
    streams.live_monitor(spark, data_dir, warehouse.root, strides=strides)
    for second in range(0, 41, 10):
        eval_ts = ns_to_datetime(noon + second * SECOND)
        snapshot_dir = write_tries(
            tmp_path / f"{second}",
            [row for row in events if row["received_at"] <= eval_ts],
        )
        assert_rows(
            warehouse.rows(METRICS).where(F.col("eval_ts") == eval_ts),
            gauges.health_gauges(spark, snapshot_dir, as_of=eval_ts),
        )


def test_ticks_missed_during_multi_day_outage_have_correct_seller_counts(
    spark, tmp_path, warehouse
):
    start = ns("2025-01-10 10:00")
    data_dir = write_tables(tmp_path)
    clock_df = live.read_replay_clock_stream(
        spark, ns_to_datetime(start), timedelta(days=3)
    )
    for events in (
        [event(1, start)],
        [event(2, start + DAY), event(3, start + 3 * DAY)],
    ):
        add_file(data_dir, "topic_messages", to_messages(events))
        stream_df = Inputs(spark, data_dir).stream("topic_messages")
        live.start_monitor_stream(
            stream_df,
            clock_df,
            build_standard_rules(spark),
            warehouse,
            None,
            keep_days=1,
        ).awaitTermination()
    seller_counts = records(warehouse.rows(METRICS).where("metric = 'unique_sellers'"))
    assert len(seller_counts) == 3 * 8640 + 1
    assert all(
        row["value"] == (row["eval_ts"].day != 12 and row["eval_ts"].hour >= 10)
        for row in seller_counts
    )
    assert warehouse[live.HISTORY].partitions() == [20250113]


def test_live_monitor_includes_previously_stored_facts(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path, **awkward.tables(seed=5) | {"topic_messages": []})
    facts.store(
        warehouse, Inputs(spark, data_dir).uploads(), Inputs(spark, data_dir).statuses()
    )
    streams.live_monitor(
        spark, data_dir, warehouse.root, at("2025-02-03 12:00"), strides=0
    )
    assert_rows(warehouse.rows(METRICS), gauges.health_gauges(spark, data_dir))


def test_alert_timers_continue_across_idle_period_and_restart(
    spark, tmp_path, warehouse
):
    start = at("2025-01-31 23:59:00")
    events = [
        event(1, ns("2025-01-31 23:58:55"), is_created=True),
        event(2, ns("2025-01-31 23:58:58"), company_id=20),
    ]
    rules = [
        make_rule("failing", "failure_rate", ">", 40, 30),
        make_rule("few", "unique_sellers", "<", 3, 90),
    ]
    data_dir = write_tables(
        tmp_path, topic_messages=to_messages(events), alert_rules=rules
    )
    streams.live_monitor(
        spark, data_dir, warehouse.root, start, stride_seconds=65, strides=1
    )
    with expect_publish_failure("live_clock"):
        streams.live_monitor(
            spark, data_dir, warehouse.root, start, stride_seconds=65, strides=0
        )
    rows = records(
        streams.live_monitor(
            spark, data_dir, warehouse.root, start, stride_seconds=65, strides=0
        ).orderBy("eval_ts")
    )

    ticks = {(row["eval_ts"] - start.replace(tzinfo=None)).seconds: row for row in rows}
    for second in range(0, 131, 10):
        expected = (2, 50, 2.5) if second < 60 else (0, None, 2.5)
        assert (
            tuple(
                ticks[second][name]
                for name in ("unique_sellers", "failure_rate", "avg_attempt")
            )
            == expected
        )
    assert [
        (ticks[second]["pending"], ticks[second]["firing"])
        for second in range(0, 121, 15)
    ] == [
        *[("failing,few", "")] * 2,
        *[("few", "failing")] * 2,
        *[("few", "")] * 2,
        *[("", "few")] * 3,
    ]


def test_live_monitor_preserves_rollups_and_gauges_when_facts_expire(
    spark, tmp_path, warehouse
):
    start = ns("2025-01-10 10:00")
    now = ns("2025-01-13 10:00")
    data_dir = write_tables(tmp_path)
    clock_df = live.read_replay_clock_stream(
        spark, ns_to_datetime(now), timedelta(seconds=10)
    )
    for events in ([event(1, start), event(2, now)], [event(1, now, is_created=True)]):
        add_file(data_dir, "topic_messages", to_messages(events))
        stream_df = Inputs(spark, data_dir).stream("topic_messages")
        options = {"keep_days": 1, "compact_every": 2}
        live.start_monitor_stream(
            stream_df, clock_df, build_standard_rules(spark), warehouse, None, **options
        ).awaitTermination()
        live.start_ingestion_stream(
            stream_df, warehouse, None, **options
        ).awaitTermination()
    attempt_seconds = 3 * 86_400 + 5
    assert warehouse[STATUSES].partitions() == [20250113]
    assert_rows(
        warehouse[ATTEMPTS].read_plain().select("item_id", "attempt"),
        [(1, attempt_seconds), (2, 0)],
    )
    assert_rows(
        warehouse.rows(METRICS).where("metric = 'avg_attempt'").select("value"),
        [(0.0,), (attempt_seconds / 2,)],
    )


def test_wall_clock_triggers_alerts_on_idle_topic(spark, tmp_path, warehouse):
    idle_df = Inputs(spark, write_tables(tmp_path)).stream("topic_messages")
    query = live.start_monitor_stream(
        idle_df,
        live.read_wall_clock_stream(spark),
        build_standard_rules(spark),
        warehouse,
        every="1 second",
    )
    try:
        deadline = time.monotonic() + 120
        while warehouse[LIVE_ALERTS].is_empty() and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    alerts_df = warehouse.rows(LIVE_ALERTS).where(
        F.col("eval_ts") > F.current_timestamp() - timedelta(minutes=5)
    )
    assert_rows(
        alerts_df.select("alert", "state").distinct(),
        [("sellers_few", "pending"), ("segment_idle", "pending")],
    )

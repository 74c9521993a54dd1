"""Tests that each stream converges to the batch result despite incremental, out-of-order input and a crash."""

from pathlib import Path

import pytest

from shelfwatch.operators import change_log, seller_stats
from shelfwatch.operators.attempts import ATTEMPT_COLUMNS
from shelfwatch.plans import (
    attempts,
    attempts_sql,
    messages_sql,
    rollups_sql,
    streams,
    streams_sql,
)
from shelfwatch.plans.quality_sql import DELAY_SECONDS
from shelfwatch.sources.warehouse import (
    ATTEMPTS,
    BACKFILL_EVENTS,
    CHANGE_LOG,
    LONG_TERM,
    MONTHLY,
    REJECTED_MESSAGES,
)
from tests import awkward
from tests.builders import (
    add_file,
    event,
    ns,
    make_rule,
    sample,
    write_tables,
    write_tries,
)
from tests.compare import assert_matches_sql, records, rows_read
from tests.failures import expect_publish_failure

EVENTS = ["upload_events"]


def run_in_parts(spark, input_dir, warehouse, query, inputs, crash_at):
    """Feed the inputs in two parts, fail the second run at the `crash_at` table, restart, and verify the result."""
    tables = awkward.tables(seed=2)
    events = tables["upload_events"]
    fact_tables = (
        {"item_uploads": events, "item_statuses": events} if inputs == EVENTS else {}
    )
    data_dir = write_tables(input_dir, alert_rules=tables["alert_rules"], **fact_tables)
    for name in inputs:
        add_file(data_dir, name, tables[name][::2])
    query(spark, data_dir, warehouse.root)
    for name in inputs:
        add_file(data_dir, name, tables[name][1::2])
    with expect_publish_failure(crash_at):
        query(spark, data_dir, warehouse.root)
    assert_matches_sql(
        query(spark, data_dir, warehouse.root),
        data_dir,
        getattr(streams_sql, query.__name__.upper()),
    )
    return data_dir


@pytest.mark.parametrize(
    ("query", "inputs", "crash_at"),
    [
        (streams.stream_dedup_events, EVENTS, "current_events"),
        (streams.stream_item_stats, ["item_stat_writes"], "item_stats"),
        (streams.stream_upload_status_join, ["item_uploads", "item_statuses"], "pairs"),
        (streams.stream_attempt_times, EVENTS, "attempts_history"),
        (streams.stream_change_log, EVENTS, "change_log_history"),
        (streams.stream_calendar_buckets, EVENTS, "calendar_buckets"),
        (streams.stream_minute_gauges, EVENTS, "tick_metrics_history"),
        (streams.stream_unique_sellers, EVENTS, "seller_activity"),
        (streams.stream_daily_tries, EVENTS, "counted_tries"),
        (streams.stream_alerts, ["metric_samples"], "fired_alerts"),
    ],
)
def test_stream_matches_batch_result_after_restart(
    spark, tmp_path, warehouse, query, inputs, crash_at
):
    run_in_parts(spark, tmp_path, warehouse, query, inputs, crash_at)


def test_ingest_quarantines_exactly_once_after_failure_between_table_writes(
    spark, tmp_path, warehouse
):
    data_dir = run_in_parts(
        spark,
        tmp_path,
        warehouse,
        streams.stream_ingest,
        ["topic_messages"],
        "statuses",
    )
    assert_matches_sql(
        warehouse.rows(REJECTED_MESSAGES), data_dir, messages_sql.REJECTED_MESSAGES
    )


def test_expired_events_are_routed_to_backfill_intact_and_exactly_once(
    spark, tmp_path, warehouse
):
    data_dir = run_in_parts(
        spark, tmp_path, warehouse, streams.stream_late_events, EVENTS, "counted_items"
    )
    assert_matches_sql(
        warehouse.rows(BACKFILL_EVENTS),
        data_dir,
        f"FROM upload_events WHERE {DELAY_SECONDS} >= 86400",
    )


def test_cascade_maintains_all_derived_tables(spark, tmp_path, warehouse):
    data_dir = run_in_parts(
        spark, tmp_path, warehouse, streams.stream_rollup_cascade, EVENTS, "statuses"
    )
    monthly_df = seller_stats.compute_statistics(
        seller_stats.finalize_state(warehouse.rows(MONTHLY))
    )
    assert_matches_sql(monthly_df, data_dir, rollups_sql.LONG_TERM_SELLER_STATS)
    assert_matches_sql(
        warehouse.rows(ATTEMPTS).select(*ATTEMPT_COLUMNS),
        data_dir,
        attempts_sql.ATTEMPT_TIMES,
    )
    assert_matches_sql(
        change_log.build_daily_count_maps(warehouse.rows(CHANGE_LOG)),
        data_dir,
        rollups_sql.DAILY_CHANGE_LOG,
    )


def test_cascade_retracts_superseded_event_without_rewriting_other_months(
    spark, tmp_path, warehouse
):
    january = ns("2025-01-10")
    february = ns("2025-02-10")
    data_dir = write_tables(
        tmp_path,
        upload_events=[
            event(1, january),
            event(2, february, company_id=20, media={"spin": 0}),
        ],
    )
    streams.stream_rollup_cascade(spark, data_dir, warehouse.root)

    def list_january_files():
        return [
            warehouse[spec].read([202501]).inputFiles()
            for spec in (ATTEMPTS, MONTHLY, LONG_TERM, CHANGE_LOG)
        ]

    files_before = list_january_files()
    add_file(data_dir, "upload_events", [event(2, february, company_id=30)])
    result = records(streams.stream_rollup_cascade(spark, data_dir, warehouse.root))
    assert {row["company_id"]: row["media"] for row in result} == {10: {}, 30: {}}
    assert list_january_files() == files_before


def test_small_batch_io_does_not_scale_with_history_size(spark, tmp_path):
    def measure_batch_io(num_items):
        """Return rows read and long-term rows written by a batch of 20 retries, given `num_items` historical items."""
        days = [ns("2024-11-05"), ns("2024-12-05"), ns("2025-01-05")]
        history = [
            event(item * 7, days[item % 3] + item, company_id=item % 500)
            for item in range(num_items)
        ]
        recent = [
            event(item * 700 + 1, ns("2025-02-05"), company_id=item)
            for item in range(20)
        ]
        data_dir = write_tables(
            tmp_path / f"{num_items}", upload_events=history + recent
        )
        output_dir = f"{data_dir}/warehouse"
        streams.stream_rollup_cascade(spark, data_dir, output_dir)
        retries = [
            event(n * 700 + 1, ns("2025-02-05 01:00"), company_id=n, is_created=True)
            for n in range(20)
        ]
        add_file(
            data_dir, "upload_events", [*retries, event(3, days[-1], company_id=4)]
        )
        with rows_read(spark) as read_count:
            streams.stream_rollup_cascade(spark, data_dir, output_dir)
        return (
            read_count[0],
            spark.read.parquet(
                str(max(Path(output_dir, "long_term", "_batches").iterdir()))
            ).count(),
        )

    (read_small, written_small), (read_large, written_large) = measure_batch_io(
        3_000
    ), measure_batch_io(30_000)
    assert read_large <= 1.2 * read_small and written_small == written_large == 21


def test_cascade_retains_zero_count_media_type_only_while_referenced(
    spark, tmp_path, warehouse
):
    day = ns("2025-01-10")
    data_dir = write_tables(
        tmp_path,
        upload_events=[
            event(1, day, media={"spin": 0}),
            event(2, day, media={"video": 0}),
        ],
    )
    streams.stream_rollup_cascade(spark, data_dir, warehouse.root)
    add_file(
        data_dir,
        "upload_events",
        [event(2, day, category_id=8), event(1, ns("2025-01-11"))],
    )
    [row] = records(streams.stream_rollup_cascade(spark, data_dir, warehouse.root))
    assert (row["media"], row["categories"], row["observations"]) == (
        {"spin": 0},
        {7: 1, 8: 1},
        3,
    )


def test_late_sample_retracts_alert_with_multi_hour_hold_duration(
    spark, tmp_path, warehouse
):
    breaches = [sample(second, 60) for second in range(0, 5 * 3600, 15)]
    data_dir = write_tables(
        tmp_path,
        metric_samples=breaches,
        alert_rules=[make_rule("slow", "failure_rate", ">", 50, 7200)],
    )
    [original_alert] = records(streams.stream_alerts(spark, data_dir, warehouse.root))
    add_file(data_dir, "metric_samples", [sample(7190, 10)])
    [revised_alert] = records(streams.stream_alerts(spark, data_dir, warehouse.root))
    assert revised_alert["active_since"] == original_alert["fired_at"]


def test_missing_input_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="upload_events"):
        streams.stream_dedup_events(spark, str(tmp_path))


def test_stream_rejects_table_written_by_another_job(spark, tmp_path, warehouse):
    data_dir = write_tries(tmp_path, [event(1, ns("2025-01-10"))])
    attempts.attempt_times(spark, data_dir, warehouse.root)
    with pytest.raises(ValueError, match="another job"):
        streams.stream_attempt_times(spark, data_dir, warehouse.root)

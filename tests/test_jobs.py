"""Tests for batch jobs that write tables: idempotency, failure recovery, partition-level writes and retention."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfwatch.jobs import console, refresh, retention
from shelfwatch.jobs.rollups import build_long_term
from shelfwatch.operators import seller_stats
from shelfwatch.operators.activity import daily_activity
from shelfwatch.operators.attempts import ATTEMPT_COLUMNS, compute_attempt_times
from shelfwatch.plans import (
    attempts,
    gauges,
    gauges_sql,
    messages_sql,
    quality,
    rollups,
    rollups_sql,
    storage,
)
from shelfwatch.plans.common import build_monthly_warehouse
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.warehouse import (
    ATTEMPTS,
    ITEM_STATS,
    LONG_TERM,
    METRICS,
    MONITOR_TABLES,
    MONTHLY,
    REJECTED_MESSAGES,
    REPORT_TABLES,
    STATUSES,
    UPLOADS,
)
from tests import awkward
from tests.builders import at, event, ns, write_tables, write_tries
from tests.compare import assert_matches_sql, assert_rows, records, rows_of
from tests.failures import stopped_at_rename, expect_publish_failure


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **awkward.tables(seed=3))


def test_monitor_recovers_from_failure_and_is_idempotent(spark, odd_dir, warehouse):
    with expect_publish_failure(STATUSES.name):
        gauges.monitor_end_to_end(spark, odd_dir, warehouse.root)
    runs = []
    for _ in range(2):
        assert_matches_sql(
            gauges.monitor_end_to_end(spark, odd_dir, warehouse.root),
            odd_dir,
            gauges_sql.MONITOR_END_TO_END,
        )
        runs.append([rows_of(warehouse.rows(spec)) for spec in MONITOR_TABLES])
    for first_rows, rerun_rows in zip(*runs, strict=True):
        assert_rows(first_rows, rerun_rows)
    assert_matches_sql(
        warehouse.rows(REJECTED_MESSAGES), odd_dir, messages_sql.REJECTED_MESSAGES
    )
    long_term_sql = rollups_sql.build_seller_stats_query(
        messages_sql.MESSAGE_FACTS_CTES, rollups_sql.SELLER_MONTH_KEY
    )
    assert_matches_sql(
        seller_stats.compute_statistics(warehouse.rows(LONG_TERM)),
        odd_dir,
        f"SELECT * EXCLUDE (active_months) FROM ({long_term_sql})",
    )


def test_merge_recovers_from_failure_and_is_idempotent(spark, odd_dir, warehouse):
    attempts.sql_table_preview(spark, odd_dir, warehouse.root)
    events_df = Inputs(spark, odd_dir).read("upload_events")
    with expect_publish_failure(STATUSES.name):
        refresh.merge_events(warehouse, events_df)
    assert not refresh.merge_events(warehouse, events_df).isEmpty()
    assert refresh.merge_events(warehouse, events_df).isEmpty()
    recomputed_df = compute_attempt_times(
        warehouse.rows(UPLOADS), warehouse.rows(STATUSES)
    )
    assert_rows(
        warehouse.rows(ATTEMPTS).select(*ATTEMPT_COLUMNS),
        recomputed_df.select(*ATTEMPT_COLUMNS),
    )


def test_merge_overwrites_stored_row_that_has_higher_arrival_seq(spark, tmp_path):
    correction = event(1, ns("2025-01-05"), company_id=20)
    stored = [event(1, ns("2025-01-05"), is_created=True)]
    changes_df = attempts.incremental_attempt_refresh(
        spark, write_tries(tmp_path, stored, upload_events=[correction])
    )
    assert_rows(
        changes_df.select("company_id", "is_created", "change"),
        [(10, True, "deleted"), (20, False, "inserted")],
    )


def test_monthly_states_from_two_loads_merge_without_double_counting(
    spark, odd_dir, warehouse
):
    reader = Inputs(spark, odd_dir)
    uploads_df = reader.uploads()
    statuses_df = reader.statuses()
    attempts_df = compute_attempt_times(uploads_df, statuses_df)
    for parity in (0, 1):
        activity_df = daily_activity(
            uploads_df.where(f"arrival_seq % 2 = {parity}"), statuses_df
        )
        warehouse[MONTHLY].upsert(
            seller_stats.build_monthly_state(activity_df, attempts_df)
        )
    assert_matches_sql(
        seller_stats.compute_statistics(build_long_term(warehouse)).drop("yyyymm"),
        odd_dir,
        rollups_sql.LONG_TERM_SELLER_STATS,
    )


def test_rollup_is_idempotent(spark, odd_dir, warehouse):
    rollups.daily_change_log(spark, odd_dir, warehouse.root)
    assert_matches_sql(
        rollups.daily_change_log(spark, odd_dir, warehouse.root),
        odd_dir,
        rollups_sql.DAILY_CHANGE_LOG,
    )


def test_each_evaluation_time_is_recorded_once(spark, odd_dir, warehouse):
    for eval_time in ("2025-02-01 00:00", "2025-02-03 12:00", "2025-02-01 00:00"):
        gauges.health_gauges(spark, odd_dir, warehouse.root, at(eval_time))
    assert warehouse.rows(METRICS).count() == 14


def test_backfill_overwrites_only_affected_month_partitions(spark, tmp_path, warehouse):
    initial_events = [event(1, ns("2025-01-05")), event(2, ns("2025-02-05"))]
    storage.store_item_attributes(
        spark, write_tries(tmp_path / "first", initial_events), warehouse.root
    )
    stored_df = storage.store_item_attributes(
        spark,
        write_tries(tmp_path / "second", [event(3, ns("2025-02-09"))]),
        warehouse.root,
    )
    assert_rows(stored_df.select("item_id", "yyyymm"), [(1, 202501), (3, 202502)])


def test_upsert_does_not_rewrite_unaffected_buckets(spark, tmp_path, warehouse):
    writes = [
        event(item_id, 0, written_at=at("2025-01-01"), stat="old")
        for item_id in (1, 2, 10_000_001)
    ]
    storage.item_stat_upsert(
        spark, write_tables(tmp_path / "first", item_stat_writes=writes), warehouse.root
    )
    unaffected_files = warehouse[ITEM_STATS].read([1]).inputFiles()
    updates_dir = write_tables(
        tmp_path / "later",
        item_stat_writes=[event(2, 0, written_at=at("2025-02-01"), stat="")],
    )
    result = refresh.upsert_item_stats(
        warehouse, Inputs(spark, updates_dir).read("item_stat_writes")
    )
    assert_rows(
        result,
        [(1, "old", 0, "kept"), (2, "", 0, "updated"), (10_000_001, "old", 1, "kept")],
    )
    assert warehouse[ITEM_STATS].read([1]).inputFiles() == unaffected_files


@pytest.mark.parametrize(
    ("query", "specs"),
    [
        (storage.store_item_attributes, [UPLOADS]),
        (storage.store_item_statuses, [STATUSES]),
        (storage.compact_uploads, [storage.COMPACTED_UPLOADS]),
        (storage.item_stat_upsert, [ITEM_STATS]),
        (storage.fact_retention, [STATUSES, UPLOADS]),
        (storage.rollup_retention, [LONG_TERM, MONTHLY]),
        (attempts.attempt_times, [ATTEMPTS]),
    ],
)
def test_direct_parquet_read_returns_current_rows_after_failure_and_rerun(
    spark, odd_dir, warehouse, query, specs
):
    def verify_and_snapshot_tables():
        for spec in specs:
            assert_rows(
                spark.read.parquet(warehouse[spec].path), warehouse[spec].read()
            )
        return [rows_of(spark.read.parquet(warehouse[spec].path)) for spec in specs]

    query(spark, odd_dir, warehouse.root)
    initial_snapshot = verify_and_snapshot_tables()
    with expect_publish_failure(specs[0].name):
        query(spark, odd_dir, warehouse.root)
    verify_and_snapshot_tables()
    query(spark, odd_dir, warehouse.root)
    for before, after in zip(
        initial_snapshot, verify_and_snapshot_tables(), strict=True
    ):
        assert_rows(after, before)


def test_incremental_status_load_does_not_rewrite_unaffected_partitions(
    spark, tmp_path, warehouse
):
    initial_events = [
        event(1, ns("2025-01-05")),
        event(2, ns("2025-01-06")),
        event(3, ns("2025-01-06")),
    ]
    late_event = event(
        2, ns("2025-01-06"), is_created=True, received_at=at("2025-02-01")
    )
    with stopped_at_rename("-yyyymmdd=20250106"):
        storage.store_item_statuses(
            spark,
            write_tries(tmp_path / "inputs", [*initial_events, late_event]),
            warehouse.root,
        )
    unaffected_files = list(
        Path(warehouse.root).glob("statuses/yyyymmdd=20250105/*.parquet")
    )
    assert_rows(
        warehouse.rows(STATUSES).select("item_id", "is_created"),
        [(1, False), (2, True), (3, False)],
    )
    assert (
        list(Path(warehouse.root).rglob("*yyyymmdd=20250105/*.parquet"))
        == unaffected_files
        != []
    )


def test_rollups_are_not_rebuilt_from_expired_facts(spark, odd_dir, warehouse):
    gauges.monitor_end_to_end(spark, odd_dir, warehouse.root)
    before = [rows_of(warehouse.rows(spec)) for spec in (ATTEMPTS, LONG_TERM)]
    retention.expire_facts(warehouse, at("2025-02-03 12:00"))
    with pytest.raises(ValueError, match="expired through 2025-02-02"):
        gauges.monitor_end_to_end(spark, odd_dir, warehouse.root)
    for spec, rows in zip((ATTEMPTS, LONG_TERM), before, strict=True):
        assert_rows(warehouse.rows(spec), rows)


def test_validation_routes_each_event_to_exactly_one_table(spark, tmp_path, warehouse):
    day = ns("2025-01-05")
    events = [
        event(1, day),
        event(2, day, country=None, is_created=True),
        event(0, day, origin="?"),
        event(1, day),
    ]
    quality.event_validation(spark, write_tries(tmp_path, events), warehouse.root)
    input_df = Inputs(spark, str(tmp_path)).read("upload_events")
    assert_rows(warehouse.rows(quality.CLEAN_EVENTS), input_df.where("item_id > 0"))
    [quarantined_event] = records(warehouse.rows(quality.QUARANTINED_EVENTS))
    assert sorted(quarantined_event["rules"]) == ["missing_id", "unknown_origin"]


def test_range_scan_prunes_partitions_outside_date_range(spark, odd_dir):
    files = storage.status_range_scan(spark, odd_dir).inputFiles()
    assert {file.split("yyyymmdd=")[1][:8] for file in files} == {
        "20250131",
        "20250201",
        "20250202",
    }


def test_facts_expire_at_exactly_one_day_and_rerun_is_noop(spark, tmp_path, warehouse):
    cutoff = ns("2025-02-02 12:00")
    as_of = at("2025-02-03 12:00")
    data_dir = write_tries(
        tmp_path,
        [
            event(1, ts)
            for ts in (ns("2025-01-05"), cutoff, cutoff + 1, ns("2025-03-01"))
        ],
    )
    storage.fact_retention(spark, data_dir, warehouse.root, as_of)
    files = [warehouse.rows(spec).inputFiles() for spec in (UPLOADS, STATUSES)]
    assert not list((tmp_path / "warehouse").rglob("*=202501*"))
    assert_rows(
        retention.expire_facts(warehouse, as_of).select("rows_before", "rows_removed"),
        [(1, 0)] * 4,
    )
    assert [warehouse.rows(spec).inputFiles() for spec in (UPLOADS, STATUSES)] == files
    assert_rows(
        warehouse.rows(UPLOADS).select("ts"), [(cutoff + 1,), (ns("2025-03-01"),)]
    )


def test_monthly_rollup_expires_at_month_end_and_long_term_row_is_retained(
    spark, tmp_path
):
    warehouse = build_monthly_warehouse(
        spark,
        write_tries(
            tmp_path,
            [
                event(1, ns(day))
                for day in ("2023-02-28", "2023-03-01", "2024-01-31", "2024-02-01")
            ],
        ),
        None,
    )
    build_long_term(warehouse)
    retention.expire_rollups(warehouse, at("2024-02-01"))
    build_long_term(warehouse)
    assert warehouse[MONTHLY].partitions() == [202402]
    assert warehouse[LONG_TERM].partitions() == [202303, 202401, 202402]


def test_files_are_sorted_and_row_distribution_is_reported(spark, odd_dir):
    files = records(storage.attempt_file_balance(spark, odd_dir))
    assert sum(file["share_pct"] for file in files) == pytest.approx(100)
    for file in files:
        keys = rows_of(
            pq.ParquetFile(file["file_path"].removeprefix("file:")).read(
                ["item_id", "date_create"]
            )
        )
        assert keys == sorted(keys)
        assert (file["row_count"], file["first_item"], file["last_item"]) == (
            len(keys),
            keys[0][0],
            keys[-1][0],
        )


def test_sql_console_treats_unwritten_tables_and_reports_as_empty(warehouse):
    names = [spec.name for spec in (*MONITOR_TABLES, *REPORT_TABLES)]
    names += ["monthly_stats", "long_term_stats", "daily_changes"]
    counts_df = console.run_sql(
        warehouse, " UNION ALL ".join(f"SELECT count(*) FROM {name}" for name in names)
    )
    assert_rows(counts_df, [(0,)] * len(names))

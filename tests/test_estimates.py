"""Tests that compare sketches with exact counts and evaluate models on held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from shelfwatch.functions.clock import HOUR, to_epoch_ns
from shelfwatch.plans import estimates
from shelfwatch.plans.common import CUTOFF
from shelfwatch.plans.common_sql import EVENTS_CTE, STORED_FACTS_CTES, day, month
from shelfwatch.plans.rollups_sql import TRIES_CTE
from tests.builders import event, read_tables, write_tables, write_tries
from tests.compare import rows_of, run_sql

CUTOFF_NS = to_epoch_ns(CUTOFF)


@pytest.fixture(scope="module")
def medium(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def index_by_key(result, num_key_columns):
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows_of(result)}


def events_before_cutoff(data_dir):
    return run_sql(
        data_dir,
        f"WITH {EVENTS_CTE} SELECT is_created, ts_ns, up_ts FROM events WHERE ts_ns < {CUTOFF_NS}",
    ).to_pandas()


def test_distinct_seller_and_item_counts_are_within_three_percent(spark, large):
    sql = f"""WITH {STORED_FACTS_CTES} SELECT grain, period, count(*), count(DISTINCT company_id), count(DISTINCT item_id)
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain, unnest([{day("ts")}, {month("ts")}, NULL]) AS period
            FROM uploads) GROUP BY ALL"""
    exact = index_by_key(run_sql(large, sql), 2)
    estimated = index_by_key(estimates.approx_unique_sellers(spark, large), 2)
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key][0] == counts[0]
        assert estimated[key] == pytest.approx(counts, rel=0.03, abs=2)


def test_monthly_item_counts_are_within_five_percent(spark, large):
    sql = f"""WITH {STORED_FACTS_CTES}, {TRIES_CTE}
        SELECT {month("ts")}, company_id, country, measure, entry,
            count(DISTINCT item_id) FILTER (is_created OR measure <> 'created')
        FROM (SELECT *, unnest(['origin', 'category', 'created']) AS measure,
            unnest([origin, category_id::TEXT, '']) AS entry FROM tries) GROUP BY ALL"""
    exact = index_by_key(run_sql(large, sql), 5)
    estimated = index_by_key(estimates.approx_monthly_items(spark, large), 5)
    assert estimated.keys() == exact.keys()
    for key, (count,) in exact.items():
        assert estimated[key][0] == pytest.approx(count, rel=0.05, abs=2)
        assert (estimated[key][0] == 0) == (count == 0)


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, large):
    sql = f"""WITH {STORED_FACTS_CTES} SELECT {day("ts")} AS day, list((up_ts - ts) / 1e9)
        FROM statuses WHERE is_created AND up_ts > 0 GROUP BY ROLLUP (day)"""
    latencies = {
        group: np.array(values) for group, values in rows_of(run_sql(large, sql))
    }
    estimated = index_by_key(estimates.approx_latency_quantiles(spark, large), 2)
    assert estimated.keys() == {
        (group, pct) for group in latencies for pct in (50, 90, 95, 99)
    }
    for (group, pct), (n, latency) in estimated.items():
        assert n == len(latencies[group])
        assert (
            100 * np.mean(latencies[group] < latency) - 0.5
            <= pct
            <= 100 * np.mean(latencies[group] <= latency) + 0.5
        )


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, large):
    sql = """SELECT kind, id, count(*) FROM (
        SELECT unnest(['seller', 'item']) AS kind, unnest([company_id, item_id]) AS id FROM item_uploads
    ) GROUP BY ALL"""
    exact = index_by_key(run_sql(large, sql), 2)
    estimated = index_by_key(estimates.approx_heavy_uploaders(spark, large), 2)
    total = sum(count for (count,) in exact.values()) // 2
    assert {key for key in exact if exact[key][0] >= 0.005 * total} <= estimated.keys()
    for key, (estimate, total_rows) in estimated.items():
        assert total_rows == total and exact[key][0] >= 0.004 * total
        assert abs(estimate - exact[key][0]) <= 0.001 * total


def test_success_model_outperforms_training_base_rate(spark, medium):
    scored = estimates.upload_success_model(spark, medium).toArrow().to_pandas()
    labels = scored["is_created"]
    base_rate = events_before_cutoff(medium)["is_created"].mean()

    def log_loss(probability):
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    roc_auc = (scored["probability"].rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert roc_auc >= 0.7
    assert log_loss(scored["probability"]) < log_loss(base_rate)


def test_delay_model_outperforms_training_mean(spark, medium):
    scored = estimates.publish_delay_model(spark, medium).toArrow().to_pandas()
    baseline = (
        events_before_cutoff(medium)
        .query("is_created and up_ts > ts_ns")
        .eval("(up_ts - ts_ns) / 1e9")
        .mean()
    )
    actual = scored["actual_seconds"]
    assert (scored["predicted_seconds"] - actual).abs().mean() <= 0.9 * (
        baseline - actual
    ).abs().mean()


def test_predictions_are_independent_of_row_order_and_holdout_labels(
    spark, data_root, tmp_path
):
    history = read_tables(data_root / "sf0.001")["upload_events"]
    next_ts = max(row["ts_ns"] for row in history) + 1
    original_dir = write_tables(
        tmp_path / "first",
        upload_events=[*history, event(1, next_ts), event(2, next_ts, is_created=True)],
    )
    altered = [
        event(1, next_ts, is_created=True, up_ts=0),
        event(2, next_ts, is_created=True, up_ts=next_ts + HOUR),
    ]
    altered_dir = write_tables(
        tmp_path / "second", upload_events=[*altered, *reversed(history)]
    )
    for query, column in (
        (estimates.upload_success_model, "probability"),
        (estimates.publish_delay_model, "predicted_seconds"),
    ):
        original_predictions, altered_predictions = (
            index_by_key(query(spark, data_dir).select("item_id", "ts_ns", column), 2)
            for data_dir in (original_dir, altered_dir)
        )
        assert original_predictions == altered_predictions


def test_models_return_defaults_without_training_data(spark, tmp_path):
    data_dir = write_tries(
        tmp_path, [event(1, CUTOFF_NS, is_created=True, origin="unseen", country=None)]
    )
    assert rows_of(estimates.upload_success_model(spark, data_dir)) == [
        (1, CUTOFF_NS, True, pytest.approx(0.5))
    ]
    assert rows_of(estimates.publish_delay_model(spark, data_dir)) == [
        (1, CUTOFF_NS, 5.0, pytest.approx(15))
    ]
    assert rows_of(estimates.seller_clusters(spark, data_dir)) == [
        (10, 1, 1.0, 0.0, 0.0, 0)
    ]
    assert [
        row[2] for row in rows_of(estimates.upload_volume_forecast(spark, data_dir))
    ] == [0.0] * 168


def test_seller_clusters_have_low_inertia_and_ignore_row_order(
    spark, data_root, medium, tmp_path
):
    sellers = estimates.seller_clusters(spark, medium).toArrow().to_pandas()
    features = sellers[["created_share", "api_share", "media_share"]].assign(
        volume=np.log(sellers["tries"])
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(sellers["cluster_no"]).transform("mean")
    assert set(sellers["cluster_no"]) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.7 * (features**2).to_numpy().sum()
    reordered_dir = write_tables(
        tmp_path, upload_events=read_tables(data_root / "sf0.01")["upload_events"][::-1]
    )
    assignments = dict(
        rows_of(
            estimates.seller_clusters(spark, reordered_dir).select(
                "company_id", "cluster_no"
            )
        )
    )
    assert assignments == dict(
        zip(sellers["company_id"], sellers["cluster_no"], strict=True)
    )


def test_forecast_outperforms_mean_and_ignores_data_after_cutoff(
    spark, data_root, medium, tmp_path
):
    forecast = (
        estimates.upload_volume_forecast(spark, medium)
        .orderBy("bucket")
        .toArrow()
        .to_pandas()
    )
    hour_offsets = run_sql(
        medium,
        f"WITH {STORED_FACTS_CTES} SELECT ts // {HOUR} - {CUTOFF_NS // HOUR} AS hour FROM uploads",
    ).to_pandas()["hour"]
    assert forecast["bucket"].tolist() == list(
        pd.date_range(CUTOFF, periods=168, freq=timedelta(hours=1))
    )
    assert forecast["actual"].tolist() == [
        (hour_offsets == hour).sum() for hour in range(168)
    ]
    assert (forecast["forecast"] - forecast["actual"]).abs().mean() < (
        hour_offsets.between(-672, -1).sum() / 672 - forecast["actual"]
    ).abs().mean()
    history_dir = write_tables(
        tmp_path,
        item_uploads=[
            row
            for row in read_tables(data_root / "sf0.01")["item_uploads"]
            if row["ts"] < CUTOFF_NS
        ],
    )
    assert [
        row[2]
        for row in rows_of(
            estimates.upload_volume_forecast(spark, history_dir).orderBy("bucket")
        )
    ] == forecast["forecast"].tolist()

"""Tests for the physical plan properties that scalability depends on."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import gauges
from shelfwatch.operators.alerts import find_breach_runs
from shelfwatch.operators.keyed import skew_safe_lookup, salted_join
from shelfwatch.operators.retries import with_item_history
from shelfwatch.operators.running import total
from shelfwatch.plans import alerts, charts, listings, messages, quality
from shelfwatch.plans.common import AS_OF, load_attempts
from shelfwatch.sources.inputs import Inputs


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def test_load_attempts_prunes_map_columns_and_deduplicates_before_shuffle(
    spark, mixed_dir
):
    plan = get_physical_plan(load_attempts(spark, mixed_dir))
    assert "media" not in plan
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2


def test_current_day_seller_filter_is_pushed_down(spark, mixed_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            gauges.compute_gauges_at(
                Inputs(spark, mixed_dir).uploads(),
                load_attempts(spark, mixed_dir),
                AS_OF,
            )
        )
    assert "GreaterThanOrEqual(ts,1738540800000000000)" in plan


def test_skew_safe_lookup_splits_hot_key_across_tasks(spark):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = skew_safe_lookup(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_physical_plan(joined_df)


def get_max_rows_per_task(df, column):
    partition_counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col(column) >= 0).alias("rows")
    )
    return partition_counts_df.agg(F.max("rows")).first()[0]


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, many_partitions):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(
        df,
        df.groupBy("key").agg(F.count("*").alias("n")).where("key != 1"),
        "key",
        "left",
    )
    assert tuple(joined_df.agg(F.count("*"), F.sum("n")).first()) == (
        30_000,
        10_000**2 + 19_999,
    )
    assert get_max_rows_per_task(joined_df, "n") < 3 * 30_000 / many_partitions


def test_subsecond_burst_for_one_item_is_distributed_across_tasks(
    spark, many_partitions
):
    tries_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS item_id", "id AS ts"
    )
    history_df = with_item_history(tries_df, "ts", earlier=total(F.lit(1)))
    assert history_df.where("earlier != if(item_id = 0, ts div 3, 0)").isEmpty()
    assert get_max_rows_per_task(history_df, "earlier") < 30_000 / 8


@pytest.mark.parametrize(
    "query",
    [
        alerts.alert_threshold_backtest,
        charts.incident_attribution,
        charts.latency_control_chart,
        listings.success_by_try,
        listings.media_host_failures,
        messages.consumer_lag,
        messages.decode_messages,
        quality.fact_reconciliation,
    ],
)
def test_plan_has_no_cartesian_products_nested_loop_joins_or_python_udfs(
    spark, mixed_dir, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas",
        get_physical_plan(query(spark, mixed_dir)),
    )


def test_decode_messages_parses_json_once(spark, mixed_dir):
    assert (
        get_physical_plan(messages.decode_messages(spark, mixed_dir)).count("from_json")
        == 1
    )


@pytest.mark.parametrize("query", [messages.media_url_counts, messages.unpack_payloads])
def test_row_wise_queries_do_not_shuffle(spark, mixed_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, mixed_dir))


def test_breach_run_join_reuses_shuffle_exchange(spark, mixed_dir):
    reader = Inputs(spark, mixed_dir)
    runs = find_breach_runs(
        reader.read("metric_samples"), reader.read("alert_rules")
    ).select("active_since", "value")
    runs.toArrow()
    assert re.search(r"ReusedExchange .* REPARTITION_BY_COL", get_physical_plan(runs))

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from shelfwatch.llm.words import mix64
from tests.llm.corpus import documents, collect_sorted, with_conflicting_columns

KEYS = mix64(np.arange(50_000, dtype=np.uint64))


def reference_jump_hash(key, shards):
    shard, next_shard = -1, 0
    while next_shard < shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_slots_are_gapless(rows):
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("shards", [1, 2, 8, 1000])
def test_vectorised_jump_hash_matches_reference(shards):
    assert jump_hash(KEYS[:2000], shards).tolist() == [
        reference_jump_hash(key, shards) for key in KEYS[:2000].tolist()
    ]


@pytest.mark.parametrize("shards", [1, 8, 13])
def test_adding_shard_stays_balanced_and_moves_keys_only_to_new_shard(shards):
    before = jump_hash(KEYS, shards)
    after = jump_hash(KEYS, shards + 1)
    assert set(after[before != after]) == {shards}
    assert np.bincount(after) / len(KEYS) == pytest.approx(1 / (shards + 1), rel=0.06)


def test_shards_are_written_in_slot_order_regardless_of_partitioning(spark, tmp_path):
    df = spark.range(3000).select(F.concat(F.lit("key-"), "id").alias("name"))
    assigned_df = assign_shards(df, 5, "name")
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=100)
    stored_rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .select(assigned_df.columns)
        .collect()
    )
    assert_slots_are_gapless(stored_rows)
    assert collect_sorted(stored_rows) == collect_sorted(
        assign_shards(df.repartition(7), 5, "name")
    )
    assert len(list((tmp_path / "shards" / "shard=0").glob("*.parquet"))) >= 6

    moved_rows = find_moved_rows(df, 5, 6, "name").collect()
    assert {row.grown_shard for row in moved_rows} == {5} and len(
        moved_rows
    ) == pytest.approx(500, rel=0.15)


@pytest.mark.parametrize("hot", ["one host", None])
def test_hot_key_maps_to_one_shard_without_task_skew(spark, many_partitions, hot):
    host = F.when(F.col("id") % 3 == 0, hot).otherwise(F.col("id").cast("string"))
    df = with_conflicting_columns(spark.range(6000).withColumn("host", host))
    results = (
        assign_shards(df, 4, "host")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_slots_are_gapless(results)
    assert (
        len(results) == 6000
        and len({row.shard for row in results if row.host == hot}) == 1
    )
    assert (
        np.bincount([row.task for row in results]).max()
        < 2 * len(results) / many_partitions
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 3_000_000),
        (None, "a"),
        (None, "b"),
        (4, "same"),
        (4, "same"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assigned_df = assign_shards(
        docs.withColumns({"shard": F.lit("old"), "slot": F.lit("old")}), 3
    )
    results = assigned_df.collect()
    assert assigned_df.columns == [*docs.columns, "shard", "slot"]
    assert collect_sorted(row[:2] for row in results) == collect_sorted(rows)
    assert len({(row.doc_id, row.shard) for row in results}) == 5
    assert_slots_are_gapless(results)
    assert assign_shards(documents(spark, []), 3).isEmpty()

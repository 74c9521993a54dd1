"""Tests for write visibility and file cleanup in warehouse tables."""

from dataclasses import replace
from pathlib import Path

import pytest

from shelfwatch.functions.columns import div
from shelfwatch.operators.keyed import add_up
from shelfwatch.sources.files import HadoopFileSystem
from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.table import Partitioning, TableSpec
from shelfwatch.sources.warehouse import Warehouse
from tests.compare import assert_rows
from tests.failures import stopped_at_rename, expect_publish_failure

LATEST_SPEC = TableSpec(
    "numbers",
    "id bigint, n bigint",
    ("id",),
    Partitioning("tens", "bigint", lambda: div("id", 10)),
)
SUM_SPEC = replace(LATEST_SPEC, combine=add_up)


@pytest.fixture
def numbers(spark):
    return lambda *rows: spark.sql(
        f"FROM VALUES {', '.join(map(str, rows))} AS numbers(id, n) SELECT *"
    )


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    df = warehouse[LATEST_SPEC].read()
    assert df.dtypes == [("id", "bigint"), ("n", "bigint"), ("tens", "bigint")]
    assert df.isEmpty()


def test_replace_partitions_preserves_other_partitions(warehouse, numbers):
    warehouse[LATEST_SPEC].overwrite(numbers((1, 1), (2, 1), (11, 1), (-21, 1)))
    warehouse[LATEST_SPEC].replace_partitions(numbers((3, 2)), also=[1])
    assert_rows(warehouse[LATEST_SPEC].read(), [(3, 2, 0), (-21, 1, -2)])


@pytest.mark.parametrize("write", ["append", "merge"])
def test_last_write_wins_by_default(warehouse, numbers, write):
    warehouse[LATEST_SPEC].overwrite(numbers((1, 9), (2, 9), (11, 9)))
    getattr(warehouse[LATEST_SPEC], write)(numbers((1, 5), (3, 5)))
    assert_rows(warehouse.rows(LATEST_SPEC), [(1, 5), (2, 9), (3, 5), (11, 9)])


def test_upsert_applies_each_micro_batch_once_per_stream(warehouse, numbers):
    for batch in (
        MicroBatch("a", 0),
        MicroBatch("a", 0),
        MicroBatch("a", 1),
        MicroBatch("a", 0),
        MicroBatch("b", 0),
    ):
        warehouse[SUM_SPEC].upsert(numbers((1, 1)), batch)
    assert_rows(warehouse.rows(SUM_SPEC), [(1, 3)])


def read_raw_parquet(table):
    return table.spark.read.parquet(table.path).select("id", "n")


@pytest.mark.parametrize("spec", [SUM_SPEC, replace(SUM_SPEC, partitioning=None)])
def test_appends_preserve_base_files_and_are_hidden_from_raw_reads_until_compaction(
    warehouse, numbers, spec
):
    table = warehouse[spec]
    base_files = set(warehouse.publish(spec, numbers((1, 1), (11, 2))).inputFiles())
    for batch_id in range(2):
        table.append(numbers((1, 1), (11, -1)), MicroBatch("a", batch_id))
    assert base_files < set(table.read().inputFiles())
    assert_rows(warehouse.rows(spec), [(1, 3)])
    assert_rows(read_raw_parquet(table), [(1, 1), (11, 2)])

    table.compact()
    table.append(numbers((1, 1)), MicroBatch("a", 1))
    assert_rows(read_raw_parquet(table), [(1, 3)])
    assert_rows(warehouse.rows(spec), [(1, 3)])
    assert table.partitions() == [0] and not warehouse.leftovers()


def test_tombstone_row_deletes_its_key(warehouse, numbers):
    table = warehouse[replace(LATEST_SPEC, present="n > 0")]
    table.overwrite(numbers((1, 1), (2, 1)))
    table.append(numbers((1, 0)))
    assert_rows(table.read(), [(2, 1, 0)])


def test_interrupted_write_leaves_table_unchanged(warehouse, numbers):
    warehouse[LATEST_SPEC].overwrite(numbers((1, 1)))
    with expect_publish_failure(LATEST_SPEC.name):
        warehouse[LATEST_SPEC].overwrite(numbers((2, 2)))
    assert_rows(warehouse.rows(LATEST_SPEC), [(1, 1)])
    assert_rows(read_raw_parquet(warehouse[LATEST_SPEC]), [(1, 1)])


@pytest.mark.parametrize(
    "stop_at", ["-tens=1", "/numbers/tens=1", "/batch=", "/_published"]
)
def test_next_run_completes_publish_interrupted_between_renames(
    spark, warehouse, numbers, stop_at
):
    warehouse[LATEST_SPEC].overwrite(numbers((1, 1), (11, 1), (21, 1)))
    with stopped_at_rename(stop_at):
        warehouse[LATEST_SPEC].replace_partitions(
            numbers((2, 2), (12, 2)), batch=MicroBatch("a", 0)
        )
    with pytest.raises(RuntimeError, match="half published"):
        Warehouse(spark, warehouse.root, read_only=True).rows(LATEST_SPEC)
    table = Warehouse(spark, warehouse.root)[LATEST_SPEC]
    assert table.has(MicroBatch("a", 0))
    assert_rows(read_raw_parquet(table), [(2, 2), (12, 2), (21, 1)])


def test_overwrite_deletes_only_files_written_by_same_run(spark, warehouse, numbers):
    [earlier_run_file] = warehouse.publish(LATEST_SPEC, numbers((1, 1))).inputFiles()
    later_run = Warehouse(spark, warehouse.root)
    [later_run_file] = later_run.publish(LATEST_SPEC, numbers((1, 2))).inputFiles()
    later_run[LATEST_SPEC].overwrite(numbers((1, 3)))
    [(stale_dir, size)] = later_run.leftovers().items()
    assert [file.name for file in Path(stale_dir).rglob("*.parquet")] == [
        Path(earlier_run_file).name
    ] and size > 0
    assert not list(Path(warehouse.root).rglob(Path(later_run_file).name))
    assert_rows(read_raw_parquet(later_run[LATEST_SPEC]), [(1, 3)])

    warehouse[LATEST_SPEC].overwrite(numbers((1, 4)))
    assert len(warehouse.leftovers()) == 2


def test_read_only_warehouse_rejects_writes(spark, warehouse, numbers):
    with pytest.raises(PermissionError):
        Warehouse(spark, warehouse.root, read_only=True)[LATEST_SPEC].overwrite(
            numbers((1, 1))
        )


def test_high_water_mark_is_monotonic_and_persists_across_restarts(spark, warehouse):
    for value in (9, 10, 3):
        warehouse.mark("clock").advance(value)
    assert Warehouse(spark, warehouse.root).mark("clock").read() == 10


def test_create_raises_if_file_exists(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    fs.create(f"{tmp_path}/file", "first")
    with pytest.raises(FileExistsError):
        fs.create(f"{tmp_path}/file", "second")
    assert fs.read(f"{tmp_path}/file") == "first"

"""Helpers for comparing results, ignoring row order, map order and small floating-point differences."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples of Python values, with maps as dicts and timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value, column.type) for value in column.to_pylist()]
                for column in table.columns
            ),
            strict=True,
        )
    )


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result as one dict per row."""
    return [dict(zip(result.schema.names, row, strict=True)) for row in rows_of(result)]


def assert_rows(
    actual: DataFrame | pa.Table | list[tuple],
    expected: DataFrame | pa.Table | list[tuple],
) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(result if isinstance(result, list) else rows_of(result), key=_order)
        for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the reference SQL query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert_rows(actual, expected)


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the number of rows the block's Spark jobs read from files and caches."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_input_records_by_stage() -> dict[int, int]:
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = jvm_context.statusStore().stageList(
            None, False, False, empty_quantiles, spark._jvm.java.util.ArrayList()
        )
        java_stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
        return {stage.stageId(): stage.inputRecords() for stage in java_stages}

    previous_stages = get_input_records_by_stage()
    row_counts = []
    yield row_counts
    row_counts.append(
        sum(
            count
            for stage_id, count in get_input_records_by_stage().items()
            if stage_id not in previous_stages
        )
    )


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    if pa.types.is_map(data_type):
        return f"map<{_normalize_type(data_type.key_type)},{_normalize_type(data_type.item_type)}>"
    return (
        f"array<{_normalize_type(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _normalize_value(value: object, data_type: pa.DataType) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return dict(value) if value is not None and pa.types.is_map(data_type) else value


def _order(row: tuple) -> tuple:
    non_float_keys = [
        repr(sorted(value.items()) if isinstance(value, dict) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right

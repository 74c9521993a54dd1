"""Test the skew-resistant operators and functions against brute-force Python implementations."""

import statistics
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch.functions import clock, moments
from shelfwatch.functions.columns import floor_div
from shelfwatch.operators import running, ticks
from shelfwatch.operators.keyed import add_up, compute_deltas, build_key_filter
from tests.builders import at
from tests.compare import assert_rows, rows_of


@pytest.mark.parametrize("chunk_width", [1, 7, 1000, None])
def test_running_aggregates_are_independent_of_chunk_width(
    spark, many_partitions, chunk_width
):
    rng = Random(3)
    rows = [
        (key, position, rng.choice([None, -4, 0, 1, 2, 3, 5, 9]))
        for key in ("a", "b", None)
        for position in sorted(rng.sample(range(-60, 60), 70))
    ]
    expected = []
    for key, position, value in rows:
        preceding = [row[2] for row in rows if row[0] == key and row[1] < position]
        non_null = [x for x in preceding if x is not None]
        streak = next(
            (length for length, x in enumerate(reversed(preceding)) if x is None),
            len(preceding),
        )
        expected.append(
            (
                key,
                position,
                value,
                sum(non_null),
                max(non_null, default=None),
                non_null[-1] if non_null else None,
                streak,
            )
        )
    result_df = running.with_running_aggregates(
        spark.createDataFrame(rows, "key string, place bigint, value bigint"),
        ["key"],
        "place",
        chunk_width and floor_div("place", chunk_width),
        total=running.total("value"),
        peak=running.running_max("value"),
        last=running.last("value"),
        streak=running.running_streak(F.col("value").isNotNull()),
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize(("step", "lookback"), [(10, 60), (15, 20), (1, 200)])
def test_distinct_per_tick_counts_overlapping_windows_once(spark, step, lookback):
    rng = Random(4)
    rows = [(rng.randrange(4), rng.randrange(1500)) for _ in range(60)]
    tick_ranges_df = ticks.with_tick_range(
        spark.createDataFrame(rows, "id bigint, ns bigint"), "ns", step, lookback
    )
    expected = {
        (id_, tick)
        for id_, ns in rows
        for tick in range(2000)
        if tick * step - lookback <= ns <= tick * step
    }
    assert_rows(ticks.distinct_per_tick(tick_ranges_df, ["id"]), list(expected))


def test_stddev_preserves_precision_for_large_nearly_equal_values(spark):
    groups = {
        "constant": [2**63 - 1] * 50,
        "across a second": [
            30_000_000 * clock.SECOND + offset for offset in (-2, -1, 1, 5)
        ],
        "wide": [0, 2**63 - 1] * 40,
        "single": [7_900_000_001],
    }
    values_df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]],
        "name string, ns bigint",
    )
    whole_part, remainder = moments.square_parts("ns")
    seconds_expr = f"-(ns div {clock.SECOND})"
    result_df = values_df.groupBy("name").agg(
        F.expr(
            moments.stddev_ns(
                "count(*)",
                f"sum({moments.to_decimal('ns')})",
                f"sum({whole_part})",
                f"sum({remainder})",
            )
        ),
        F.expr(
            moments.stddev(
                "count(*)",
                f"sum({moments.to_decimal(seconds_expr)})",
                f"sum({moments.exact_square(seconds_expr)})",
            )
        ),
    )
    expected = [
        (
            name,
            statistics.pstdev(values_ns),
            statistics.pstdev([ns // clock.SECOND for ns in values_ns]),
        )
        for name, values_ns in groups.items()
    ]
    assert_rows(result_df, expected)


@given(st.lists(st.integers(-(10**10), 10**10) | st.integers(0, 3), min_size=1))
def test_sigma_bounds_are_outermost_integers_within_three_sigma(values):
    mean = Fraction(sum(values), len(values))
    variance = sum((x - mean) ** 2 for x in values) / len(values)
    low, high = moments.integer_sigma_bounds(
        len(values), sum(values), sum(x**2 for x in values)
    )
    assert [
        (x - mean) ** 2 <= 9 * variance for x in (low - 1, low, high, high + 1)
    ] == [False, True, True, False]


def test_last_nanosecond_of_year_does_not_round_into_next_year(spark):
    last_ns = F.lit(1_704_067_199_999_999_999)
    [row] = rows_of(
        spark.range(1).select(
            clock.ns_to_timestamp(last_ns), clock.yyyymmdd(clock.ns_to_day(last_ns))
        )
    )
    assert row == (at("2023-12-31 23:59:59.999999").replace(tzinfo=None), 20231231)


def test_applying_deltas_reproduces_new_version(spark):
    before_df = spark.createDataFrame(
        [("kept", 1), ("gone", 2), (None, 3)], "key string, n bigint"
    )
    after_df = spark.createDataFrame(
        [("kept", 1), ("new", 4), (None, 5)], "key string, n bigint"
    )
    deltas_df = compute_deltas(before_df, after_df, ["key"])
    assert_rows(deltas_df, [("gone", -2), ("new", 4), (None, 2)])
    assert_rows(add_up(before_df.union(deltas_df), ["key"]), after_df)


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_key_filter_returns_same_rows_with_and_without_broadcast(
    spark, broadcast_limit
):
    key_filter = build_key_filter(
        spark.range(3, 20, 8), "id", broadcast_limit=broadcast_limit
    )
    assert Counter(rows_of(key_filter(spark.range(30).union(spark.range(5))))) == {
        (3,): 2,
        (11,): 1,
        (19,): 1,
    }

"""Aggregate expressions shared by all of the monitor's health views.

Latency is computed in two steps. ``time_sum_aggs`` reduces attempts to sums that are additive across
groups and periods, and ``latency_columns`` derives the three latency gauges from those sums.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import moments
from shelfwatch.functions.market import GLOBAL, HOME

TIME_SUMS = ("started", "attempt_sum", "attempt_squares")
LATENCY_GAUGES = ("avg_attempt", "stddev_attempt", "upper_bound_attempt")
SEGMENT_COLUMNS = {HOME: "created_ru", GLOBAL: "created_global"}


def time_sum_aggs() -> list[Column]:
    """Build aggregates for the count, exact sum and exact sum of squares of attempt durations."""
    terms = "1", moments.to_decimal("attempt"), moments.exact_square("attempt")
    return [
        F.expr(f"sum({term}) AS {name}")
        for name, term in zip(TIME_SUMS, terms, strict=True)
    ]


def latency_columns() -> list[Column]:
    """Derive the mean, standard deviation and upper bound from a row's ``TIME_SUMS`` columns."""
    return _latency_from_sums(*TIME_SUMS)


def pooled_latency_aggs() -> list[Column]:
    """Build aggregates that compute ``latency_columns`` over multiple rows of ``TIME_SUMS``."""
    return _latency_from_sums(*(f"sum({name})" for name in TIME_SUMS))


def segment_count_aggs() -> list[Column]:
    """Build aggregates that count the rows in each market ``segment``."""
    return [
        F.expr(f"count_if(segment = '{segment}') AS {name}")
        for segment, name in SEGMENT_COLUMNS.items()
    ]


def _latency_from_sums(n: str, total: str, sum_squares: str) -> list[Column]:
    mean = moments.mean(n, total)
    stddev = moments.stddev(n, total, sum_squares)
    exprs = mean, stddev, moments.upper_limit(mean, stddev)
    return [
        F.expr(f"{expr} AS {name}")
        for name, expr in zip(LATENCY_GAUGES, exprs, strict=True)
    ]

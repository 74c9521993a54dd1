"""Means and population standard deviations from exact integer sums.

A count, sum and sum of squares stored as decimals can be added, subtracted and accumulated in any
order without losing precision. The sums are centred on the mean before the final conversion to
double, which avoids catastrophic cancellation for large values with a small variance.

The formulas take and return Spark SQL expression strings, so arguments may be columns or aggregates.
"""

from math import isqrt

from shelfwatch.functions.clock import SECOND

EXACT_DECIMAL_TYPE = "decimal(38,0)"
SIGMAS = 3


def to_decimal(value: str) -> str:
    """Cast an integer to decimal so that its sums have 38 digits of precision."""
    return f"CAST({value} AS {EXACT_DECIMAL_TYPE})"


def exact_square(value: str) -> str:
    """Return the exact square of an integer."""
    return f"({to_decimal(value)} * {to_decimal(value)})"


def square_parts(ns: str) -> tuple[str, str]:
    """Split squared nanoseconds into ``(high, low)``, representing ``high * 10**18 + low``.

    A single square nearly overflows a decimal, so the two parts are summed separately.
    """
    subsecond_ns = to_decimal(f"{ns} % {SECOND}")
    return (
        exact_square(f"{ns} div {SECOND}"),
        f"({subsecond_ns} * (2 * {to_decimal(ns)} - {subsecond_ns}))",
    )


def mean(n: str, total: str) -> str:
    """Return the mean of ``n`` values, or null if ``n`` is 0."""
    return f"try_divide(double({total}), {n})"


def stddev(n: str, total: str, sum_squares: str) -> str:
    """Return the population standard deviation of ``n`` integers, or null if ``n`` is 0."""
    centre, residual = _centre_total(n, total)
    return _centred_stddev(
        n, f"double({sum_squares} - {centre} * ({total} + {residual}))", residual
    )


def stddev_ns(n: str, total: str, squares_high: str, squares_low: str) -> str:
    """Return the population standard deviation of ``n`` nanosecond values from their summed ``square_parts``."""
    centre, residual = _centre_total(n, total)
    centre_high, centre_low = square_parts(centre)
    high = f"({squares_high} - {n} * {centre_high})"
    low = f"({squares_low} - {n} * {centre_low} - 2 * {residual} * {centre})"
    exact_sum = f"double(try_add(try_multiply({high}, {SECOND**2}), {low}))"
    return _centred_stddev(
        n,
        f"coalesce({exact_sum}, double({high}) * {SECOND**2} + double({low}))",
        residual,
    )


def upper_limit(mean_expr: str, stddev_expr: str) -> str:
    """Return the upper control limit: the mean plus three standard deviations."""
    return f"({mean_expr} + {SIGMAS} * {stddev_expr})"


def integer_sigma_bounds(n: int, total: int, sum_squares: int) -> tuple[int, int]:
    """Return the exact minimum and maximum integers within three standard deviations of the mean."""
    scaled_margin = isqrt(SIGMAS**2 * (n * sum_squares - total**2))
    return -((scaled_margin - total) // n), (total + scaled_margin) // n


def _centre_total(n: str, total: str) -> tuple[str, str]:
    """Return an integer near the mean, and the residual total after subtracting it from every value."""
    centre = f"bigint({mean(n, total)})"
    return centre, f"({total} - {n} * {to_decimal(centre)})"


def _centred_stddev(n: str, centred_squares: str, residual: str) -> str:
    return f"if({n} > 0, sqrt(greatest({centred_squares} / {n} - pow(double({residual}) / {n}, 2), 0)), NULL)"

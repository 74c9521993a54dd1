"""General column helpers: integer division, percentages, sums and single evaluation of expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide, truncating toward zero. Unlike ``/``, this preserves all 19 digits of a bigint."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding toward negative infinity."""
    return div(column(dividend) - F.pmod(dividend, F.lit(divisor)), divisor)


def ceil_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide by a positive divisor, rounding toward positive infinity."""
    return div(dividend, divisor) + (column(dividend) % divisor > 0).cast("bigint")


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is 0."""
    return F.try_divide(column(part) * 100.0, total)


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, keeping its name and defaulting to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def collect_map(key: str, value: str, condition: str = "true") -> Column:
    """Aggregate two columns into a map sorted by key. Keys must be unique and low-cardinality."""
    return F.expr(
        f"map_from_entries(sort_array(collect_list(({key}, {value})) FILTER (WHERE {condition})))"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body references it."""
    return F.get(F.transform(F.array(value), body), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that downstream filters do not re-evaluate it."""
    return F.explode(F.array(value))

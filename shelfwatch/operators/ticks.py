"""Trailing windows evaluated at regular ticks.

Tick ``k`` is the instant ``k * step`` after the epoch. Its window covers the preceding ``lookback``
nanoseconds, inclusive at both ends, so every row belongs to a short, contiguous range of ticks.
This avoids range joins against a tick grid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clock import DAY
from shelfwatch.functions.columns import ColumnOrName, ceil_div, column, div

_TICKS_PER_MASK = 62


def with_tick_range(
    df: DataFrame, ts_col: ColumnOrName, step: int, lookback: int
) -> DataFrame:
    """Add ``first_tick`` and ``last_tick``: the range of ticks whose windows contain ``ts_col`` (epoch nanoseconds)."""
    if lookback < step:
        raise ValueError(
            "a lookback shorter than the step would leave rows between ticks unseen"
        )
    last_tick = div(ts_col, step) + div(column(ts_col) % step + lookback, step)
    return df.withColumns(
        {"first_tick": ceil_div(ts_col, step), "last_tick": last_tick}
    )


def explode_tick_range() -> Column:
    """Explode a row's tick range into one row per ``tick``."""
    return F.explode(F.sequence("first_tick", "last_tick")).alias("tick")


def ticks_per_day(step: int) -> int:
    """Return the number of ticks in a day. ``step`` must divide a day evenly, so that ticks align with midnight."""
    if DAY % step:
        raise ValueError("the step must divide a day")
    return DAY // step


def explode_day_ticks(day_no: ColumnOrName, step: int) -> Column:
    """Explode ``day_no`` (days since the epoch) into one row per ``tick`` of that day."""
    first_tick = column(day_no) * ticks_per_day(step)
    return F.explode(
        F.sequence(first_tick, first_tick + (ticks_per_day(step) - 1))
    ).alias("tick")


def distinct_per_tick(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per tick and distinct ``key`` among the rows whose range contains that tick.

    Ranges are shuffled as bitmasks and exploded only afterwards, so about one row is shuffled
    per input row, regardless of how many ticks a window spans.
    """
    block_size = _TICKS_PER_MASK
    return (
        df.selectExpr(
            "*",
            f"explode(sequence(first_tick div {block_size}, last_tick div {block_size})) AS block",
        )
        .selectExpr(
            *key,
            f"block * {block_size} AS base",
            f"int(greatest(first_tick - block * {block_size}, 0)) AS low",
            f"int(least(last_tick - block * {block_size}, {block_size - 1})) AS high",
        )
        .groupBy(*key, "base")
        .agg(
            F.expr("bit_or(shiftleft(2L, high) - shiftleft(1L, low)) AS mask"),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
        )
        .selectExpr("*", "explode(sequence(low, high)) AS bit")
        .where("getbit(mask, bit) = 1")
        .selectExpr(*key, "base + bit AS tick")
    )

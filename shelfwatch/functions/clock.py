"""UTC calendar arithmetic on epoch nanoseconds.

All calculations use integers and dates, so results are independent of the session time zone
and the last nanosecond of a day is never rounded into the next day.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.columns import ColumnOrName, column, div, floor_div

MICROSECOND = 1_000
SECOND = 1_000_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_epoch_ns(dt: datetime) -> int:
    """Convert a datetime to epoch nanoseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - EPOCH) // timedelta(microseconds=1) * MICROSECOND


def epoch_ns_to_date(ns: int) -> date:
    """Convert epoch nanoseconds to a Python date in UTC."""
    return EPOCH.date() + timedelta(days=ns // DAY)


def ns_to_timestamp(ns: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a timestamp, truncated to microseconds."""
    return F.timestamp_micros(div(ns, MICROSECOND))


def ns_to_day(ns: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a UTC date."""
    return F.date_from_unix_date(div(ns, DAY).cast("int"))


def ns_to_month(ns: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to the first day of the UTC month."""
    return F.trunc(ns_to_day(ns), "month")


def day_start_ns(day: ColumnOrName) -> Column:
    """Return the start of a date in epoch nanoseconds."""
    return F.unix_date(day).cast("bigint") * DAY


def period_start(index: ColumnOrName, width_ns: int) -> Column:
    """Return the start timestamp of period ``index``, counting periods of ``width_ns`` from the epoch."""
    return F.timestamp_micros(column(index).cast("bigint") * (width_ns // MICROSECOND))


def bucket_start_ns(ns: ColumnOrName, width_ns: int) -> Column:
    """Return the start timestamp of the bucket of size ``width_ns`` that contains ``ns``."""
    return period_start(div(ns, width_ns), width_ns)


def period_number(timestamp: ColumnOrName, width_ns: int) -> Column:
    """Return a timestamp's period index, counting periods of ``width_ns`` from the epoch."""
    return floor_div(F.unix_micros(timestamp), width_ns // MICROSECOND)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed between two timestamps."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds elapsed between two timestamps."""
    return micros_between(start, end) / 1e6


def yyyymm(day: ColumnOrName) -> Column:
    """Encode a date's year and month as an integer such as 202501."""
    return F.year(day) * 100 + F.month(day)


def yyyymmdd(day: ColumnOrName) -> Column:
    """Encode a date as an integer such as 20250131."""
    return yyyymm(day) * 100 + F.dayofmonth(day)


def month_number(day: date) -> int:
    """Encode a Python date as a ``yyyymm`` integer."""
    return day.year * 100 + day.month


def day_number(day: date) -> int:
    """Encode a Python date as a ``yyyymmdd`` integer."""
    return month_number(day) * 100 + day.day

"""One-week forecast of hourly upload volume, based on daily and weekly seasonality over all history.

The forecast is the typical intraday profile, scaled to the typical level of each weekday. Both
use medians, so past outages and spikes don't distort the baseline.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.clock import HOUR, to_epoch_ns, period_start
from shelfwatch.functions.columns import div

WEEK_HOURS = 7 * 24


def hourly_counts(uploads: DataFrame) -> DataFrame:
    """Count the current uploads per ``hour`` since the epoch."""
    return uploads.groupBy(div("ts", HOUR).alias("hour")).agg(
        F.count("*").alias("uploads")
    )


def fit(counts: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate the expected uploads per ``weekday`` and ``hour_of_day`` from all hours before ``cutoff``.

    Missing hours count as 0 on days with uploads. Days without any are treated as missing data.
    """
    before_cutoff = F.col("hour") < _to_epoch_hour(cutoff)
    history = counts.where(before_cutoff)
    days = history.selectExpr("hour - hour % 24 AS midnight").distinct()
    hours = _fill_missing_hours(
        history,
        days.selectExpr("explode(sequence(midnight, midnight + 23)) AS hour").where(
            before_cutoff
        ),
    )
    weekday_window = Window.partitionBy("weekday")
    level = F.try_divide(
        F.sum("typical").over(weekday_window), F.sum("shape").over(weekday_window)
    )
    intraday_profile = hours.groupBy("hour_of_day").agg(
        F.median("uploads").alias("shape")
    )
    weekday_profiles = hours.groupBy("weekday", "hour_of_day").agg(
        F.median("uploads").alias("typical")
    )
    return (
        intraday_profile.selectExpr("*", "explode(sequence(0L, 6L)) AS weekday")
        .join(weekday_profiles, ["weekday", "hour_of_day"], "left")
        .withColumn("typical", F.coalesce("typical", "shape"))
        .select(
            "weekday",
            "hour_of_day",
            F.coalesce(F.col("shape") * level, "typical").alias("expected"),
        )
    )


def predict(model: DataFrame, counts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the forecast and actual uploads for each hour of the week starting at ``cutoff``."""
    start_hour = _to_epoch_hour(cutoff)
    return (
        _fill_missing_hours(
            counts,
            counts.sparkSession.range(
                start_hour, start_hour + WEEK_HOURS, numPartitions=1
            ).toDF("hour"),
        )
        .join(model, ["weekday", "hour_of_day"], "left")
        .select(
            period_start("hour", HOUR).alias("bucket"),
            F.expr("uploads AS actual"),
            F.expr("coalesce(expected, 0D) AS forecast"),
        )
    )


def _to_epoch_hour(cutoff: datetime) -> int:
    hour, remainder = divmod(to_epoch_ns(cutoff), HOUR)
    if remainder:
        raise ValueError("the cut-off must be a whole hour")
    return hour


def _fill_missing_hours(counts: DataFrame, time_spine: DataFrame) -> DataFrame:
    """Return the upload count for every ``hour`` in ``time_spine``, filling missing hours with 0."""
    return time_spine.join(counts, "hour", "left").selectExpr(
        "hour",
        "hour div 24 % 7 AS weekday",
        "hour % 24 AS hour_of_day",
        "coalesce(uploads, 0) AS uploads",
    )

"""Broker feed monitoring: ingest progress, offset gaps, and consumer lag and throughput."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.clock import HOUR, period_number, seconds_between, utc_date
from shelfwatch.operators.keyed import union_by_name
from shelfwatch.operators.running import last, running_max, with_running_aggregates

FEED_TABLE = "listing_feed"
PARTITION = ("topic", "partition_id")

# Limits each task to sorting about a million offsets of any one topic partition.
_OFFSET_CHUNK_BITS = 20


def compute_ingest_progress(messages: DataFrame) -> DataFrame:
    """Compute each partition's ingested offset range, with counts of duplicate and missing offsets.

    Offsets are dense, so they are deduplicated with bitmaps: the shuffle carries one word per 64 offsets.
    """
    offset_blocks = messages.groupBy(*PARTITION, F.shiftright("msg_offset", 6)).agg(
        F.expr("bit_count(bit_or(shiftleft(1L, int(msg_offset & 63)))) AS messages"),
        F.expr("count(*) AS deliveries"),
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) AS last_offset"),
        F.expr("max(broker_ts) AS last_broker_ts"),
    )
    return offset_blocks.groupBy(*PARTITION).agg(
        F.expr("min(first_offset) AS first_offset"),
        F.expr("max(last_offset) AS last_offset"),
        F.expr("sum(messages) AS messages"),
        F.expr("sum(deliveries - messages) AS repeats"),
        F.expr("max(last_offset) - min(first_offset) - sum(messages) + 1 AS missing"),
        F.expr("max(last_broker_ts) AS last_broker_ts"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets between two ingested messages of a partition."""
    ingested_offsets = messages.select(*PARTITION, "msg_offset", "broker_ts").distinct()
    chunk = F.shiftright("msg_offset", _OFFSET_CHUNK_BITS)
    return (
        with_running_aggregates(
            ingested_offsets,
            PARTITION,
            "msg_offset",
            chunk,
            previous=running_max("msg_offset"),
            before_ts=last("broker_ts"),
        )
        .where("previous + 1 < msg_offset")
        .selectExpr(
            *PARTITION,
            "previous + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - previous - 1 AS missing",
            "before_ts",
            "broker_ts AS after_ts",
        )
    )


def assignments(snapshots: DataFrame, source_table: str = FEED_TABLE) -> DataFrame:
    """Return the partitions and offsets in each consumer's latest snapshot, ordered by host and partition."""
    latest_first_window = Window.partitionBy("host", "consumer_id").orderBy(
        F.desc("last_poll_time"), F.desc("num_messages_read")
    )
    return (
        _filter_by_source_table(snapshots, source_table)
        .distinct()
        .withColumn("rank", F.rank().over(latest_first_window))
        .where("rank = 1")
        .select(
            "host",
            "consumer_id",
            F.inline(F.array_compact("assignments")),
            "last_poll_time",
            "num_messages_read",
        )
        .distinct()
        .orderBy("host", "partition_id", "consumer_id", "topic", "current_offset")
    )


def compute_consumer_lag(
    snapshots: DataFrame, messages: DataFrame, source_table: str = FEED_TABLE
) -> DataFrame:
    """Compute the consumer lag behind each partition's end offset at every poll.

    The as-of join is implemented as a running maximum over a combined timeline of polls and messages.
    """
    polls = (
        _filter_by_source_table(snapshots, source_table)
        .select(F.inline("assignments"), F.col("last_poll_time").alias("at"))
        .where("topic IS NOT NULL AND partition_id IS NOT NULL AND current_offset >= 0")
    )
    timeline = (
        union_by_name(
            polls, messages.selectExpr(*PARTITION, "broker_ts AS at", "msg_offset")
        )
        .groupBy(*PARTITION, "at")
        .agg(
            F.expr("max(current_offset) AS current_offset"),
            F.expr("max(msg_offset) AS msg_offset"),
        )
    )
    return (
        with_running_aggregates(
            timeline, PARTITION, "at", appended=running_max("msg_offset")
        )
        .where("current_offset IS NOT NULL")
        .selectExpr(
            *PARTITION,
            "at AS last_poll_time",
            "current_offset",
            "greatest(appended, msg_offset) + 1 AS end_offset",
        )
        .withColumn(
            "offset_lag", F.expr("end_offset - least(current_offset, end_offset)")
        )
    )


def compute_read_rates(
    snapshots: DataFrame, source_table: str = FEED_TABLE
) -> DataFrame:
    """Compute messages per second by consumer and day. A counter decrease is treated as a reset to zero."""
    consumer_key = ["host", "consumer_id"]
    time_col = "last_poll_time"
    readings = (
        _filter_by_source_table(snapshots, source_table)
        .groupBy(*consumer_key, time_col)
        .agg(F.expr("max(num_messages_read) AS reading"))
    )
    return (
        with_running_aggregates(
            readings,
            consumer_key,
            time_col,
            period_number(time_col, HOUR),
            previous=last("reading"),
            previous_poll=running_max(time_col),
        )
        .where("previous IS NOT NULL")
        .groupBy(*consumer_key, utc_date(time_col).alias("day"))
        .agg(
            F.expr(
                "sum(if(reading < previous, reading, reading - previous)) AS messages"
            ),
            F.sum(seconds_between("previous_poll", time_col)).alias("elapsed_seconds"),
            F.expr("count_if(reading < previous) AS resets"),
        )
        .withColumn("per_second", F.expr("messages / elapsed_seconds"))
    )


def _filter_by_source_table(snapshots: DataFrame, source_table: str) -> DataFrame:
    return snapshots.where(F.col("source_table") == source_table)

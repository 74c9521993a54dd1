"""Readers and writers for the event topic: a Kafka topic, or a directory of text files that emulates one.

The Kafka functions require the ``spark-sql-kafka`` package on the classpath.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.files import HadoopFileSystem, escape_glob
from shelfwatch.sources.inputs import BATCH_BYTES

# Cap the messages per topic file, because each file is read whole to number its lines.
MESSAGES_PER_FILE = 20_000
# Size of the offset range reserved for each write to a topic directory.
OFFSETS_PER_PUBLICATION = 2**36


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the topic message schema."""
    return records_df.selectExpr(
        "offset AS msg_offset",
        "topic",
        "partition AS partition_id",
        "timestamp AS broker_ts",
        "string(value) AS value",
    )


def read_kafka(
    spark: SparkSession, brokers: str, topic: str, batch_messages: int = 50_000_000
) -> DataFrame:
    """Stream messages from a Kafka topic, starting at the earliest offsets on the first run."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": batch_messages,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def write_kafka(messages_df: DataFrame, brokers: str, topic: str) -> None:
    """Publish each ``value`` to Kafka without a key, and wait for all in-sync replicas to acknowledge it."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.compression.type": "snappy",
    }
    messages_df.select("value").write.format("kafka").options(**options).save()


def write_folder(
    messages_df: DataFrame, folder: str, order_by: str = "request_seq"
) -> None:
    """Atomically add messages to an append-only topic directory, one ``value`` per line.

    Each call creates a subdirectory whose files and lines are sorted by the ``order_by`` column.
    """
    fs = HadoopFileSystem(messages_df.sparkSession, folder)
    staging_dir = f"{folder}/_staged/{uuid.uuid4().hex}"
    sorted_df = messages_df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    sorted_df.select("value").write.option("maxRecordsPerFile", MESSAGES_PER_FILE).text(
        staging_dir
    )
    publications = (
        path.rpartition("=")[2].split("-")
        for path in fs.matching(folder, "publication=*")
    )
    last_seq, last_micros = max(
        ((int(seq), int(micros)) for seq, micros in publications), default=(-1, 0)
    )
    fs.move(
        staging_dir,
        f"{folder}/publication={last_seq + 1}-{max(time.time_ns() // 1000, last_micros + 1)}",
    )


def read_folder(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream messages from a directory written by ``write_folder``, with offsets in publication order.

    The topic is the directory name, each writer task is a partition, and ``broker_ts`` is the publication time.
    """
    options = {
        "wholetext": True,
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": batch_bytes,
    }
    path_pattern = r"publication=(\d+)-(\d+)/part-(\d+)-.*c(\d+)\.txt$"
    publication_seq, micros, task_id, file_index = (
        F.regexp_extract("_metadata.file_path", path_pattern, group).cast("bigint")
        for group in (1, 2, 3, 4)
    )
    return (
        spark.readStream.format("text")
        .load(escape_glob(folder), **options)
        .select(
            (
                publication_seq * OFFSETS_PER_PUBLICATION
                + file_index * MESSAGES_PER_FILE
            ).alias("first_offset"),
            F.lit(folder.rstrip("/").rpartition("/")[2]).alias("topic"),
            task_id.cast("int").alias("partition_id"),
            F.timestamp_micros(micros).alias("broker_ts"),
            F.split("value", "\n").alias("lines"),
        )
        .select("*", F.posexplode("lines").alias("line", "value"))
        .where("value != ''")
        .selectExpr(
            "first_offset + line AS msg_offset",
            "topic",
            "partition_id",
            "broker_ts",
            "value",
        )
    )

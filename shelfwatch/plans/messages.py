"""Topic queries: publishing and decoding messages, and monitoring offsets and consumers."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs import facts, replay
from shelfwatch.operators import feed, messages
from shelfwatch.runtime import new_scratch_path
from shelfwatch.sources import topic
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.warehouse import REJECTED_MESSAGES, Warehouse


def publish_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish upload requests as JSON Lines to the ``output`` directory and return them as consumers decode them."""
    encoded_df = messages.encode(Inputs(spark, data_dir).read("upload_requests"))
    topic.write_folder(encoded_df, output or new_scratch_path(spark, "topic"))
    return messages.decode_round_trip(encoded_df)


def media_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each media URL per upload request, using the same key as the published event."""
    return messages.count_urls(Inputs(spark, data_dir).read("upload_requests"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw messages and decode the valid ones into typed events with their partition and offset."""
    messages_df = Inputs(spark, data_dir).read("topic_messages").distinct()
    return messages.select_valid_events(messages.parse_messages(messages_df)).drop(
        "broker_ts"
    )


def rejected_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine messages that can't be decoded, keeping the fields needed to replay them."""
    quarantine_table = Warehouse(spark, output)[REJECTED_MESSAGES]
    quarantine_table.merge(
        messages.rejected(
            messages.parse_messages(Inputs(spark, data_dir).read("topic_messages"))
        )
    )
    return quarantine_table.read()


def quarantine_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw messages, repair and replay the quarantined ones, and return each replay outcome."""
    warehouse = Warehouse(spark, output)
    facts.ingest(warehouse, Inputs(spark, data_dir).read("topic_messages"))
    return replay.replay_quarantine(warehouse)


def unpack_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's nested payload into columns and flag mismatches with the top-level fields."""
    return messages.unpack_event_payloads(Inputs(spark, data_dir).read("upload_events"))


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion progress per topic partition, with counts of duplicate and missing offsets."""
    return feed.compute_ingest_progress(Inputs(spark, data_dir).read("topic_messages"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges that need to be fetched again."""
    return feed.find_offset_gaps(Inputs(spark, data_dir).read("topic_messages"))


def consumer_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported partition assignments and offsets for each upload feed consumer."""
    return feed.assignments(Inputs(spark, data_dir).read("consumer_snapshots"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag, in messages, for each partition at every poll."""
    reader = Inputs(spark, data_dir)
    return feed.compute_consumer_lag(
        reader.read("consumer_snapshots"), reader.read("topic_messages")
    )


def consumer_read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages read per second by consumer and day, from cumulative counters that reset on restart."""
    return feed.compute_read_rates(Inputs(spark, data_dir).read("consumer_snapshots"))

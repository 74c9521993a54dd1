"""Streaming job that attributes late events to their event day and routes expired ones to backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.clock import SECOND, ns_to_day, utc_date
from shelfwatch.jobs.retention import FACT_RETENTION_NS
from shelfwatch.operators.keyed import add_up, build_key_filter
from shelfwatch.operators.quality import delay_seconds
from shelfwatch.runtime import cached, run_concurrently
from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.table import TableSpec
from shelfwatch.sources.warehouse import BACKFILL_EVENTS, Warehouse, partition_by_date
from shelfwatch.streaming.runner import start

PUNCTUALITY = TableSpec(
    "punctuality",
    "day date, origin string, on_time bigint, late bigint, expired bigint, items bigint",
    ("day", "origin"),
    combine=add_up,
)

COUNTED_ITEMS = TableSpec(
    "counted_items",
    "item_id bigint, day date, origin string",
    ("item_id", "day", "origin"),
    partition_by_date("day"),
    sought_by="item_id",
)


def start_punctuality_stream(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    retention_ns: int = FACT_RETENTION_NS,
) -> StreamingQuery:
    """Count each day's on-time, late and expired deliveries, and store the expired ones for backfill.

    Each delivery is classified by its own ``received_at`` rather than by a watermark, so results
    are independent of batch boundaries.
    """
    counted_items = warehouse[COUNTED_ITEMS]
    is_expired = delay_seconds() >= retention_ns / SECOND
    is_late = utc_date("received_at") > ns_to_day("ts_ns")

    def update_counts(batch_df: DataFrame, batch: MicroBatch) -> None:
        item_counts = batch_df.groupBy(
            "item_id", ns_to_day("ts_ns").alias("day"), "origin"
        ).agg(
            F.count_if(~is_expired & ~is_late).alias("on_time"),
            F.count_if(~is_expired & is_late).alias("late"),
            F.count_if(is_expired).alias("expired"),
        )
        with cached(item_counts):
            existing = counted_items.read(
                counted_items.partitions_of(item_counts),
                build_key_filter(item_counts, "item_id"),
            ).withColumn("known", F.lit(True))
            flagged = item_counts.join(
                existing, list(COUNTED_ITEMS.key), "left"
            ).withColumn("items", F.expr("known IS NULL AND on_time + late > 0"))
            punctuality_table = warehouse[PUNCTUALITY]
            punctuality_table.append(
                add_up(punctuality_table.conform(flagged), PUNCTUALITY.key), batch
            )
            counted_items.append(flagged.where("items"), batch)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse[BACKFILL_EVENTS].append(
                batch_df.where(is_expired), batch
            ),
            lambda: update_counts(batch_df, batch),
        )

    return start(events, warehouse, PUNCTUALITY.name, process_batch, every)

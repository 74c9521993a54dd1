"""Streaming job that maintains the count of distinct sellers since midnight.

A correction can retract a seller's first event of the day. Each seller's events are therefore
counted per 10-second bucket, so the seller's next bucket can become their first-seen bucket. Even
the largest seller has at most 8,640 such rows per day.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.clock import bucket_start_ns, utc_date
from shelfwatch.operators.facts import TRY_KEY
from shelfwatch.operators.gauges import GAUGE_STEP
from shelfwatch.operators.keyed import add_up, compute_deltas, latest, build_key_filter
from shelfwatch.runtime import cached, staged
from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.table import TableSpec
from shelfwatch.sources.warehouse import (
    Warehouse,
    partition_by_day,
    partition_by_timestamp_day,
)
from shelfwatch.streaming.revision import Revision
from shelfwatch.streaming.runner import start

SELLER_TRIES = TableSpec(
    "seller_tries",
    "item_id bigint, ts bigint, arrival_seq bigint, company_id bigint",
    TRY_KEY,
    partition_by_day("ts"),
    arrival=("arrival_seq",),
    sought_by="item_id",
)

SELLER_ACTIVITY = TableSpec(
    "seller_activity",
    "company_id bigint, bucket timestamp, events bigint",
    ("company_id", "bucket"),
    partition_by_timestamp_day("bucket"),
    add_up,
    sought_by="company_id",
)

SELLER_METRICS = TableSpec(
    "seller_metrics",
    "bucket timestamp, new_sellers bigint, unique_sellers bigint",
    ("bucket",),
    partition_by_timestamp_day("bucket"),
)


def start_seller_metrics_stream(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per bucket in which sellers are first seen that day, with the day's running count."""
    tries = warehouse[SELLER_TRIES].conform(events.withColumnRenamed("ts_ns", "ts"))
    return start(
        tries, warehouse, SELLER_METRICS.name, partial(_process_batch, warehouse), every
    )


def _process_batch(warehouse: Warehouse, rows: DataFrame, batch: MicroBatch) -> None:
    """Update the metrics from the batch's tries only, since no other try can change a bucket's count."""
    history = warehouse[SELLER_TRIES]
    with cached(latest(rows, TRY_KEY)) as incoming:
        if history.is_empty():
            _update_seller_metrics(warehouse, Revision(None, incoming), batch)
        else:
            stored = history.read(
                history.partitions_of(incoming), build_key_filter(incoming, "item_id")
            )
            with staged(
                history.conform(stored.join(incoming, list(TRY_KEY), "left_semi"))
            ) as before:
                _update_seller_metrics(
                    warehouse,
                    Revision(before, latest(before.union(incoming), TRY_KEY)),
                    batch,
                )
        history.append(incoming, batch)


def _update_seller_metrics(
    warehouse: Warehouse, tries: Revision, batch: MicroBatch
) -> None:
    """Recompute the affected sellers' first-seen buckets and the running count since midnight."""
    activity = warehouse[SELLER_ACTIVITY]
    metrics = warehouse[SELLER_METRICS]
    with cached(tries.changes(activity, _aggregate_activity)) as activity_deltas:
        days = activity.partitions_of(activity_deltas)
        before = activity.conform(
            activity.read(days, build_key_filter(activity_deltas, "company_id"))
        )
        after = add_up(before.union(activity_deltas), SELLER_ACTIVITY.key)
        seller_deltas = compute_deltas(
            _count_new_sellers(before), _count_new_sellers(after), ["bucket"]
        )
        buckets = add_up(
            metrics.read(days).select(*seller_deltas.columns).union(seller_deltas),
            ["bucket"],
        )
        running_count = F.sum("new_sellers").over(
            Window.partitionBy(utc_date("bucket")).orderBy("bucket")
        )
        metrics.replace_partitions(
            buckets.withColumn("unique_sellers", running_count), days, batch
        )
        activity.append(activity_deltas, batch)


def _aggregate_activity(tries: DataFrame) -> DataFrame:
    return tries.groupBy(
        "company_id", bucket_start_ns("ts", GAUGE_STEP).alias("bucket")
    ).agg(F.count("*").alias("events"))


def _count_new_sellers(activity: DataFrame) -> DataFrame:
    first_seen = activity.groupBy("company_id", utc_date("bucket")).agg(
        F.min("bucket").alias("bucket")
    )
    return first_seen.groupBy("bucket").agg(F.count("*").alias("new_sellers"))

"""Streaming upserts that maintain one current row per key.

Redeliveries must be deduplicated no matter how late they arrive, so per-key state lives in the table
rather than in Spark's state store, which would grow without bound. Each batch writes only its own keys.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.jobs import facts
from shelfwatch.operators.facts import TRY_KEY
from shelfwatch.operators.keyed import latest, latest_counted, union_by_name
from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.table import TableSpec
from shelfwatch.sources.warehouse import ITEM_STATS, Warehouse, partition_by_month
from shelfwatch.streaming.runner import start


def _merge_latest_upload_and_status(halves: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per try with its latest upload and latest status by arrival order, where present."""
    return halves.groupBy(*key).agg(
        *(
            F.max_by(side, f"{side}.arrival_seq").alias(side)
            for side in ("upload", "status")
        )
    )


CURRENT_EVENTS = TableSpec(
    "current_events",
    """item_id bigint, ts_ns bigint, arrival_seq bigint, company_id bigint, origin string, country string,
    event string, is_created boolean, up_ts bigint, deliveries bigint""",
    ("item_id", "ts_ns"),
    partition_by_month("ts_ns"),
    partial(latest_counted, count="deliveries"),
)

PAIRS = TableSpec(
    "pairs",
    """item_id bigint, ts bigint,
    upload struct<arrival_seq:bigint,company_id:bigint,origin:string,country:string>,
    status struct<arrival_seq:bigint,is_created:boolean,up_ts:bigint>""",
    TRY_KEY,
    partition_by_month("ts"),
    _merge_latest_upload_and_status,
)


def ingest(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of topic messages into the upload, status and quarantine tables."""
    return start(messages, warehouse, "ingest", partial(facts.ingest, warehouse), every)


def start_item_stats_stream(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each item's latest statistic by arrival order."""
    return _start_upsert_stream(ITEM_STATS, updates, warehouse, every)


def start_current_events_stream(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each try's latest event by arrival order, and count its deliveries."""
    return _start_upsert_stream(
        CURRENT_EVENTS, events.withColumn("deliveries", F.lit(1)), warehouse, every
    )


def start_pairs_stream(
    uploads: DataFrame,
    statuses: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Join the two streams on the try key. The side that arrives first is buffered in the table with no timeout."""
    combined = union_by_name(
        uploads.select(
            *TRY_KEY,
            F.struct("arrival_seq", "company_id", "origin", "country").alias("upload"),
        ),
        statuses.select(
            *TRY_KEY, F.struct("arrival_seq", "is_created", "up_ts").alias("status")
        ),
    )
    return _start_upsert_stream(PAIRS, combined, warehouse, every)


def read_paired_uploads(warehouse: Warehouse) -> DataFrame:
    """Return every upload in the pairs table with its status, defaulting to false and 0 if it has none yet."""
    return (
        warehouse[PAIRS]
        .read()
        .where("upload IS NOT NULL")
        .selectExpr(
            *TRY_KEY,
            "upload.company_id",
            "upload.origin",
            "upload.country",
            "status IS NOT NULL AS has_status",
            "coalesce(status.is_created, false) AS is_created",
            "coalesce(status.up_ts, 0) AS up_ts",
        )
    )


def _start_upsert_stream(
    spec: TableSpec, stream: DataFrame, warehouse: Warehouse, every: str | None
) -> StreamingQuery:
    table = warehouse[spec]
    combine = spec.combine or partial(latest, arrival=spec.arrival)

    def upsert(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.append(combine(batch_df, spec.key), batch)

    return start(table.conform(stream), warehouse, spec.name, upsert, every)

"""Streaming count of distinct tries per tumbling event-time window.

A watermark would drop late tries, and one event dated years ahead would make all others late. Instead,
seen keys are stored in a table partitioned by day, and each batch deduplicates against only the partitions it touches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.clock import DAY, bucket_start_ns, ns_to_timestamp
from shelfwatch.operators.facts import TRY_KEY
from shelfwatch.operators.keyed import build_key_filter
from shelfwatch.runtime import cached
from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.table import TableSpec
from shelfwatch.sources.warehouse import Warehouse, partition_by_day
from shelfwatch.streaming.runner import start


def _merge_window_aggregates(parts: DataFrame, key: Sequence[str]) -> DataFrame:
    return parts.groupBy(*key).agg(
        F.expr("sum(tries) AS tries"),
        F.expr("min(first_try) AS first_try"),
        F.expr("max(last_try) AS last_try"),
    )


TRY_WINDOWS = TableSpec(
    "try_windows",
    "window_start timestamp, tries bigint, first_try timestamp, last_try timestamp",
    ("window_start",),
    combine=_merge_window_aggregates,
)

COUNTED_TRIES = TableSpec(
    "counted_tries",
    "item_id bigint, ts bigint",
    TRY_KEY,
    partition_by_day("ts"),
    sought_by="item_id",
)


def start_try_windows_stream(
    events: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    window_size_ns: int = DAY,
) -> StreamingQuery:
    """Start the stream that counts distinct tries, including late arrivals, in windows of ``window_size_ns``."""
    state_table = warehouse[COUNTED_TRIES]
    window_columns = {
        "window_start": bucket_start_ns("ts", window_size_ns),
        "tries": F.lit(1),
        "first_try": ns_to_timestamp("ts"),
        "last_try": ns_to_timestamp("ts"),
    }

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df.distinct()) as deduplicated_df:
            seen_df = state_table.read(
                state_table.partitions_of(deduplicated_df),
                build_key_filter(deduplicated_df, "item_id"),
            )
            with cached(
                deduplicated_df.join(seen_df, list(TRY_KEY), "left_anti")
            ) as new_df:
                warehouse[TRY_WINDOWS].append(
                    _merge_window_aggregates(
                        new_df.withColumns(window_columns), TRY_WINDOWS.key
                    ),
                    batch,
                )
                state_table.append(new_df, batch)

    return start(
        events.selectExpr("item_id", "ts_ns AS ts"),
        warehouse,
        TRY_WINDOWS.name,
        process_batch,
        trigger_interval,
    )

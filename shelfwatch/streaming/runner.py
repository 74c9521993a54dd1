"""Runner for streaming queries that write to warehouse tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.warehouse import Warehouse


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    every: str | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` per micro-batch, at trigger interval ``every`` or until available input is consumed.

    The checkpoint is stored in the warehouse under ``name``, so a restart resumes from it. Spark then
    retries the unfinished batch, and tables that already committed that ``MicroBatch`` skip it.

    Each table has a single writer, so a long-running stream must compact its own tables.
    ``compact_every`` sets the number of batches between compactions.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, MicroBatch(query_id, batch_id))
        if compact_every and (batch_id + 1) % compact_every == 0:
            warehouse.compact(
                *(
                    table.spec
                    for table in warehouse.opened()
                    if table.has(MicroBatch(query_id, 0))
                )
            )

    writer = stream.writeStream.foreachBatch(on_batch)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).start()

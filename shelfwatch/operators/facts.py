"""Convert upload events to rows for the upload and status fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.keyed import latest

TRY_KEY = ("item_id", "ts")
EVENT_ONLY_FIELDS = ("event", "attempt_id", "request_id", "origin_id", "data")

# Ordering columns that select a try's latest delivery. Topic rows carry their position, with the offset
# as arrival_seq. Backfilled rows have only arrival_seq, so topic rows take precedence.
ARRIVAL_FIELDS = {
    "broker_ts": "timestamp",
    "topic": "string",
    "partition_id": "int",
    "arrival_seq": "bigint",
}
ARRIVAL_COLUMNS = tuple(ARRIVAL_FIELDS)


def to_facts(deliveries: DataFrame) -> DataFrame:
    """Map events, decoded messages or stored rows to the column names of the fact tables."""
    renamed = deliveries.drop(*EVENT_ONLY_FIELDS).withColumnsRenamed(
        {"ts_ns": "ts", "msg_offset": "arrival_seq"}
    )
    missing_columns = [name for name in ARRIVAL_COLUMNS if name not in renamed.columns]
    return renamed.withColumns(
        {name: F.lit(None).cast(ARRIVAL_FIELDS[name]) for name in missing_columns}
    )


def get_latest_facts(deliveries: DataFrame) -> DataFrame:
    """Apply ``to_facts`` and deduplicate, keeping the latest delivery of each try."""
    return latest(to_facts(deliveries), TRY_KEY, ARRIVAL_COLUMNS)

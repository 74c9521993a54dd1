"""Builders for small synthetic input tables. Row builders supply defaults for any fields a test omits."""

import itertools
import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwatch.functions.clock import EPOCH, SECOND, to_epoch_ns

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COUNT_MAP_TYPE = pa.map_(pa.string(), pa.int64())
_LISTING_FIELDS = {
    "item_id": "int64",
    "company_id": "int64",
    "category_id": "int64",
    "origin": "string",
    "media": _COUNT_MAP_TYPE,
    "country": "string",
}
_OUTCOME_FIELDS = {
    "event": "string",
    "attempt_id": "string",
    "request_id": "string",
    "up_ts": "int64",
    "is_created": "bool",
    "origin_id": "string",
}
_ASSIGNMENT_TYPE = pa.struct(
    {"topic": pa.string(), "partition_id": pa.int32(), "current_offset": pa.int64()}
)

SCHEMAS = {
    "item_uploads": {
        "arrival_seq": "int64",
        "ts": "int64",
        **_LISTING_FIELDS,
        "url_by_media": _COUNT_MAP_TYPE,
    },
    "item_statuses": {
        "arrival_seq": "int64",
        "ts": "int64",
        "item_id": "int64",
        "is_created": "bool",
        "up_ts": "int64",
    },
    "upload_events": {
        "arrival_seq": "int64",
        "received_at": _TIMESTAMP_TYPE,
        "ts_ns": "int64",
        **_LISTING_FIELDS,
        "url_by_media": _COUNT_MAP_TYPE,
        **_OUTCOME_FIELDS,
        "data": "string",
    },
    "topic_messages": {
        "msg_offset": "int64",
        "topic": "string",
        "partition_id": "int32",
        "broker_ts": _TIMESTAMP_TYPE,
        "value": "string",
    },
    "upload_requests": {
        "request_seq": "int64",
        "ts_ns": "int64",
        **_LISTING_FIELDS,
        **_OUTCOME_FIELDS,
        "info": "string",
        "media_files": pa.list_(pa.string()),
    },
    "item_stat_writes": {
        "arrival_seq": "int64",
        "written_at": _TIMESTAMP_TYPE,
        "item_id": "int64",
        "stat": "string",
    },
    "metric_samples": {
        "deployment_id": "int64",
        "eval_ts": _TIMESTAMP_TYPE,
        "metric": "string",
        "segment": "string",
        "value": "double",
    },
    "alert_rules": {
        "alert": "string",
        "metric": "string",
        "op": "string",
        "threshold": "double",
        "for_seconds": "int64",
        "severity": "string",
        "component": "string",
        "summary": "string",
        "description": "string",
    },
    "consumer_snapshots": {
        "host": "string",
        "consumer_id": "string",
        "source_table": "string",
        "assignments": pa.list_(_ASSIGNMENT_TYPE),
        "last_poll_time": _TIMESTAMP_TYPE,
        "num_messages_read": "int64",
    },
}

# Arrival order follows build order. Start high so that built rows sort after all rows in the sample tables.
_sequence = itertools.count(10**12)


def at(text: str) -> datetime:
    """Parse an ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def ns(text: str) -> int:
    """Convert an ISO timestamp in UTC to epoch nanoseconds."""
    return to_epoch_ns(at(text))


def ns_to_datetime(epoch_ns: int) -> datetime:
    """Convert epoch nanoseconds to a datetime, truncated to microseconds."""
    return EPOCH + timedelta(microseconds=epoch_ns // 1000)


def event(item_id: int, ts: int, **overrides: object) -> dict:
    """Build a row for one delivery of a try, with the event, upload, status and request columns."""
    is_created = overrides.get("is_created", False)
    arrival_seq = next(_sequence)
    return {
        "arrival_seq": arrival_seq,
        "request_seq": arrival_seq,
        "received_at": ns_to_datetime(ts),
        "ts": ts,
        "ts_ns": ts,
        "item_id": item_id,
        "company_id": 10,
        "category_id": 7,
        "origin": "upload/ui",
        "media": {},
        "country": "RU",
        "url_by_media": {},
        "event": "SAVE" if is_created else "UPDATE",
        "attempt_id": "1|1",
        "request_id": "a1",
        "up_ts": ts + 5 * SECOND if is_created else 0,
        "is_created": is_created,
        "origin_id": "1",
        "data": "{}",
    } | overrides


def make_message(value: str | dict | None, **overrides: object) -> dict:
    """Build a topic message row from raw text or a dict to serialize as JSON."""
    text = json.dumps(value, default=str) if isinstance(value, dict) else value
    row = {
        "msg_offset": next(_sequence),
        "topic": "made_up",
        "partition_id": 0,
        "broker_ts": at("2025-02-03 12:00"),
        "value": text,
    }
    return row | overrides


def sample(
    offset_seconds: float,
    value: float | None,
    metric: str = "failure_rate",
    **overrides: object,
) -> dict:
    """Build a gauge sample ``offset_seconds`` after 2025-01-31 23:55 UTC."""
    eval_ts = at("2025-01-31 23:55") + timedelta(seconds=offset_seconds)
    return {
        "deployment_id": 1,
        "eval_ts": eval_ts,
        "metric": metric,
        "segment": None,
        "value": value,
    } | overrides


def make_rule(
    alert: str, metric: str, op: str, threshold: float, for_seconds: int
) -> dict:
    """Build an alert rule row."""
    labels = {
        "severity": "warning",
        "component": "intake",
        "summary": "now {{ $value }}, again {{ $value }}",
        "description": "",
    }
    return {
        "alert": alert,
        "metric": metric,
        "op": op,
        "threshold": threshold,
        "for_seconds": for_seconds,
    } | labels


def add_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])),
        table_dir / f"_{file_name}",
    )
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_tries(data_dir: Path, tries: list[dict], **tables: list[dict]) -> str:
    """Write all input tables, using ``tries`` for the uploads, statuses and events, and return the path."""
    return write_tables(
        data_dir,
        **{"item_uploads": tries, "item_statuses": tries, "upload_events": tries}
        | tables,
    )


def read_tables(data_dir: Path) -> dict[str, list[dict]]:
    """Read the rows of every input table in ``data_dir``."""
    return {
        name: pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }

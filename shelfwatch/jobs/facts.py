"""Load the upload and status tables from messages, typed events or other fact tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import messages
from shelfwatch.operators.facts import (
    ARRIVAL_COLUMNS,
    TRY_KEY,
    EVENT_ONLY_FIELDS,
    to_facts,
    get_latest_facts,
)
from shelfwatch.operators.keyed import KeyFilter
from shelfwatch.runtime import cached, run_concurrently
from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.table import Table
from shelfwatch.sources.warehouse import REJECTED_MESSAGES, STATUSES, UPLOADS, Warehouse


def store(warehouse: Warehouse, uploads: DataFrame, statuses: DataFrame) -> None:
    """Overwrite the partitions covered by the given deduplicated uploads and statuses."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[UPLOADS].replace_partitions(to_facts(uploads)),
        lambda: warehouse[STATUSES].replace_partitions(to_facts(statuses)),
    )


def append_facts(
    warehouse: Warehouse, facts: DataFrame, batch: MicroBatch | None = None
) -> None:
    """Upsert one row per try into both fact tables. The latest delivery by arrival order takes precedence."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[UPLOADS].upsert(facts, batch),
        lambda: warehouse[STATUSES].upsert(facts, batch),
    )


def land_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, batch: MicroBatch | None = None
) -> None:
    """Deduplicate to the latest delivery of each try and write the result with ``append_facts``."""
    with cached(get_latest_facts(deliveries)) as facts:
        append_facts(warehouse, facts, batch)


def ingest(
    warehouse: Warehouse,
    raw: DataFrame,
    batch: MicroBatch | None = None,
    absorb: Callable[[Warehouse, DataFrame, MicroBatch | None], None] = land_deliveries,
) -> None:
    """Parse topic messages once, quarantine the invalid ones and pass the valid events to ``absorb``."""
    with cached(messages.parse_messages(raw).drop(*EVENT_ONLY_FIELDS)) as parsed:
        warehouse[REJECTED_MESSAGES].upsert(messages.rejected(parsed), batch)
        absorb(warehouse, messages.select_valid_events(parsed), batch)


def upsert_facts(table: Table, facts: DataFrame, key_filter: KeyFilter) -> None:
    """Upsert one row per try into a fact table, replacing any existing row regardless of arrival order.

    A replacement inherits the existing row's arrival columns and takes precedence as the later write.
    """
    existing = table.read(table.partitions_of(facts), key_filter).select(
        *TRY_KEY, F.struct(*ARRIVAL_COLUMNS).alias("stored")
    )
    arrival = F.coalesce("stored", F.struct(*ARRIVAL_COLUMNS))
    table.append(
        facts.join(existing, list(TRY_KEY), "left").withColumns(
            {name: arrival[name] for name in ARRIVAL_COLUMNS}
        )
    )

"""Streaming job that incrementally maintains the fact tables and all four derived tables.

Each micro-batch updates the daily activity of its items and propagates the changes to the derived tables.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.jobs.facts import append_facts
from shelfwatch.jobs.retention import require_full_history
from shelfwatch.jobs.rollups import attempts_of, change_log_of, monthly_of, rebuild
from shelfwatch.operators import seller_stats
from shelfwatch.operators.activity import (
    ACTIVITY_KEY,
    ACTIVITY_MEASURES,
    daily_activity,
)
from shelfwatch.operators.facts import EVENT_ONLY_FIELDS, get_latest_facts
from shelfwatch.operators.keyed import add_up, build_key_filter
from shelfwatch.runtime import staged, run_concurrently
from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.table import TableSpec
from shelfwatch.sources.warehouse import (
    ATTEMPTS,
    CHANGE_LOG,
    LONG_TERM,
    MONTHLY,
    STATUSES,
    UPLOADS,
    Warehouse,
    partition_by_date_month,
)
from shelfwatch.streaming.revision import Revision, revising, signed
from shelfwatch.streaming.runner import start

ACTIVITY = TableSpec(
    "activity",
    f"""item_id bigint, day date, company_id bigint, country string, origin string, category_id bigint,
    media_kind string, attempt_day date, {", ".join(f"{name} bigint" for name in ACTIVITY_MEASURES)}, sign int""",
    (*ACTIVITY_KEY, *ACTIVITY_MEASURES),
    partition_by_date_month("day"),
    add_up,
    sought_by="item_id",
)


def start_rollups_stream(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the facts, attempts, monthly and long-term statistics, and the change log."""
    backfill_rollups(warehouse)
    return start(
        events.drop(*EVENT_ONLY_FIELDS),
        warehouse,
        "rollups",
        partial(absorb, warehouse),
        every,
    )


def absorb(
    warehouse: Warehouse,
    deliveries: DataFrame,
    batch: MicroBatch,
    horizon_days: int | None = None,
) -> None:
    """Update the derived tables from the deliveries, then append the deliveries to the fact tables.

    ``horizon_days`` limits how far back a try can restate the seller statistics and change log.
    """
    fact_tables = (warehouse[UPLOADS], warehouse[STATUSES])
    build_change_log = partial(change_log_of, horizon_days=horizon_days)
    with staged(get_latest_facts(deliveries)) as facts:
        with revising(
            facts, fact_tables, warehouse[ACTIVITY], daily_activity, batch
        ) as revision:
            run_concurrently(
                warehouse.spark,
                lambda: revision.apply(warehouse[ATTEMPTS], attempts_of, batch),
                lambda: revision.apply(warehouse[CHANGE_LOG], build_change_log, batch),
                lambda: _update_monthly_rollups(
                    warehouse, revision, batch, horizon_days
                ),
            )
        append_facts(warehouse, facts, batch)


def backfill_rollups(warehouse: Warehouse, horizon_days: int | None = None) -> None:
    """Build missing derived tables for facts loaded by a batch job, since the stream only applies deltas."""
    fact_tables = warehouse[UPLOADS], warehouse[STATUSES]
    if warehouse[ACTIVITY].exists():
        return
    require_full_history(warehouse)
    if all(table.is_empty() for table in fact_tables):
        return
    rollups_exist = all(
        warehouse[spec].exists() for spec in (ATTEMPTS, MONTHLY, LONG_TERM, CHANGE_LOG)
    )
    if horizon_days is not None or not rollups_exist:
        rebuild(warehouse, horizon_days)
    warehouse[ACTIVITY].overwrite(
        signed(daily_activity(*(table.read() for table in fact_tables)))
    )


def _update_monthly_rollups(
    warehouse: Warehouse,
    revision: Revision,
    batch: MicroBatch,
    horizon_days: int | None,
) -> None:
    """Update the monthly state, then write new finalized rows for only the sellers whose items changed."""
    monthly = warehouse[MONTHLY]
    long_term = warehouse[LONG_TERM]
    build_state = partial(monthly_of, horizon_days=horizon_days)
    if revision.before is None:
        revision.apply(monthly, build_state, batch)
        long_term.append(seller_stats.finalize_state(monthly.read()), batch)
        return
    with staged(revision.changes(monthly, build_state)) as deltas:
        monthly.append(deltas, batch)
        months = monthly.partitions_of(deltas)
        finalized = long_term.read(months, build_key_filter(deltas, "company_id")).join(
            deltas, ["ts", "company_id"], "left_semi"
        )
        item_state = monthly.read(months, build_key_filter(deltas, "item_id"))
        long_term.append(
            seller_stats.update_finalized(finalized, item_state, deltas), batch
        )

"""Merge incremental loads into warehouse tables and report the changes."""

from pyspark.sql import DataFrame

from shelfwatch.jobs.facts import upsert_facts
from shelfwatch.jobs.rollups import attempt_rows
from shelfwatch.operators.attempts import classify_changes
from shelfwatch.operators.facts import get_latest_facts
from shelfwatch.operators.keyed import compute_deltas, latest, build_key_filter
from shelfwatch.runtime import cached, checkpoint, stage, run_concurrently
from shelfwatch.sources.warehouse import (
    ATTEMPTS,
    ITEM_STATS,
    STATUSES,
    UPLOADS,
    Warehouse,
)


def merge_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert ``events`` into the fact tables by try key and return the attempts that changed.

    Attempts are recomputed only for the affected items, and only the deltas from the existing
    attempts are written, as pending batches. Rerunning after success or an interruption is idempotent.
    """
    uploads = warehouse[UPLOADS]
    statuses = warehouse[STATUSES]
    attempts = warehouse[ATTEMPTS]
    with cached(get_latest_facts(events)) as facts:
        item_filter = build_key_filter(facts, "item_id")
        run_concurrently(
            warehouse.spark,
            lambda: upsert_facts(uploads, facts, item_filter),
            lambda: upsert_facts(statuses, facts, item_filter),
        )
        existing = attempts.conform(attempts.read(narrow=item_filter))
        recomputed = attempts.conform(
            attempt_rows(
                uploads.read(narrow=item_filter), statuses.read(narrow=item_filter)
            )
        )
        changes = checkpoint(compute_deltas(existing, recomputed, ATTEMPTS.key))
    attempts.append(changes)
    return classify_changes(changes)


def upsert_item_stats(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` and return the table with each row marked as inserted, updated or kept.

    Only the affected buckets are rewritten, and their old versions remain in place until replaced.
    """
    table = warehouse[ITEM_STATS]
    with cached(latest(updates, ITEM_STATS.key)) as latest_updates:
        existing = table.read(table.partitions_of(latest_updates)).selectExpr(
            "item_id", "arrival_seq AS stored_seq"
        )
        upserts = latest_updates.join(existing, "item_id", "left").where(
            "stored_seq IS NULL OR stored_seq < arrival_seq"
        )
        changes = stage(
            upserts.selectExpr(
                "item_id", "if(stored_seq IS NULL, 'inserted', 'updated') AS change"
            )
        )
        table.merge(latest_updates.join(changes, "item_id", "left_semi"))
    annotated = table.read().join(changes, "item_id", "left")
    return annotated.selectExpr(
        "item_id", "stat", "bucket", "coalesce(change, 'kept') AS change"
    )

"""Exact incremental maintenance of additive aggregates under late and corrected events.

Most aggregates here, including distinct item counts, are sums of per-item contributions. Each
batch computes its items' contributions before and after the new events and appends the delta to
the table. A superseded event is therefore fully retracted, and there is no limit on lateness.

An item's history is stored twice: as raw tries, and as a *digest*, a summary of a few rows per day.
Digests are recomputed only for the item-days in the batch, so a long history is never rescanned,
and Bloom filters let scans skip files that contain none of the batch's items.

The digests are written last, followed by the tries. A batch retried after a failure therefore reads
the same prior state and produces the same deltas for the tables that have not committed them yet.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clock import DAY, ns_to_day
from shelfwatch.operators.keyed import (
    KeyFilter,
    compute_deltas,
    latest,
    build_key_filter,
)
from shelfwatch.runtime import cached, staged
from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.table import Table
from shelfwatch.sources.warehouse import get_partition_value

_ITEM_DAY_KEY = ["item_id", "day"]


class Revision(NamedTuple):
    """The affected rows before and after a batch; ``before`` is None when there is no prior state at all."""

    before: DataFrame | None
    after: DataFrame

    def changes(
        self, table: Table, contribution_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return this revision's signed delta rows for ``table``."""
        after = table.conform(contribution_fn(self.after))
        if self.before is None:
            return after
        return compute_deltas(
            table.conform(contribution_fn(self.before)), after, table.spec.key
        )

    def apply(
        self,
        table: Table,
        contribution_fn: Callable[[DataFrame], DataFrame],
        batch: MicroBatch,
    ) -> None:
        """Append the deltas from ``changes`` to the table, unless it has already committed this batch."""
        table.append(self.changes(table, contribution_fn), batch)


def signed(rows: DataFrame) -> DataFrame:
    """Add a ``sign`` of 1, for tables in which a ``sign`` of -1 retracts a matching row."""
    return rows.withColumn("sign", F.lit(1))


@contextmanager
def revising(
    arrived: DataFrame,
    tries: Sequence[Table],
    digests: Table,
    digest: Callable[..., DataFrame],
    batch: MicroBatch,
) -> Iterator[Revision]:
    """Yield the digests of the incoming items before and after the batch, and write them on successful exit.

    ``digest`` receives the current rows of each table in ``tries``. The caller must append
    ``arrived`` to those tables afterwards.
    """
    with ExitStack() as stack:
        if digests.is_empty():
            after = stack.enter_context(
                cached(digest(*(table.conform(arrived) for table in tries)))
            )
            revision = Revision(None, after)
        else:
            affected_keys = arrived.select("item_id", ns_to_day("ts").alias("day"))
            item_filter = build_key_filter(arrived, "item_id")
            recomputed = digest(
                *_get_tries_on_affected_days(arrived, tries, item_filter)
            ).join(affected_keys, _ITEM_DAY_KEY, "left_semi")
            flagged_keys = affected_keys.distinct().withColumn("redone", F.lit(True))
            existing = digests.read(narrow=item_filter).join(
                flagged_keys, _ITEM_DAY_KEY, "left"
            )
            existing = existing.selectExpr(
                *recomputed.columns, "true AS was", "redone IS NULL AS stays"
            )
            combined = stack.enter_context(
                staged(
                    existing.union(
                        recomputed.selectExpr("*", "false AS was", "true AS stays")
                    )
                )
            )
            revision = Revision(combined.where("was"), combined.where("stays"))
        yield revision
        revision.apply(digests, signed, batch)


def _get_tries_on_affected_days(
    arrived: DataFrame, tries: Sequence[Table], item_filter: KeyFilter
) -> Iterator[DataFrame]:
    """Yield each table's tries for the batch's items and days, merged with ``arrived`` and deduplicated."""
    days = [
        row.day
        for row in arrived.selectExpr(f"ts div {DAY} AS day").distinct().collect()
    ]
    is_affected_day = (F.col("ts") >= min(days, default=0) * DAY) & F.expr(
        f"ts div {DAY}"
    ).isin(days)
    for table in tries:
        partitions = {get_partition_value(table.spec, day * DAY) for day in days}
        stored = table.read(
            partitions, lambda rows: item_filter(rows.where(is_affected_day))
        )
        yield latest(
            table.conform(stored).union(table.conform(arrived)),
            table.spec.key,
            table.spec.arrival,
        )

"""Streaming job that records fired alerts, tolerating arbitrarily late or out-of-order samples.

Whether an alert starts at a given time and fires depends only on the evaluations from one interval
before that time to one interval after the hold duration. Time is therefore split into blocks, and
each micro-batch recomputes only the blocks that its samples can affect. Pending timers need no
separate state because they are derived from the stored evaluations.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.clock import DAY, HOUR, SECOND, period_number, period_start
from shelfwatch.functions.columns import floor_div
from shelfwatch.operators import alerts
from shelfwatch.operators.keyed import compute_deltas
from shelfwatch.runtime import cached
from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.table import TableSpec
from shelfwatch.sources.warehouse import (
    FIRED_ALERTS,
    Warehouse,
    partition_by_timestamp_day,
)
from shelfwatch.streaming.runner import start

EVALUATIONS = TableSpec(
    "rule_evaluations",
    "alert string, deployment_id bigint, eval_ts timestamp, holds boolean",
    ("deployment_id", "alert", "eval_ts"),
    partition_by_timestamp_day("eval_ts"),
    lambda df, key: df.groupBy(*key).agg(F.bool_or("holds").alias("holds")),
)

_BLOCK_KEY = ["deployment_id", "block", "alert"]
_STEP_SECONDS = alerts.EVALUATION_STEP // SECOND
# Both in seconds. The overlap is how long after an alert's start a sample can still affect it.
# Blocks are never shorter than the overlap, so a sample affects at most two blocks.
_BLOCK_OVERLAP_SQL = f"(greatest(for_seconds, 0) + {_STEP_SECONDS})"
_BLOCK_LENGTH_SQL = (
    f"greatest({_BLOCK_OVERLAP_SQL} + {_STEP_SECONDS}, {HOUR // SECOND})"
)


def start_fired_alerts_stream(
    samples: DataFrame, rules: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per run of consecutive breaches that has reached its rule's hold duration."""
    return start(
        samples,
        warehouse,
        FIRED_ALERTS.name,
        partial(_process_batch, warehouse, rules),
        every,
    )


def _process_batch(
    warehouse: Warehouse, rules: DataFrame, samples: DataFrame, batch: MicroBatch
) -> None:
    """Store the batch's evaluations, recompute the alerts in the affected blocks and append the deltas."""
    evaluations_table = warehouse[EVALUATIONS]
    fired_table = warehouse[FIRED_ALERTS]
    hold_durations = rules.select("alert", "for_seconds")
    with (
        cached(
            alerts.evaluate_rules(samples, rules).selectExpr(
                "*", "value IS NOT NULL AS holds"
            )
        ) as incoming,
        cached(
            _explode_overlapping_blocks(incoming)
            .select(*_BLOCK_KEY, "for_seconds")
            .distinct()
        ) as blocks,
    ):
        evaluations_table.append(incoming, batch)
        stored = evaluations_table.read(
            evaluations_table.partitions_of(_get_overlapping_days(blocks))
        ).join(hold_durations, "alert")
        recomputed = _due(
            _explode_overlapping_blocks(stored).join(blocks, _BLOCK_KEY, "left_semi")
        )
        enriched = recomputed.join(
            rules.selectExpr("alert", "severity", "component", "1 AS sign"), "alert"
        )
        existing = fired_table.read(
            narrow=lambda df: _filter_alerts_starting_in_blocks(
                blocks, df.join(hold_durations, "alert")
            )
        )
        fired_table.append(
            compute_deltas(existing, fired_table.conform(enriched), FIRED_ALERTS.key),
            batch,
        )


def _due(evaluations: DataFrame) -> DataFrame:
    """Return the fired alerts that start in each block, computed from that block's evaluations."""
    runs = alerts.assign_short_runs(evaluations, _BLOCK_KEY).where(
        F.col("block") == _get_block_index("active_since")
    )
    return alerts.get_fired_alerts(runs)


def _explode_overlapping_blocks(evaluations: DataFrame) -> DataFrame:
    block_indices = F.sequence(
        _get_block_index("eval_ts", -F.expr(_BLOCK_OVERLAP_SQL)),
        _get_block_index("eval_ts", _STEP_SECONDS),
    )
    return evaluations.withColumn("block", F.explode(block_indices))


def _filter_alerts_starting_in_blocks(
    blocks: DataFrame, fired_alerts: DataFrame
) -> DataFrame:
    with_block = fired_alerts.withColumn("block", _get_block_index("active_since"))
    return with_block.join(blocks, _BLOCK_KEY, "left_semi").drop("block", "for_seconds")


def _get_overlapping_days(blocks: DataFrame) -> DataFrame:
    """Return the start of each day whose evaluations can affect the blocks, as ``eval_ts``."""
    bounds = (
        f"block * {_BLOCK_LENGTH_SQL} - {_STEP_SECONDS}",
        f"(block + 1) * {_BLOCK_LENGTH_SQL} + {_BLOCK_OVERLAP_SQL}",
    )
    days = F.sequence(*(floor_div(F.expr(bound), DAY // SECOND) for bound in bounds))
    return blocks.select(F.explode(days).alias("day_no")).select(
        period_start("day_no", DAY).alias("eval_ts")
    )


def _get_block_index(timestamp_col: str, offset_seconds: Column | int = 0) -> Column:
    return floor_div(
        period_number(timestamp_col, SECOND) + offset_seconds, F.expr(_BLOCK_LENGTH_SQL)
    )

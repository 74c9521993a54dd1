"""Clock-driven live monitor that records gauges every 10 seconds and evaluates alerts every 15.

Two of the rules detect missing traffic, but an idle topic triggers no micro-batch. Messages are
therefore unioned with a clock stream that acts as a heartbeat. Each batch processes all ticks
since the previous clock reading, so a slow batch or a restart delays ticks but never skips them.

A try becomes visible to a tick once both its event time and its ``broker_ts`` are reached. Until then
it is buffered in an inbox table, so future data never leaks into a replay or a post-outage catch-up.
Corrections have two limitations. Once seen, a seller counts for the rest of the day. And in a batch
spanning multiple ticks, a retracted contribution counts until the item's last try in that batch.

The monitor maintains its own narrow tables. Facts and rollups are written by a second stream,
so their processing time does not delay alerts.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.clock import (
    DAY,
    MICROSECOND,
    to_epoch_ns,
    period_number,
    period_start,
    ns_to_timestamp,
)
from shelfwatch.functions.columns import ceil_div, div
from shelfwatch.functions.health import SEGMENT_COLUMNS
from shelfwatch.jobs.facts import ingest
from shelfwatch.operators import alerts, gauges, messages, series
from shelfwatch.operators.activity import join_uploads_to_statuses
from shelfwatch.operators.alerts import EVALUATION_STEP
from shelfwatch.operators.attempts import compute_attempt_times
from shelfwatch.operators.facts import ARRIVAL_COLUMNS, TRY_KEY, to_facts
from shelfwatch.operators.gauges import GAUGE_STEP
from shelfwatch.operators.keyed import (
    add_up,
    latest,
    skew_safe_lookup,
    build_key_filter,
    union_by_name,
)
from shelfwatch.operators.versions import (
    VERSION_COLUMNS,
    build_attempt_versions,
    aggregate_versions_by_tick,
)
from shelfwatch.runtime import cached, staged, run_concurrently
from shelfwatch.sources.folder import MicroBatch
from shelfwatch.sources.table import Table, TableSpec
from shelfwatch.sources.warehouse import (
    LIVE_ALERTS,
    METRICS,
    STATUSES,
    UPLOADS,
    Warehouse,
    partition_by_day,
    partition_by_timestamp_day,
    list_partitions_between,
)
from shelfwatch.streaming import cascade, expiry, views
from shelfwatch.streaming.revision import Revision, revising
from shelfwatch.streaming.runner import start

HISTORY, DIGESTS = views.get_state_table_specs("live")
# Buffered deliveries. ``eval_ts`` is the first tick at which each one is visible.
INBOX = TableSpec(
    "live_inbox",
    f"eval_ts timestamp, {HISTORY.schema}",
    ("eval_ts", *TRY_KEY),
    partition_by_timestamp_day("eval_ts"),
    arrival=ARRIVAL_COLUMNS,
)
# The tick, in nanoseconds, at which each seller was first seen on each day.
SELLERS = TableSpec(
    "live_sellers",
    "company_id bigint, ts bigint",
    ("company_id", "ts"),
    partition_by_day("ts"),
    sought_by="company_id",
)
# Small state table: the running totals, plus the last minute's attempts' contributions to upcoming ticks.
RUNNING_TOTALS = TableSpec(
    "live_totals", f"{views.TICK_METRICS.schema}, new_sellers bigint"
)


def read_wall_clock_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits the current time as ``now`` once per second."""
    rate_stream = (
        spark.readStream.format("rate").options(rowsPerSecond=1, numPartitions=1).load()
    )
    return rate_stream.selectExpr("timestamp AS now")


def read_replay_clock_stream(
    spark: SparkSession, start_time: datetime, step: timedelta
) -> DataFrame:
    """Return a clock stream that starts at ``start_time`` and advances by ``step`` per micro-batch."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    elapsed_micros = F.col("value") * (step // timedelta(microseconds=1))
    return rate_stream.select(
        F.timestamp_micros(
            elapsed_micros + to_epoch_ns(start_time) // MICROSECOND
        ).alias("now")
    )


def start_monitor_stream(
    feed: DataFrame,
    clock: DataFrame,
    rules: DataFrame,
    warehouse: Warehouse,
    every: str | None = "5 seconds",
    keep_days: int | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Populate the metric and live alert tables from a ``feed`` of topic messages as ``clock`` advances.

    Facts already in the warehouse at the first start are included. If ``keep_days`` is set, a day's
    tries expire that long after the day ends, and any that reach the broker later are ignored.
    """
    inbox = warehouse[INBOX]
    progress_marker = warehouse.mark("live_clock")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        last_processed_ns = progress_marker.read()
        with cached(batch_df):
            message_count, now_micros = batch_df.agg(
                F.count("topic"), F.max(F.unix_micros("now"))
            ).first()
            if message_count:
                tries = to_facts(
                    messages.select_valid_events(
                        messages.parse_messages(batch_df.where("now IS NULL"))
                    )
                )
                inbox.append(
                    _to_inbox_rows(inbox, tries, last_processed_ns, keep_days), batch
                )
        if now_micros is not None:
            _process_ticks(
                warehouse, rules, last_processed_ns, now_micros * MICROSECOND, batch
            )
            progress_marker.advance(now_micros * MICROSECOND)
            _drop_expired_partitions(warehouse, now_micros * MICROSECOND, keep_days)

    if not inbox.exists():
        read_only_warehouse = Warehouse(warehouse.spark, warehouse.root, read_only=True)
        if not read_only_warehouse[UPLOADS].is_empty():
            tries = join_uploads_to_statuses(
                read_only_warehouse[UPLOADS].read(),
                read_only_warehouse[STATUSES].read(),
                "full",
            )
            inbox.overwrite(
                _to_inbox_rows(
                    inbox, tries.fillna({"is_created": False, "up_ts": 0}), None, None
                )
            )
        inbox.create()
    return start(
        union_by_name(feed, clock),
        warehouse,
        "live",
        process_batch,
        every,
        compact_every,
    )


def start_ingestion_stream(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = "1 minute",
    keep_days: int | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the monitor's second stream, which writes quarantine, fact and rollup tables from the same messages.

    If ``keep_days`` is set, this blocks until the backlog is processed; see ``expiry.start_stream_with_retention``.
    """
    cascade.backfill_rollups(warehouse, keep_days)
    process_deliveries = (
        cascade.absorb
        if keep_days is None
        else partial(expiry.absorb, keep_days=keep_days, received="broker_ts")
    )
    process_batch = partial(ingest, warehouse, absorb=process_deliveries)
    if keep_days is None:
        return start(
            feed, warehouse, "live_tables", process_batch, every, compact_every
        )
    return expiry.start_stream_with_retention(
        feed, warehouse, "live_tables", process_batch, every, keep_days, compact_every
    )


def read_timeline(warehouse: Warehouse) -> DataFrame:
    """Return one row per gauge or alert tick, with its gauge values and its pending and firing alerts."""

    def get_gauge_value(metric: str, segment: str | None = None) -> Column:
        return F.max(
            F.when(
                (F.col("metric") == metric) & F.col("segment").eqNullSafe(segment),
                F.col("value"),
            )
        )

    def concat_alert_names(state: str) -> Column:
        return F.array_join(
            F.sort_array(
                F.collect_list(F.when(F.col("state") == state, F.col("alert")))
            ),
            ",",
        )

    samples = warehouse[METRICS].read().groupBy("eval_ts")
    states = warehouse[LIVE_ALERTS].read().groupBy("eval_ts")
    return samples.agg(
        *(get_gauge_value(name).alias(name) for name in gauges.UNLABELLED_GAUGES),
        *(
            get_gauge_value("created_items", segment).alias(name)
            for segment, name in SEGMENT_COLUMNS.items()
        ),
    ).join(
        states.agg(
            *(concat_alert_names(state).alias(state) for state in ("pending", "firing"))
        ),
        "eval_ts",
        "full",
    )


def _to_inbox_rows(
    inbox: Table, tries: DataFrame, last_processed_ns: int | None, keep_days: int | None
) -> DataFrame:
    """Convert deliveries to inbox rows, never assigning one to a tick that was already processed."""
    first_visible_tick = F.greatest(
        ceil_div("ts", GAUGE_STEP),
        ceil_div(F.unix_micros("broker_ts"), GAUGE_STEP // MICROSECOND),
        F.lit(0 if last_processed_ns is None else last_processed_ns // GAUGE_STEP + 1),
    )
    scheduled = tries.withColumns(
        {"eval_ts": period_start(first_visible_tick, GAUGE_STEP), "files": F.lit(0)}
    )
    if keep_days is not None:
        scheduled = scheduled.where(
            div("ts", DAY) + keep_days >= period_number("eval_ts", DAY)
        )
    return latest(inbox.conform(scheduled), INBOX.key, ARRIVAL_COLUMNS)


def _process_ticks(
    warehouse: Warehouse,
    rules: DataFrame,
    last_processed_ns: int | None,
    now_ns: int,
    batch: MicroBatch,
) -> None:
    """Record the gauges and evaluate the rules at every tick in ``(last_processed_ns, now_ns]``."""
    start_ns = (
        now_ns - now_ns % GAUGE_STEP
        if last_processed_ns is None
        else last_processed_ns + 1
    )
    gauge_ticks = _get_tick_range(start_ns, now_ns, GAUGE_STEP)
    alert_ticks = _get_tick_range(start_ns, now_ns, EVALUATION_STEP)
    if gauge_ticks:
        buffered = _read_by_eval_ts(
            warehouse[INBOX],
            0 if last_processed_ns is None else gauge_ticks[0],
            gauge_ticks[-1],
        )
        tick = F.greatest(
            period_number("eval_ts", GAUGE_STEP), F.lit(gauge_ticks[0] // GAUGE_STEP)
        )
        with cached(buffered.withColumn("tick", tick)) as due_tries:
            if due_tries.isEmpty():
                _write_gauges(warehouse, gauge_ticks, batch)
            else:
                _process_due_tries(warehouse, due_tries, gauge_ticks, batch)
    if alert_ticks:
        warehouse[LIVE_ALERTS].append(
            _evaluate_alert_states(warehouse, rules, alert_ticks), batch
        )


def _process_due_tries(
    warehouse: Warehouse, due_tries: DataFrame, ticks: range, batch: MicroBatch
) -> None:
    """Write the gauges with the deltas from ``due_tries``, then save those tries to the state tables."""
    history = warehouse[HISTORY]
    sellers = warehouse[SELLERS]
    incoming = latest(due_tries, TRY_KEY, ARRIVAL_COLUMNS)
    new_sellers = _get_new_sellers(sellers, due_tries, ticks)
    with revising(
        incoming, [history], warehouse[DIGESTS], views.digest, batch
    ) as revision:
        with cached(
            _build_attempt_versions(revision, due_tries, len(ticks) > 1)
        ) as versions:
            _write_gauges(
                warehouse,
                ticks,
                batch,
                aggregate_versions_by_tick(versions),
                series.count_new_sellers_by_tick(new_sellers),
            )
    run_concurrently(
        warehouse.spark,
        lambda: history.append(incoming, batch),
        lambda: sellers.append(new_sellers, batch),
    )


def _build_attempt_versions(
    revision: Revision, due_tries: DataFrame, has_multiple_ticks: bool
) -> DataFrame:
    """Build versions that retract an item's old attempts at its first due try and add the new ones at its last."""

    def build_signed_attempts(digests: DataFrame, sign: int) -> DataFrame:
        return compute_attempt_times(
            digests.where("company_id IS NOT NULL"), digests
        ).withColumn("sign", F.lit(sign))

    tick_ranges = due_tries.groupBy("item_id").agg(
        F.min("tick").alias("first_due"), F.max("tick").alias("last_due")
    )
    old_digests = [] if revision.before is None else [revision.before]
    attempts = skew_safe_lookup(
        union_by_name(
            build_signed_attempts(revision.after, 1),
            *(build_signed_attempts(df, -1) for df in old_digests),
        ),
        tick_ranges,
        ["item_id"],
    )
    version_dfs = [
        attempts.selectExpr(
            "*", "if(sign > 0, last_due, first_due) AS since", "bigint(NULL) AS until"
        )
    ]
    if has_multiple_ticks:
        intermediate_versions = build_attempt_versions(
            union_by_name(
                due_tries, *(df.withColumn("tick", F.lit(0)) for df in old_digests)
            )
        )
        clipped_bounds = {
            "since": F.greatest("since", "first_due"),
            "until": F.least("until", "last_due"),
        }
        version_dfs.append(
            skew_safe_lookup(
                intermediate_versions, tick_ranges, ["item_id"]
            ).withColumns(clipped_bounds)
        )
    return union_by_name(*(df.select(*VERSION_COLUMNS) for df in version_dfs))


def _get_new_sellers(sellers: Table, due_tries: DataFrame, ticks: range) -> DataFrame:
    """Return the sellers first seen for the day at one of these ticks, with the tick's time as ``ts``."""
    day = div("ts", DAY).alias("day_no")
    same_day_tries = due_tries.where(div("ts", DAY) == div("tick", DAY // GAUGE_STEP))
    first_seen = same_day_tries.groupBy("company_id", day).agg(
        (F.min("tick") * GAUGE_STEP).alias("ts")
    )
    existing = sellers.read(
        list_partitions_between(sellers, ticks[0], ticks[-1]),
        build_key_filter(due_tries, "company_id"),
    )
    return (
        first_seen.dropna()
        .join(existing.select("company_id", day), ["company_id", "day_no"], "left_anti")
        .drop("day_no")
    )


def _write_gauges(
    warehouse: Warehouse, ticks: range, batch: MicroBatch, *deltas: DataFrame
) -> None:
    """Write the gauges for these ticks and save the running totals that later ticks need."""
    totals_table = warehouse[RUNNING_TOTALS]
    first_ns = ticks[0]
    last_ns = ticks[-1]
    # Add a zero-seller row per day so that gauges are also computed for days without events.
    days = warehouse.spark.range(first_ns // DAY, last_ns // DAY + 1, numPartitions=1)
    days = days.selectExpr(f"id * {DAY // GAUGE_STEP} AS tick", "0L AS new_sellers")
    with staged(
        add_up(union_by_name(totals_table.read(), *deltas), ["tick"])
    ) as contributions:
        samples = gauges.unpivot_gauges(
            _filter_by_eval_ts(
                series.accumulate_gauges(union_by_name(contributions, days)),
                first_ns,
                last_ns,
            )
        )
        warehouse[METRICS].append(samples, batch)
        totals_table.overwrite(
            series.compact_contributions(contributions, last_ns // GAUGE_STEP), batch
        )


def _drop_expired_partitions(
    warehouse: Warehouse, now_ns: int, keep_days: int | None
) -> None:
    """Drop the daily partitions that no later tick needs."""
    for spec, retention_days in {INBOX: 0, SELLERS: 0, HISTORY: keep_days}.items():
        if retention_days is not None:
            warehouse[spec].drop_partitions(
                list_partitions_between(
                    warehouse[spec], 0, now_ns - (retention_days + 1) * DAY
                )
            )


def _get_tick_range(first_ns: int, last_ns: int, step: int) -> range:
    return range(first_ns + -first_ns % step, last_ns + 1, step)


def _filter_by_eval_ts(df: DataFrame, first_ns: int, last_ns: int) -> DataFrame:
    return df.where(
        F.col("eval_ts").between(
            ns_to_timestamp(F.lit(first_ns)), ns_to_timestamp(F.lit(last_ns))
        )
    )


def _read_by_eval_ts(table: Table, first_ns: int, last_ns: int) -> DataFrame:
    return table.read(
        list_partitions_between(table, first_ns, last_ns),
        lambda df: _filter_by_eval_ts(df, first_ns, last_ns),
    )


def _evaluate_alert_states(
    warehouse: Warehouse, rules: DataFrame, ticks: range
) -> DataFrame:
    """Evaluate the rules at these ticks. A breach run starting at the first tick continues the previous tick's timer."""
    first_ns = ticks[0]
    previous_ns = ticks[0] - ticks.step
    timers = _read_by_eval_ts(warehouse[LIVE_ALERTS], previous_ns, previous_ns).select(
        "alert",
        F.col("active_since").alias("running_since"),
        ns_to_timestamp(F.lit(first_ns)).alias("active_since"),
    )
    runs = (
        alerts.find_breach_runs(_get_latest_samples(warehouse, ticks), rules, by=())
        .join(timers, ["alert", "active_since"], "left")
        .withColumn("active_since", F.coalesce("running_since", "active_since"))
    )
    return alerts.states(runs, rules, by=())


def _get_latest_samples(warehouse: Warehouse, ticks: range) -> DataFrame:
    """Return the latest samples as of each evaluation, with ``eval_ts`` set to the evaluation time."""
    samples = _read_by_eval_ts(
        warehouse[METRICS], ticks[0] - ticks[0] % GAUGE_STEP, ticks[-1]
    )
    valid_until = F.timestamp_micros(
        F.unix_micros("eval_ts") + (GAUGE_STEP // MICROSECOND - 1)
    )
    evaluation_time = period_start(period_number(valid_until, ticks.step), ticks.step)
    return samples.where(evaluation_time >= F.col("eval_ts")).withColumn(
        "eval_ts", evaluation_time
    )

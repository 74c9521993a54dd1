"""Reprocess quarantined messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.jobs.facts import land_deliveries
from shelfwatch.operators import messages
from shelfwatch.operators.activity import join_uploads_to_statuses
from shelfwatch.operators.facts import TRY_KEY, EVENT_ONLY_FIELDS
from shelfwatch.operators.keyed import skew_safe_lookup, build_key_filter
from shelfwatch.operators.messages import POSITION_COLUMNS
from shelfwatch.runtime import stage, staged
from shelfwatch.sources.warehouse import REJECTED_MESSAGES, STATUSES, UPLOADS, Warehouse


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Reparse quarantined messages with quoted integers allowed, and return each message's outcome.

    A recovered message keeps its original arrival order, so it is ``stored`` or, if its try has a
    later delivery, ``superseded``; the others stay ``rejected``. Facts are merged before messages are
    removed from quarantine, so an interruption loses no data, and a second replay writes nothing.
    """
    quarantine = warehouse[REJECTED_MESSAGES]
    with staged(
        messages.parse_messages(quarantine.read(), quoted_integers=True).drop(
            *EVENT_ONLY_FIELDS
        )
    ) as parsed:
        recovered = messages.select_valid_events(parsed)
        if not recovered.isEmpty():
            land_deliveries(warehouse, recovered)
            quarantine.overwrite(
                quarantine.read().join(recovered, list(POSITION_COLUMNS), "left_anti")
            )

        keys = recovered.selectExpr(*POSITION_COLUMNS, "item_id", "ts_ns AS ts")
        tables = (warehouse[UPLOADS], warehouse[STATUSES])
        item_filter = build_key_filter(keys, "item_id")
        current_facts = join_uploads_to_statuses(
            *(table.read(table.partitions_of(keys), item_filter) for table in tables)
        ).selectExpr(
            *TRY_KEY,
            "company_id",
            "is_created",
            "up_ts",
            "(topic, partition_id, arrival_seq AS msg_offset) AS winner"
        )
        outcome = F.when(
            F.col("winner") == F.struct(*POSITION_COLUMNS), "stored"
        ).otherwise("superseded")
        report = skew_safe_lookup(keys, current_facts, TRY_KEY).select(
            *POSITION_COLUMNS,
            outcome.alias("outcome"),
            *TRY_KEY,
            "company_id",
            "is_created",
            "up_ts"
        )
        rejected = parsed.where("NOT valid").selectExpr(
            *POSITION_COLUMNS, "'rejected' AS outcome"
        )
        return stage(report.unionByName(rejected, allowMissingColumns=True))

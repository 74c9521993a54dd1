"""Jobs that build the derived tables from facts. A rerun overwrites its previous output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.jobs.retention import require_full_history
from shelfwatch.operators import seller_stats
from shelfwatch.operators.activity import (
    daily_activity,
    synthesise_statuses,
    synthesise_uploads,
)
from shelfwatch.operators.attempts import compute_attempt_times
from shelfwatch.operators.change_log import build_change_log_state
from shelfwatch.runtime import staged, run_concurrently
from shelfwatch.sources.warehouse import (
    ATTEMPTS,
    CHANGE_LOG,
    LONG_TERM,
    MONTHLY,
    STATUSES,
    UPLOADS,
    Warehouse,
)


def attempt_rows(uploads: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute attempt table rows from uploads and statuses."""
    return compute_attempt_times(uploads, statuses).withColumn("sign", F.lit(1))


def attempts_of(activity: DataFrame, horizon_days: int | None = None) -> DataFrame:
    """Compute attempts from each item's complete activity, looking at most ``horizon_days`` ahead for outcomes."""
    return attempt_rows(
        synthesise_uploads(activity), synthesise_statuses(activity, horizon_days)
    )


def change_log_of(activity: DataFrame, horizon_days: int | None = None) -> DataFrame:
    """Compute the change-log state from activity. See ``attempts_of`` for the arguments."""
    return build_change_log_state(
        synthesise_uploads(activity), synthesise_statuses(activity, horizon_days)
    )


def monthly_of(activity: DataFrame, horizon_days: int | None = None) -> DataFrame:
    """Compute the monthly state from activity. See ``attempts_of`` for the arguments."""
    return seller_stats.build_monthly_state(
        activity, attempts_of(activity, horizon_days)
    )


def build_attempts(
    warehouse: Warehouse, uploads: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Overwrite the attempt table and return it."""
    warehouse[ATTEMPTS].overwrite(attempt_rows(uploads, statuses))
    return warehouse[ATTEMPTS].read()


def build_monthly(
    warehouse: Warehouse, uploads: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Overwrite the monthly state for the months covered by the facts, and return the table."""
    warehouse[MONTHLY].replace_partitions(
        seller_stats.build_monthly_state_from_facts(uploads, statuses)
    )
    return warehouse[MONTHLY].read()


def build_long_term(warehouse: Warehouse) -> DataFrame:
    """Finalize the stored monthly state into the long-term table, preserving older months, and return the table."""
    warehouse[LONG_TERM].replace_partitions(
        seller_stats.finalize_state(warehouse[MONTHLY].read())
    )
    return warehouse[LONG_TERM].read()


def build_change_log(
    warehouse: Warehouse, uploads: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Overwrite the change-log state for the months covered by the facts, and return the table."""
    warehouse[CHANGE_LOG].replace_partitions(build_change_log_state(uploads, statuses))
    return warehouse[CHANGE_LOG].read()


def rebuild(warehouse: Warehouse, horizon_days: int | None = None) -> None:
    """Rebuild all four derived tables in one pass over the stored facts. Raise if any facts have expired."""
    require_full_history(warehouse)
    with staged(
        daily_activity(warehouse[UPLOADS].read(), warehouse[STATUSES].read())
    ) as activity:

        def build_seller_tables() -> None:
            warehouse[MONTHLY].replace_partitions(monthly_of(activity, horizon_days))
            build_long_term(warehouse)

        run_concurrently(
            warehouse.spark,
            build_seller_tables,
            lambda: warehouse[ATTEMPTS].overwrite(attempts_of(activity)),
            lambda: warehouse[CHANGE_LOG].replace_partitions(
                change_log_of(activity, horizon_days)
            ),
        )

"""The monitor's table definitions and the warehouse that stores the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.clock import (
    epoch_ns_to_date,
    day_number,
    ns_to_day,
    month_number,
    utc_date,
    yyyymm,
    yyyymmdd,
)
from shelfwatch.functions.columns import div
from shelfwatch.functions.moments import EXACT_DECIMAL_TYPE
from shelfwatch.operators import change_log, seller_stats
from shelfwatch.operators.attempts import ATTEMPT_KEY
from shelfwatch.operators.facts import ARRIVAL_COLUMNS, ARRIVAL_FIELDS, TRY_KEY
from shelfwatch.operators.keyed import add_up
from shelfwatch.runtime import new_scratch_path, run_concurrently
from shelfwatch.sources.files import HadoopFileSystem
from shelfwatch.sources.folder import HighWaterMark
from shelfwatch.sources.schemas import (
    INPUT_SCHEMAS,
    SAMPLE_SCHEMA,
    STATUS_SCHEMA,
    UPLOAD_SCHEMA,
    to_ddl,
)
from shelfwatch.sources.table import Partitioning, Table, TableSpec

ITEMS_PER_BUCKET = 10_000_000


def partition_by_month(ns_column: str) -> Partitioning:
    """Partition by the UTC month of an epoch nanosecond column."""
    return Partitioning("yyyymm", "int", lambda: yyyymm(ns_to_day(ns_column)))


def partition_by_day(ns_column: str) -> Partitioning:
    """Partition by the UTC day of an epoch nanosecond column."""
    return Partitioning(
        "yyyymmdd", "int", lambda: yyyymmdd(ns_to_day(ns_column)), fine=True
    )


def partition_by_date_month(date_column: str) -> Partitioning:
    """Partition by the month of a date column."""
    return Partitioning("yyyymm", "int", lambda: yyyymm(date_column))


def partition_by_date(date_column: str) -> Partitioning:
    """Partition by a date column."""
    return Partitioning("yyyymmdd", "int", lambda: yyyymmdd(date_column), fine=True)


def partition_by_timestamp_month(timestamp_column: str) -> Partitioning:
    """Partition by the UTC month of a timestamp column."""
    return Partitioning("yyyymm", "int", lambda: yyyymm(utc_date(timestamp_column)))


def partition_by_timestamp_day(timestamp_column: str) -> Partitioning:
    """Partition by the UTC day of a timestamp column."""
    return Partitioning(
        "yyyymmdd", "int", lambda: yyyymmdd(utc_date(timestamp_column)), fine=True
    )


def get_partition_value(spec: TableSpec, epoch_ns: int) -> int:
    """Return the partition value for ``epoch_ns`` in a table partitioned by day or month."""
    return {"yyyymm": month_number, "yyyymmdd": day_number}[spec.partitioning.column](
        epoch_ns_to_date(epoch_ns)
    )


def list_partitions_between(table: Table, start_ns: int, end_ns: int) -> list[int]:
    """Return the existing day or month partitions that overlap an inclusive time range."""
    first = get_partition_value(table.spec, start_ns)
    last = get_partition_value(table.spec, end_ns)
    return [partition for partition in table.partitions() if first <= partition <= last]


def read_between(table: Table, start_ns: int, end_ns: int) -> DataFrame:
    """Read rows whose ``ts`` is in an inclusive time range. Other partitions are pruned before file listing."""
    return table.read(
        list_partitions_between(table, start_ns, end_ns),
        lambda df: df.where(F.col("ts").between(start_ns, end_ns)),
    )


_ARRIVAL_DDL = to_ddl(ARRIVAL_FIELDS)
_MOMENTS_DDL = ", ".join(
    [
        "observations bigint",
        *(f"{name} {EXACT_DECIMAL_TYPE}" for name in seller_stats.TIME_SUM_COLUMNS),
    ]
)

UPLOADS = TableSpec(
    "uploads",
    f"{UPLOAD_SCHEMA}, {_ARRIVAL_DDL}",
    TRY_KEY,
    partition_by_month("ts"),
    arrival=ARRIVAL_COLUMNS,
    sought_by="item_id",
)

STATUSES = TableSpec(
    "statuses",
    f"{STATUS_SCHEMA}, {_ARRIVAL_DDL}",
    TRY_KEY,
    partition_by_day("ts"),
    arrival=ARRIVAL_COLUMNS,
    sought_by="item_id",
)

# In a pending batch, a row with a sign of -1 retracts an identical row, so the key includes all value columns.
ATTEMPTS = TableSpec(
    "attempts",
    """date_create timestamp, item_id bigint, company_id bigint, country string, origin string,
    is_created boolean, attempt bigint, full_time double, start_ns bigint, full_ns bigint, sign int""",
    (
        "item_id",
        "date_create",
        *ATTEMPT_KEY[1:],
        "is_created",
        "attempt",
        "full_time",
        "start_ns",
        "full_ns",
    ),
    partition_by_month("start_ns"),
    add_up,
)

MONTHLY = TableSpec(
    "monthly",
    f"""ts bigint, company_id bigint, country string, item_id bigint, day date, category_id bigint,
    origin string, media_kind string, tries bigint, created_tries bigint, files bigint, {_MOMENTS_DDL}""",
    seller_stats.STATE_KEY,
    partition_by_month("ts"),
    add_up,
    sought_by="item_id",
)

LONG_TERM = TableSpec(
    "long_term",
    f"""ts bigint, company_id bigint, country string, first_time bigint, media map<string,bigint>,
    media_tries map<string,bigint>, categories map<bigint,bigint>, origins map<string,bigint>, {_MOMENTS_DDL}""",
    seller_stats.SELLER_MONTH_KEY,
    partition_by_month("ts"),
    present="observations > 0",
    sought_by="company_id",
)

CHANGE_LOG = TableSpec(
    "change_log",
    """ts bigint, company_id bigint, country string, origin string, item_id bigint,
    listed bigint, created bigint, tried bigint""",
    change_log.STATE_KEY,
    partition_by_month("ts"),
    add_up,
)

ITEM_STATS = TableSpec(
    "item_stats",
    "item_id bigint, arrival_seq bigint, written_at timestamp, stat string",
    ("item_id",),
    Partitioning(
        "bucket", "bigint", lambda: div("item_id", ITEMS_PER_BUCKET), fine=True
    ),
    arrival=("arrival_seq",),
)

REJECTED_MESSAGES = TableSpec(
    "rejected_messages",
    "topic string, partition_id int, msg_offset bigint, broker_ts timestamp, value string, reason string",
    ("topic", "partition_id", "msg_offset"),
)

# Events that arrived too late to be counted, stored in full for a later backfill.
BACKFILL_EVENTS = TableSpec(
    "backfill_events",
    INPUT_SCHEMAS["upload_events"],
    ("arrival_seq",),
    partition_by_timestamp_month("received_at"),
)

METRICS = TableSpec(
    "metrics",
    SAMPLE_SCHEMA,
    ("eval_ts", "metric", "segment"),
    partition_by_timestamp_month("eval_ts"),
)

ALERT_STATES = TableSpec(
    "alert_states",
    """alert string, deployment_id bigint, eval_ts timestamp, state string, active_since timestamp,
    value double, severity string, component string, summary string""",
    ("deployment_id", "alert", "eval_ts"),
    partition_by_timestamp_month("eval_ts"),
)

# A late sample can show that an alert started earlier or should not have fired; a sign of -1 retracts it.
FIRED_ALERTS = TableSpec(
    "fired_alerts",
    """alert string, deployment_id bigint, active_since timestamp, fired_at timestamp,
    severity string, component string, sign int""",
    ("deployment_id", "alert", "active_since", "fired_at", "severity", "component"),
    combine=add_up,
)

LAST_EVALUATIONS = TableSpec(
    "last_evaluations",
    "alert string, deployment_id bigint, last_eval_ts timestamp, severity string, component string, description string",
    ("deployment_id", "alert"),
)

LIVE_ALERTS = TableSpec(
    "live_alerts",
    """alert string, eval_ts timestamp, state string, active_since timestamp, value double,
    severity string, component string, summary string""",
    ("eval_ts", "alert"),
    partition_by_timestamp_month("eval_ts"),
)

# Each data point in a series is keyed by time (bucket), category (label) or both.
PANELS = TableSpec(
    "dashboard",
    "panel string, series string, bucket timestamp, label string, value double",
    ("panel", "series", "bucket", "label"),
)

MONITOR_TABLES = (
    UPLOADS,
    STATUSES,
    ATTEMPTS,
    MONTHLY,
    LONG_TERM,
    CHANGE_LOG,
    ITEM_STATS,
    REJECTED_MESSAGES,
    METRICS,
)
REPORT_TABLES = (ALERT_STATES, FIRED_ALERTS, LAST_EVALUATIONS, LIVE_ALERTS, PANELS)


class Warehouse:
    """A directory of tables, accessed as ``warehouse[SPEC]``. ``root`` defaults to a new scratch directory.

    Open it with ``read_only`` while another job is writing to it.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, read_only: bool = False
    ) -> None:
        self.spark, self._read_only = spark, read_only
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "warehouse")
        self._tables: dict[TableSpec, Table] = {}
        self._marks: dict[str, HighWaterMark] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            self._tables.setdefault(
                spec, Table(self.spark, self.root, spec, self._read_only)
            )
        return self._tables[spec]

    def opened(self) -> list[Table]:
        """Return the tables opened through this instance."""
        return list(self._tables.values())

    def mark(self, name: str) -> HighWaterMark:
        """Return the high-water mark stored under ``name``."""
        if name not in self._marks:
            self._marks[name] = HighWaterMark(
                HadoopFileSystem(self.spark, self.root), f"{self.root}/_marks/{name}"
            )
        return self._marks[name]

    def rows(self, spec: TableSpec) -> DataFrame:
        """Return a table's current rows, without the partition column."""
        return self[spec].conform(self[spec].read())

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self[spec].overwrite(df)
        return self.rows(spec)

    def compact(self, *specs: TableSpec) -> None:
        """Compact the pending batches of the given tables concurrently."""
        run_concurrently(self.spark, *(self[spec].compact for spec in specs))

    def leftovers(self) -> dict[str, int]:
        """Return orphaned directories and their sizes in bytes, for a storage administrator to clean up.

        The library only deletes files written by the same run. A running job's staged writes are listed too.
        """
        fs = HadoopFileSystem(self.spark, self.root)
        return {
            directory: fs.size(directory)
            for directory in fs.matching(self.root, "*/_{replaced,staged}/*")
        }

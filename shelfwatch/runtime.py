"""Spark session setup, the shared scratch directory and helpers for reusing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import shelfwatch
from shelfwatch.sources.files import HadoopFileSystem

T = TypeVar("T")
Stager = Callable[[DataFrame], DataFrame]

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this timestamp type has min/max statistics for row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A stream reuses a few hundred generated classes in every micro-batch; the default cache size is 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

_CACHE_REPARTITION_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = Lock()


def session(app_name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect their results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def ship_package() -> None:
    """Pickle this package's functions by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(shelfwatch)


def get_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="shelfwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse as a reliable checkpoint that survives executor loss."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike ``checkpoint``, this gives column pruning and accurate size statistics."""
    return _materialize_to_parquet(new_scratch_path(rows.sparkSession, "stage"), rows)


@contextmanager
def staged(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Stage ``rows`` with the given Parquet writer ``options`` and delete the staging directory on exit."""
    staging_dir = new_scratch_path(rows.sparkSession, "stage")
    try:
        yield _materialize_to_parquet(staging_dir, rows, **options)
    finally:
        HadoopFileSystem(rows.sparkSession, staging_dir).remove(staging_dir)


@contextmanager
def stages() -> Iterator[Stager]:
    """Yield a function that stages DataFrames, and delete all of its staging directories on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. Use only in blocks that stage every result they reuse."""
    with _temporarily_enable(spark, _SHUFFLE_CLEANUP_CONF):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost partitions are recomputed.

    AQE coalesces the cached partitions to fit the data size. Spark's default of one per shuffle
    partition would produce thousands of tiny tasks and files for every small batch.
    """
    with _settings_lock, _temporarily_enable(
        rows.sparkSession, _CACHE_REPARTITION_CONF
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _materialize_to_parquet(path: str, rows: DataFrame, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a Spark setting within the context, unless it is already set explicitly."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting)

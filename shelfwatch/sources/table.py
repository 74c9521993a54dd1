"""Partitioned Parquet tables defined by a ``TableSpec``.

Batch output at ``Table.path`` is readable by any Parquet reader. Streams append a directory per
micro-batch instead of rewriting partitions; ``read`` merges these on read, and ``compact`` merges them on disk.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.operators.keyed import KeyFilter, latest, union_by_name
from shelfwatch.runtime import cached
from shelfwatch.sources.files import HadoopFileSystem
from shelfwatch.sources.folder import MicroBatch, TableFolder

# Bloom filters sized per row group, with a false positive rate low enough to prune lookups of thousands of IDs.
_BLOOM_FILTER = {
    "parquet.bloom.filter.enabled#{}": "true",
    "parquet.bloom.filter.fpp#{}": "0.000001",
    "parquet.bloom.filter.candidates.number#{}": "12",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 * 2**20),
}


class Partitioning(NamedTuple):
    """An integer partition column and the expression that derives it from a row's key.

    ``fine`` marks fine-grained partitioning (daily, not monthly), where one write can touch dozens of partitions.
    """

    column: str
    kind: str
    value: Callable[[], Column]
    fine: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Data files are sorted by ``key``.

    ``combine`` merges rows that share a key into one. By default, rows are deduplicated by keeping
    the highest ``arrival`` values, with ties going to the last write. If the retained row fails the
    ``present`` predicate, it acts as a tombstone and deletes the key.
    ``sought_by`` names the ID column used for streaming lookups; it gets a Bloom filter.
    A table without a key can only be overwritten, and is written in input order with no shuffle.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    combine: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None
    arrival: tuple[str, ...] = ()
    present: str = "true"
    sought_by: str | None = None


class Table:
    """Reads and writes one table. Keys must be unique within each write."""

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, read_only: bool = False
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._partition = [spec.partitioning.column] if spec.partitioning else []
        self.folder = TableFolder(
            HadoopFileSystem(spark, root),
            self.path,
            next(iter(self._partition), None),
            read_only,
        )
        self._fields = StructType.fromDDL(spec.schema)
        self._order = [*self._partition, *spec.key]

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.folder.exists()

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        self.folder.create()

    def is_empty(self) -> bool:
        """Return whether the table has no data files."""
        return not (self.folder.settled() or self.folder.pending())

    def has(self, batch: MicroBatch | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        return batch is not None and self.folder.has(batch)

    def partitions(self) -> list[int]:
        """Return the sorted values of the partitions that contain data files."""
        return sorted({*self.folder.settled(), *self.folder.pending()})

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the existing partitions that the rows of ``df`` belong to."""
        existing = self.partitions()
        if not (existing and self._partition):
            return existing
        partitions_df = df.select(self.spec.partitioning.value().alias("number"))
        return sorted(
            row.number
            for row in partitions_df.where(f"number IN ({str(existing)[1:-1]})")
            .distinct()
            .collect()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns from ``df`` and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in self._fields
            )
        )

    def read(
        self, partitions: Iterable[int] | None = None, narrow: KeyFilter = lambda df: df
    ) -> DataFrame:
        """Return the current row for each key, including the partition column.

        Only partitions with pending batches need a merge on read. ``narrow`` filters by key before the merge.
        """
        base = self.folder.settled()
        pending = self.folder.pending()
        direct_paths, merge_paths = [], []
        for partition in {*base, *pending} if partitions is None else partitions:
            paths = base.get(partition, []) + pending.get(partition, [])
            (
                merge_paths
                if len({path.rpartition("/")[0] for path in paths}) > 1
                else direct_paths
            ).extend(paths)
        dfs = [narrow(self._scan(direct_paths))] if direct_paths else []
        if merge_paths:
            dfs.append(self._combine(narrow(self._scan(merge_paths))))
        return union_by_name(*(dfs or [self._scan([])])).selectExpr(
            *self._fields.names, *self._partition
        )

    def read_plain(self) -> DataFrame:
        """Read the table as plain Parquet with the declared schema, excluding pending batches."""
        return self.spark.read.schema(self._schema()).parquet(self.path)

    def overwrite(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_partitions(df, self.partitions(), batch)

    def replace_partitions(
        self, df: DataFrame, also: Iterable[int] = (), batch: MicroBatch | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, clear any others in ``also``, and keep the rest."""
        if not self.has(batch):
            # Range partitioning by key splits a large partition evenly across files and enables data skipping.
            output_df = (
                self._placed(df).repartitionByRange(*self._order)
                if self._order
                else self._placed(df)
            )
            self.folder.replace(self._staged(output_df), also, batch)

    def drop_partitions(self, partitions: Iterable[int]) -> None:
        """Drop entire partitions without reading them."""
        if dropped := list(partitions):
            self.folder.replace(self.folder.new_stage(), dropped)

    def merge(self, df: DataFrame) -> None:
        """Merge ``df`` into the table by rewriting the affected partitions."""
        if self.is_empty():
            self.replace_partitions(df)
            return
        with cached(self._placed(df)) as incoming_df:
            existing_df = self.read(
                affected_partitions := self.partitions_of(incoming_df)
            )
            union_df = existing_df.withColumn("batch", F.lit(0)).union(
                incoming_df.withColumn("batch", F.lit(1))
            )
            self.replace_partitions(self._combine(union_df), affected_partitions)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append ``df`` as a pending batch, without rewriting existing data."""
        if not self.has(batch):
            output_df = self._placed(df)
            if self._partition and self.spec.partitioning.fine:
                output_df = output_df.hint("rebalance", *self._partition)
            self.folder.add_batch(
                self._staged(output_df), batch or MicroBatch("job", 0)
            )

    def upsert(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Upsert ``df``, using ``append`` for a streaming micro-batch and ``merge`` otherwise."""
        if batch:
            self.append(df, batch)
        else:
            self.merge(df)

    def compact(self) -> None:
        """Rewrite the partitions that have pending batches, making all rows visible to plain Parquet readers."""
        if pending := list(self.folder.pending()):
            self.replace_partitions(self.read(pending), pending)

    def _combine(self, df: DataFrame) -> DataFrame:
        if self.spec.combine:
            return self.spec.combine(df.drop("batch"), self._order)
        return latest(df, self._order, [*self.spec.arrival, "batch"]).where(
            self.spec.present
        )

    def _schema(self, *extra_fields: str) -> str:
        partition_fields = [
            f"{column} {self.spec.partitioning.kind}" for column in self._partition
        ]
        return ", ".join([self.spec.schema, *extra_fields, *partition_fields])

    def _scan(self, paths: list[str]) -> DataFrame:
        """Read ``paths`` with a ``batch`` column identifying each row's source batch (null for base data)."""
        batches_dir = f"{self.path}/_batches/"
        scans = [
            self.spark.read.schema(self._schema("batch string"))
            .option("basePath", base_path)
            .parquet(*scan_paths)
            for base_path in (self.path, batches_dir)
            if (
                scan_paths := [
                    path
                    for path in paths
                    if path.startswith(batches_dir) == (base_path == batches_dir)
                ]
            )
        ]
        return (
            union_by_name(*scans)
            if scans
            else self.spark.read.schema(self._schema()).parquet().limit(0)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return self.conform(df).withColumns(
            {column: self.spec.partitioning.value() for column in self._partition}
        )

    def _staged(self, df: DataFrame) -> str:
        staging_dir = self.folder.new_stage()
        lookup_column = self.spec.sought_by
        options = {
            name.format(lookup_column): value
            for name, value in _BLOOM_FILTER.items()
            if lookup_column
        }
        sorted_df = df.sortWithinPartitions(*self._order) if self._order else df
        sorted_df.write.options(**options).parquet(
            staging_dir, partitionBy=self._partition
        )
        return staging_dir

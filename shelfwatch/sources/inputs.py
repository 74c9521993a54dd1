"""Reader for a directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators.keyed import latest
from shelfwatch.sources.files import HadoopFileSystem, escape_glob
from shelfwatch.sources.schemas import INPUT_SCHEMAS

# Maximum bytes of input files per micro-batch when processing a backlog.
BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Inputs:
    """Reads the input tables with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table, without deduplicating redeliveries."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        # The file source needs a glob to read a single file, and raises no error if the glob matches nothing.
        if not HadoopFileSystem(self.spark, self.folder).exists(
            f"{self.folder}/{name}.parquet"
        ):
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        pattern = f"{escape_glob(self.folder)}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(INPUT_SCHEMAS[name])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(pattern)
        )

    def uploads(self) -> DataFrame:
        """Return the latest upload record for each try."""
        return latest(self.read("item_uploads"), ["item_id", "ts"])

    def statuses(self) -> DataFrame:
        """Return the latest status record for each try."""
        return latest(self.read("item_statuses"), ["item_id", "ts"])

    def events(self) -> DataFrame:
        """Return the latest typed event for each try."""
        return latest(self.read("upload_events"), ["item_id", "ts_ns"])

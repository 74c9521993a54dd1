"""Default timestamps and input loading helpers shared by the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs import rollups
from shelfwatch.operators.attempts import compute_attempt_times
from shelfwatch.sources.inputs import Inputs
from shelfwatch.sources.warehouse import Warehouse

# Default reference time for gauge evaluation and row expiration.
AS_OF = datetime(2025, 2, 3, 12, tzinfo=UTC)
# Boundary between historical and new data, used for incremental loads and train/test splits.
CUTOFF = datetime(2025, 1, 27, tzinfo=UTC)


def load_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempts from the deduplicated uploads and statuses in ``data_dir``."""
    reader = Inputs(spark, data_dir)
    return compute_attempt_times(reader.uploads(), reader.statuses())


def build_monthly_warehouse(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    """Build a warehouse with the monthly rollups of the facts in ``data_dir``."""
    reader = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    rollups.build_monthly(warehouse, reader.uploads(), reader.statuses())
    return warehouse

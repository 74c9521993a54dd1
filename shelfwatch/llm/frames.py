"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.operators.keyed import MAX_BROADCAST_KEYS
from shelfwatch.runtime import ship_package

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Bytes of text a task processes at a time. Vectorised code needs about 50 bytes of memory per byte of text.
SLICE_BYTES = 2**19
# Work dominated by word splitting runs faster on slices whose arrays fit in the CPU cache.
CACHED_SLICE_BYTES = 2**17

_STRINGS = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def identity() -> Column:
    """Return a join key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add ``columns`` alongside it, avoiding column name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def replace_spans(rows: DataFrame, spans: Column) -> DataFrame:
    """Unpack rows from ``pack_rows``, replacing each span (``start``, ``end``, ``replacement``) in the text.

    Spans may overlap. Rows with null ``spans`` are left unchanged.
    """
    text = F.col("row.text")

    def apply_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(
            text, acc["at"] + 1, span["start"].cast("int") - acc["at"]
        )
        return F.struct(
            F.concat(acc["text"], gap_text, span["replacement"]).alias("text"),
            F.greatest(acc["at"], span["end"].cast("int")).alias("at"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    rewritten = F.aggregate(
        F.sort_array(spans),
        initial,
        apply_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["at"] + 1)),
    )
    return rows.select(
        F.col("row").withField("text", F.coalesce(rewritten, text)).alias("row")
    ).select("row.*")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small, to avoid shuffling the texts."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``key``, pre-filtering to keep the sort small."""
    bucket = F.pmod(F.xxhash64(key), F.lit(max(rows.count(), 1)))
    return (
        rows.where(bucket < 2 * limit + 20).orderBy(bucket, *rows.columns).limit(limit)
    )


def deduplicate_by_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` (nulls last) per non-null ``key``. Only duplicates are shuffled."""
    keyed_rows = rows.where(F.col(key).isNotNull())
    duplicate_keys = keyed_rows.groupBy(key).count().where("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return keyed_rows
    duplicate_keys = broadcast_if_small(duplicate_keys)
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.asc_nulls_last(order_by))
    )
    deduplicated = (
        pack_rows(keyed_rows.join(duplicate_keys, key, "left_semi"), rank=rank)
        .where("rank = 1")
        .select("row.*")
    )
    return (
        keyed_rows.join(duplicate_keys, key, "left_anti")
        .union(deduplicated)
        .to(rows.schema)
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split a sequence into index ranges whose total size exceeds ``limit`` by at most their last element."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes of string or binary data."""
    for batch in batches:
        string_columns = [column for column in batch.columns if column.type in _STRINGS]
        row_sizes = sum(
            pc.binary_length(column).fill_null(0).to_numpy()
            for column in string_columns
        )
        for start, end in split_by_size(row_sizes, limit):
            yield batch.slice(start, end - start)


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to each Arrow slice of a DataFrame of texts, returning rows with schema ``ddl``."""
    ship_package()
    schema = arrow_schema(ddl)
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(work(batch), schema=schema)
            for batch in slice_batches(batches, limit)
        ),
        ddl,
    )


def apply_text_udf(
    make_transform: Callable[[], Callable[[list[str | None]], Columns]], ddl: str
) -> Column:
    """Compute a struct column from ``text``, using a function that ``make_transform`` creates once per task."""
    ship_package()
    schema = arrow_schema(ddl)

    def compute(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in columns:
            results = [
                transform(batch["text"].to_pylist())
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
            yield pa.concat_arrays(
                [
                    pa.record_batch(result, schema=schema).to_struct_array()
                    for result in results
                ]
            )

    return F.arrow_udf(compute, StructType.fromDDL(ddl))("text")

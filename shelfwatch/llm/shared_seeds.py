"""Find each document's seeds that occur more than once in the corpus, with their count and first occurrence.

A corpus has about one seed per two words, too many to shuffle as individual rows. They are packed into
arrays and shuffled from *blocks* of whole documents to hash *buckets* for counting, and then back.
To avoid skew from frequent seeds, only a seed's first occurrence in a block goes to its hash bucket,
carrying the count for that block. The remaining occurrences are salted across all buckets.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import CACHED_SLICE_BYTES, Columns, map_slices, slice_batches
from shelfwatch.runtime import ship_package

# Approximate bytes of input text per block and per bucket.
BLOCK_BYTES, BUCKET_BYTES = 2**22, 2**22

_PLACE = [("seed", "<i8"), ("position", "<i4"), ("doc_id", "<i8")]
_OCCURRENCE = np.dtype([*_PLACE, ("count", "<i4")])
_SHARED = np.dtype(
    [*_PLACE, ("count", "<i8"), ("source_doc_id", "<i8"), ("source_position", "<i4")]
)
_DOCUMENT = "doc_id bigint, seeds binary"


def find_shared_seeds(
    texts: DataFrame, find_seeds: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Return ``doc_id`` and packed ``seeds`` for each document with a repeated seed; see ``unpack_seeds``.

    Each text must have a unique ``doc_id``. ``find_seeds`` returns the ``seed_rows`` for a batch of texts.
    """
    n_buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BUCKET_BYTES + 1

    def partition_seeds(block: pa.RecordBatch) -> Columns:
        batches = slice_batches([block], CACHED_SLICE_BYTES)
        records = np.concatenate(
            [_to_records(find_seeds(batch), _OCCURRENCE) for batch in batches]
        )
        seed = records["seed"].astype(np.uint64)
        order = seed.argsort()
        offsets = _key_run_offsets(seed[order])
        first_idx = np.minimum.reduceat(order, offsets[:-1])
        salt = np.arange(len(records), dtype=np.uint64)
        records["count"][first_idx], salt[first_idx] = np.diff(offsets), 0
        bucket = ((seed + salt) % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = bucket.argsort(kind="stable")
        rows = _pack_by_key("bucket", bucket[order], records.take(order))
        return rows | {"block": pa.repeat(block["doc_id"][0], len(rows["bucket"]))}

    # Sorting puts each seed's earliest occurrence first in its block and keeps blocks deterministic on task retry.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    return (
        map_slices(
            sorted_texts,
            partition_seeds,
            "bucket bigint, block bigint, seeds binary",
            BLOCK_BYTES,
        )
        .groupBy("bucket")
        .applyInArrow(_count_bucket, "block bigint, seeds binary")
        .groupBy("block")
        .applyInArrow(_propagate_seed_counts, _DOCUMENT)
    )


def pack_seeds(rows: DataFrame) -> DataFrame:
    """Pack single-seed rows with the ``unpack_seeds`` fields into the ``find_shared_seeds`` output format."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["seeds"].flatten()
            records = _to_records(
                {name: seeds.field(name) for name in _SHARED.names}, _SHARED
            )
            yield pa.record_batch(_pack_by_document(records))

    ship_package()
    grouped = rows.groupBy("doc_id").agg(
        F.collect_list(F.struct(*_SHARED.names)).alias("seeds")
    )
    return grouped.mapInArrow(pack_batches, _DOCUMENT)


def unpack_seeds(
    rows: pa.RecordBatch | pa.Table, kind: np.dtype = _SHARED
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the ``seeds`` column into a structured array, and return it with each record's input row index.

    Each document's records are ordered by position. They contain ``doc_id``, ``position``, ``seed``, the
    seed's ``count``, and the ``source_doc_id`` and ``source_position`` of its first occurrence.
    """
    sizes = pc.binary_length(rows["seeds"]).to_numpy() // kind.itemsize
    return np.frombuffer(bytearray().join(rows["seeds"].to_pylist()), kind), np.repeat(
        np.arange(len(rows)), sizes
    )


def _count_bucket(bucket: pa.Table) -> pa.Table:
    """Count seeds and drop singletons. Salted seeds that hash to another bucket pass through with a count of 0."""
    records, row_idx = unpack_seeds(bucket, _OCCURRENCE)
    unique_seeds, seed_idx = np.unique(records["seed"], return_inverse=True)
    counts = np.bincount(seed_idx, records["count"]).astype(np.int64)
    repeated_idx = np.flatnonzero(counts[seed_idx] != 1)
    records, row_idx, seed_idx = (
        records.take(repeated_idx),
        row_idx[repeated_idx],
        seed_idx[repeated_idx],
    )

    def min_per_seed(name: str, mask: np.ndarray | slice) -> np.ndarray:
        minima = np.full(
            len(unique_seeds), np.iinfo(records.dtype[name]).max, records.dtype[name]
        )
        np.minimum.at(minima, seed_idx[mask], records[name][mask])
        return minima[seed_idx]

    source_ids = min_per_seed("doc_id", slice(None))
    sources = {
        "source_doc_id": source_ids,
        "source_position": min_per_seed("position", records["doc_id"] == source_ids),
    }
    counted = _to_records(
        {name: records[name] for name, _ in _PLACE}
        | sources
        | {"count": counts[seed_idx]},
        _SHARED,
    )
    return pa.table(_pack_by_key("block", bucket["block"].to_numpy()[row_idx], counted))


def _propagate_seed_counts(block: pa.Table) -> pa.Table:
    """Copy the count and source computed in each seed's hash bucket to its salted occurrences."""
    records, _ = unpack_seeds(block)
    unique_seeds, seed_idx = np.unique(records["seed"], return_inverse=True)
    counted_idx = np.flatnonzero(records["count"])
    counted_idx_by_seed = np.empty(len(unique_seeds), np.intp)
    counted_idx_by_seed[seed_idx[counted_idx]] = counted_idx
    uncounted_idx = np.flatnonzero(records["count"] == 0)
    for name in ("count", "source_doc_id", "source_position"):
        records[name][uncounted_idx] = records[name][
            counted_idx_by_seed[seed_idx[uncounted_idx]]
        ]
    return pa.table(_pack_by_document(records))


def _pack_by_document(records: np.ndarray) -> Columns:
    records = records.take(np.lexsort((records["position"], records["doc_id"])))
    return _pack_by_key("doc_id", records["doc_id"], records)


def _to_records(columns: Columns, kind: np.dtype) -> np.ndarray:
    records = np.zeros(len(columns["seed"]), kind)
    for name, values in columns.items():
        records[name] = values
    return records


def _pack_by_key(
    name: str, keys: np.ndarray, records: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Return one row per run of equal keys, with its records packed into the binary ``seeds`` column."""
    offsets = _key_run_offsets(keys)
    buffers = [
        None,
        pa.py_buffer(offsets * records.itemsize),
        pa.py_buffer(records.view(np.uint8)),
    ]
    seeds = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return {name: keys[offsets[:-1]].astype(np.int64), "seeds": seeds.cast(pa.binary())}


def _key_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)

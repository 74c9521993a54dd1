"""Shard rows with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Resharding
from n to n + 1 shards moves about 1 / (n + 1) of the rows, all of them to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import pack_rows
from shelfwatch.operators.keyed import MAX_HOT_KEYS, ROWS_PER_SALT
from shelfwatch.runtime import ship_package

# Multiplier of the linear congruential generator specified by the algorithm.
JUMP_HASH_MULTIPLIER = np.uint64(2862933555777941757)
# Approximate number of hash ranges across all shards. Each is sorted independently to assign slots.
HASH_RANGES = 2**16


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID for each unsigned 64-bit key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx, state = np.arange(len(keys)), keys
    while len(active_idx):
        state = state * JUMP_HASH_MULTIPLIER + 1
        target = (
            (shard_ids[active_idx] + 1) * (2.0**31 / ((state >> 33) + 1))
        ).astype(np.int64)
        in_range = target < n_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard_ids[active_idx] = target[in_range]
    return shard_ids


def shard_for_key(key: str, n_shards: int) -> Column:
    """Return the zero-based shard ID for a key column of any hashable type. All null keys map to the same shard."""
    if not 0 < n_shards <= HASH_RANGES:
        raise ValueError(f"the number of shards must lie between 1 and {HASH_RANGES}")
    ship_package()

    def compute(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return F.arrow_udf(compute, "int")(F.xxhash64(key))


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based position within the shard.

    Slots are ordered by key hash, so a shard is read in pseudorandom order and rows keep their
    relative order when shards are added. Duplicates are preserved; rows with the same key, including
    null, get adjacent slots ordered by content hash. To limit skew, rows with a hot key are instead
    spread across their shard by content hash, so many tasks number them; only identical rows always
    share a task. Existing ``shard`` and ``slot`` columns are replaced, and all others pass through.
    Empty input produces empty output.
    """
    df = df.drop("shard", "slot")
    sort_hash = _ordering_hash(df, key)
    sharded = pack_rows(
        df,
        shard=shard_for_key(key, n_shards),
        stretch=F.shiftright(sort_hash * (HASH_RANGES // n_shards), 32),
        position=sort_hash,
    )
    w_shard = Window.partitionBy("shard").orderBy("stretch")
    offsets = (
        sharded.groupBy("shard", "stretch")
        .count()
        .select(
            "shard",
            "stretch",
            (F.sum("count").over(w_shard) - F.col("count")).alias("offset"),
        )
    )
    w_range = Window.partitionBy("shard", "stretch").orderBy(
        "position", F.col("row")[key], F.xxhash64(F.to_json("row"))
    )
    return sharded.join(F.broadcast(offsets), ["shard", "stretch"], "left").select(
        "row.*",
        "shard",
        (F.col("offset") + F.row_number().over(w_range) - 1).alias("slot"),
    )


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_n_shards``, with their ``shard`` and ``grown_shard``."""
    assignments = df.withColumns(
        {
            "shard": shard_for_key(key, n_shards),
            "grown_shard": shard_for_key(key, new_n_shards),
        }
    )
    return assignments.where("shard != grown_shard")


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by shard, splitting large shards across tasks."""
    partitioned = df.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )


def _ordering_hash(df: DataFrame, key: str) -> Column:
    """Return a 32-bit hash of the key, or of the whole row for up to ``MAX_HOT_KEYS`` of the hottest keys."""
    key_hash = F.xxhash64(key, F.lit("slot"))
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    counts = (
        df.groupBy(key_hash.alias("hash")).count().where(F.col("count") > ROWS_PER_SALT)
    )
    hot_keys = [
        row.hash for row in counts.orderBy(F.desc("count"), "hash").take(MAX_HOT_KEYS)
    ]
    return F.shiftrightunsigned(
        (
            F.when(key_hash.isin(hot_keys), row_hash).otherwise(key_hash)
            if hot_keys
            else key_hash
        ),
        32,
    )

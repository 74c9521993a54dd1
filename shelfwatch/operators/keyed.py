"""Key-based operations: deduplication, aggregation and skew-safe joins."""

from collections.abc import Callable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import sum_columns

KeyFilter = Callable[[DataFrame], DataFrame]

# Two million keys of one or two numeric columns produce a hash table of about 200 MB.
MAX_BROADCAST_KEYS = 2_000_000
# Up to this many ids are pushed down as an IN predicate, which Parquet tests against each row group.
MAX_PUSHDOWN_KEYS = 5_000
# A salted join splits this many of the most frequent keys, so any other key has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 128
MAX_SALTS = 4096


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def latest(
    rows: DataFrame, key: Sequence[str], arrival: Sequence[str] = ("arrival_seq",)
) -> DataFrame:
    """Deduplicate by key, keeping the entire latest row in ``arrival`` order.

    Spark also applies the rank limit before the shuffle, so even a key with a billion duplicates
    shuffles only one row per input partition.
    """
    # The last key column is the most selective, and sorting is fastest when it comes first.
    partition_by = ", ".join(reversed(key))
    order_by = ", ".join(f"{name} DESC" for name in arrival)
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return (
        rows.selectExpr("*", f"{rank_expr} AS _rank").where("_rank = 1").drop("_rank")
    )


def latest_counted(rows: DataFrame, key: Sequence[str], count: str) -> DataFrame:
    """Return the latest row for each key, with the ``count`` column summed over all of that key's rows."""
    value_columns = [name for name in rows.columns if name not in (*key, count)]
    return (
        rows.groupBy(*key)
        .agg(
            F.max_by(F.struct(*value_columns), "arrival_seq").alias("_last"),
            F.sum(count).alias(count),
        )
        .select(
            *(
                f"_last.{name}" if name in value_columns else name
                for name in rows.columns
            )
        )
    )


def add_up(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by key, dropping keys whose sums are all zero."""
    measures = [name for name in rows.columns if name not in key]
    return (
        rows.groupBy(*key)
        .agg(*sum_columns(*measures))
        .where(" OR ".join(f"{name} != 0" for name in measures))
    )


def negate_measures(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Negate all non-key columns, producing rows that cancel the input when summed with it."""
    return rows.selectExpr(
        *(name if name in key else f"-{name} AS {name}" for name in rows.columns)
    )


def compute_deltas(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute signed deltas per key as ``after`` minus ``before``, omitting unchanged keys."""
    return add_up(
        after.union(negate_measures(before.selectExpr(*after.columns), key)), key
    )


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate keys that each have a few pre-aggregated rows, typically into arrays or maps.

    These rows are in different tasks, so they are shuffled without partial aggregation. Spark sorts
    in order to collect, and putting the key's hash first resolves most comparisons on the hash alone.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*key)).repartition("_hash")
    return hashed.groupBy("_hash", *key).agg(*aggregates).drop("_hash")


def skew_safe_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key, to a ``lookup`` table with one row per non-null key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which an aggregate already partitioned by the key does not. Adding the key's hash to the
    join key forces a separate shuffle on that side.
    """
    key_hash = F.xxhash64(*key)
    joined = rows.withColumn("_hash", key_hash).join(
        lookup.withColumn("_hash", key_hash), [*key, "_hash"], how
    )
    return joined.drop("_hash")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their ``rows`` across many tasks.

    A hot key's ``lookup`` rows are replicated for each salt. ``counts`` holds the row ``count`` per key
    and must cover at least the hot keys; without it, ``rows`` is scanned a second time to count them.
    """
    counts = rows.groupBy(key).count() if counts is None else counts
    hot_keys = F.broadcast(
        counts.where(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(
            key,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = rows.join(hot_keys, key, "left").select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), num_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(hot_keys, key, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def build_key_filter(
    rows: DataFrame,
    key: str,
    pushdown_limit: int = MAX_PUSHDOWN_KEYS,
    broadcast_limit: int = MAX_BROADCAST_KEYS,
) -> KeyFilter:
    """Build a filter that keeps the rows of a large table whose integer ``key`` also occurs in ``rows``.

    Small key sets are pushed down to the scan, which skips row groups with no match. Larger sets are
    counted and, up to ``broadcast_limit``, broadcast to avoid a shuffle; above that the table is shuffled.
    """
    distinct_keys = rows.select(key).dropna().distinct()
    get_key_literals = cache(
        lambda: [str(row[0]) for row in distinct_keys.take(pushdown_limit + 1)]
    )
    get_key_stats = cache(
        lambda: distinct_keys.selectExpr(
            "count(*)", f"min({key})", f"max({key})"
        ).first()
    )

    def apply_filter(table: DataFrame) -> DataFrame:
        if len(get_key_literals()) <= pushdown_limit:
            return table.where(
                f"{key} IN ({', '.join(get_key_literals())})"
                if get_key_literals()
                else "false"
            )
        count, min_key, max_key = get_key_stats()
        filter_keys = (
            F.broadcast(distinct_keys) if count <= broadcast_limit else distinct_keys
        )
        return skew_safe_lookup(
            table.where(F.col(key).between(min_key, max_key)),
            filter_keys,
            [key],
            "left_semi",
        )

    return apply_filter

"""Find occurrences of target word n-grams (seeds) without shuffling every n-gram in the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import Columns, map_slices
from shelfwatch.llm.words import Runs, alphanumeric, hash_ngrams, split_words

# Bloom filter bits per target seed, with the total size capped at 64 MB.
BITS_PER_SEED, MAX_FILTER_BITS = 1024, 2**29


def compute_seeds(texts: pa.Array, ngram_size: int) -> Runs:
    """Hash every n-gram of ``ngram_size`` words in each text, ignoring case and punctuation."""
    return hash_ngrams(split_words(texts.to_pylist(), alphanumeric).hashes, ngram_size)


def seed_rows(
    keys: pa.Array, key_col: str, seeds: Runs, indices: np.ndarray
) -> Columns:
    """Return the text key, ``position`` and ``seed`` columns for the seeds at ``indices``."""
    text_idx = np.searchsorted(seeds.bounds, indices, "right") - 1
    return {
        key_col: keys.take(text_idx),
        "position": indices - seeds.bounds[text_idx],
        "seed": seeds.values[indices].view(np.int64),
    }


def seed_schema(texts: DataFrame, key_col: str) -> str:
    """Return the DDL schema for the output of ``seed_rows``."""
    return f"{key_col} {texts.schema[key_col].dataType.simpleString()}, position int, seed bigint"


def find_candidate_occurrences(
    texts: DataFrame, key_col: str, target_seeds: DataFrame, ngram_size: int
) -> DataFrame:
    """Return ``seed_rows`` for every occurrence of a ``seed`` in ``target_seeds``, plus some false positives.

    Tasks test their seeds against a single-hash Bloom filter. Once the filter reaches its size cap,
    more target seeds mean more false positives in the downstream join. There are no false negatives.
    """
    n_bits = min(
        1 << (BITS_PER_SEED * (target_seeds.count() + 1)).bit_length(), MAX_FILTER_BITS
    )
    nonzero_words = (
        target_seeds.groupBy(
            F.shiftright(F.col("seed").bitwiseAND(n_bits - 1), 6).alias("word")
        )
        .agg(F.expr("bit_or(shiftleft(1L, CAST(seed & 63 AS int))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def filter_seeds(batch: pa.RecordBatch) -> Columns:
        seeds = compute_seeds(batch["text"], ngram_size)
        bit_idx = seeds.values.view(np.int64) & (n_bits - 1)
        return seed_rows(
            batch[key_col],
            key_col,
            seeds,
            np.flatnonzero(bitmap[bit_idx >> 6] >> (bit_idx & 63) & 1),
        )

    return map_slices(
        texts.select(key_col, "text"), filter_seeds, seed_schema(texts, key_col)
    )

"""Shingling, fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and exact Jaccard comparison."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfwatch.llm.words import (
    GOLDEN_RATIO_64,
    Runs,
    mix64,
    hash_ngrams,
    non_blank,
    offsets_to_run_ids,
    split_words,
)

_EMPTY_BIN = np.uint64(2**64 - 1)
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Sketches use enough LSH bands of ``band_rows`` values that a pair exactly at the threshold
    has a false negative rate of about ``miss_rate``. More similar pairs are missed far less often.
    """

    words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-6

    @property
    def bands(self) -> int:
        """Number of LSH bands per sketch."""
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def shingles(self, texts: Sequence[str | None]) -> Runs:
        """Return each text's sorted, distinct shingle hashes. A short text yields one, or none if it has no words."""
        return hash_ngrams(
            split_words(texts, non_blank).hashes, self.words, short_whole=True
        ).distinct()

    def buckets(self, sets: Runs) -> np.ndarray:
        """Return the LSH bucket for each set and band by hashing the band's values and their positions."""
        sketch_size = self.bands * self.band_rows
        hashes = mix64(
            compute_sketches(sets, sketch_size)
            + np.arange(sketch_size, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return hashes.reshape(-1, self.bands, self.band_rows).sum(axis=2).view(np.int64)

    def links(self, sets: Runs) -> np.ndarray:
        """Return the adjacency matrix of matches by exact Jaccard similarity. Intended for a few hundred sets."""
        intersections = _intersection_sizes(sets)
        sizes = sets.sizes()
        return (intersections > 0) & (
            100 * intersections
            >= self.percent * (sizes[:, None] + sizes - intersections)
        )


def compute_sketches(sets: Runs, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` values per set. The fraction of matching values estimates Jaccard similarity.

    Each round assigns every element to a bin, which keeps the minimum value from the earliest
    round. The first ``size`` rounds choose bins by hash. Each later round assigns all elements to
    one bin, so any non-empty set fills every bin. A set is skipped once all its bins are filled.
    """
    sketches = np.full((len(sets.sizes()), size), _EMPTY_BIN)
    set_ids = offsets_to_run_ids(sets.bounds)
    elements = sets.values
    next_round = 0
    while len(elements):
        # Only small sets reach the later rounds, so those rounds are batched.
        rounds = np.arange(
            next_round, min(2 * next_round + 1, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + rounds * GOLDEN_RATIO_64)
        bins = np.where(
            rounds < size, (hashes & 0xFFFFFFFF) * size >> 32, rounds - size
        ).view(np.int64)
        np.minimum.at(
            sketches.ravel(),
            (set_ids * size + bins).ravel(),
            (rounds << 48 | hashes >> 16).ravel(),
        )
        has_empty_bins = (sketches == _EMPTY_BIN).any(axis=1)[set_ids]
        set_ids = set_ids[has_empty_bins]
        elements = elements[has_empty_bins]
        next_round = next_round + len(rounds)
    return sketches


def least_reachable(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


def _intersection_sizes(sets: Runs) -> np.ndarray:
    """Compute intersection sizes between different sets from the incidence matrix of their shared elements."""
    order = np.argsort(sets.values, kind="stable")
    elements = sets.values[order]
    n_sets = len(sets.sizes())
    is_boundary = np.ones(len(elements) + 1, bool)
    is_boundary[1:-1] = elements[1:] != elements[:-1]
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    rows = offsets_to_run_ids(sets.bounds)[order][is_shared]
    cols = np.cumsum(is_boundary[:-1][is_shared]) - 1
    sizes = np.zeros((n_sets, n_sets), np.int64)
    splits = np.flatnonzero(np.diff(cols // _COLUMN_BATCH_SIZE)) + 1
    for batch_rows, batch_cols in zip(
        np.split(rows, splits), np.split(cols % _COLUMN_BATCH_SIZE, splits), strict=True
    ):
        incidence = np.zeros((n_sets, batch_cols.max(initial=0) + 1), np.float32)
        incidence[batch_rows, batch_cols] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes

"""Running Karp-Rabin greedy string tiling (Wise, 1993) of two sequences of word hashes."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfwatch.llm.words import common_prefix_length, karp_rabin

INITIAL_SEARCH_LENGTH = 16
# Tiled words are overwritten with a per-sequence sentinel that matches nothing in the other sequence.
_PATTERN_MARK, _TEXT_MARK = 0, 1


class Tile(NamedTuple):
    """A run of words common to both sequences."""

    in_pattern: int
    in_text: int
    length: int


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest unmarked common run as a tile, down to ``min_match`` words.

    Ties are broken by earliest position in the pattern, then in the text.
    """
    pattern, text = np.pad(pattern, 1, constant_values=_PATTERN_MARK), np.pad(
        text, 1, constant_values=_TEXT_MARK
    )
    tiles, num_unmarked, search_length = (
        [],
        len(pattern) - 2,
        max(INITIAL_SEARCH_LENGTH, min_match),
    )
    while num_unmarked >= min_match:
        heap = sorted(
            (-length, i, j)
            for i, j, length in _find_maximal_matches(pattern, text, search_length)
        )
        while heap and num_unmarked >= search_length:
            neg_length, i, j = heapq.heappop(heap)
            pattern_span = pattern[i : i - neg_length]
            text_span = text[j : j - neg_length]
            if np.array_equal(pattern_span, text_span):
                tiles.append(Tile(i - 1, j - 1, len(pattern_span)))
                pattern_span[:], text_span[:] = _PATTERN_MARK, _TEXT_MARK
                num_unmarked -= len(pattern_span)
                continue
            submatches = np.flatnonzero(
                np.diff(pattern_span == text_span, prepend=False, append=False)
            ).reshape(-1, 2)
            for start, end in submatches.tolist():
                if end - start >= search_length:
                    heapq.heappush(heap, (start - end, i + start, j + start))
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return tiles


def _find_maximal_matches(
    pattern: np.ndarray, text: np.ndarray, search_length: int
) -> Iterator[Tile]:
    """Yield the unmarked common runs of at least ``search_length`` words that can't be extended."""
    pattern_hashes = karp_rabin(pattern, search_length)
    text_hashes = karp_rabin(text, search_length)
    hits = np.flatnonzero(np.isin(text_hashes, pattern_hashes))
    hit_hashes = text_hashes[hits]
    for pattern_pos in np.flatnonzero(np.isin(pattern_hashes, hit_hashes)).tolist():
        candidates = hits[hit_hashes == pattern_hashes[pattern_pos]]
        for text_pos in candidates[
            text[candidates - 1] != pattern[pattern_pos - 1]
        ].tolist():
            if (
                length := common_prefix_length(pattern[pattern_pos:], text[text_pos:])
            ) >= search_length:
                yield Tile(pattern_pos, text_pos, length)

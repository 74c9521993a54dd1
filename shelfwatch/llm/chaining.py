"""Collinear chaining of seed matches between two texts, and word-level alignment along the chains."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shelfwatch.llm.words import common_prefix_length

# Penalty for each word a chain skips in either text. Each matched word scores 1.
GAP_COST = 0.25
# An alignment is split at any gap in its chain that needs more edits than this.
MAX_GAP_EDITS = 16
# X-drop threshold: an extension stops once its score falls this many edits below the best so far.
DROP_EDITS = 4


class SeedFragment(NamedTuple):
    """Consecutive seeds on one diagonal, given as start offsets in the text and source and a length, in words."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """A word range in the text, the matching range in the source, and the number of word edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        """Sequence identity, defined as one minus the edits per word."""
        return (self.end - self.start - self.edits) / (self.end - self.start)


class FenwickTree:
    """A Fenwick tree for prefix maxima, with O(log n) updates and queries."""

    def __init__(self, size: int, min_entry: tuple) -> None:
        self._nodes = [min_entry] * (size + 1)

    def raise_to(self, position: int, entry: tuple) -> None:
        """Set the zero-based ``position`` to the maximum of its current value and ``entry``."""
        node = position + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], entry)
            node += node & -node

    def greatest_before(self, position: int) -> tuple:
        """Return the maximum entry strictly before ``position``."""
        best = self._nodes[0]
        while position:
            best = max(best, self._nodes[position])
            position &= position - 1
        return best


def chain_fragments(
    fragments: Sequence[SeedFragment], overlap: int = 0
) -> list[list[SeedFragment]]:
    """Group fragments into collinear chains, highest score first (Abouelhoda and Ohlebusch, 2005).

    A sweep over the text inserts each completed fragment into a Fenwick tree keyed by its source end.
    Adding the gap cost of its end to its score turns the best-predecessor search into a prefix-maximum
    query. Adjacent fragments in a chain may share ``overlap`` words, as seeds around an edit do.
    """
    ends = [
        (frag.start + frag.length - overlap, frag.source_start + frag.length - overlap)
        for frag in fragments
    ]
    source_ends = sorted(source_end for _, source_end in ends)
    events = [(end, False, i) for i, (end, _) in enumerate(ends)]
    events += [(frag.start, True, i) for i, frag in enumerate(fragments)]
    tree = FenwickTree(len(fragments), (-np.inf, -1))
    scores = {}
    predecessors = {}
    for position, is_start, i in sorted(events):
        if is_start:
            best_score, predecessor = tree.greatest_before(
                bisect_left(source_ends, fragments[i].source_start + 1)
            )
            gain = best_score - GAP_COST * (position + fragments[i].source_start)
            scores[i], predecessors[i] = fragments[i].length + max(gain, 0), (
                predecessor if gain > 0 else None
            )
        else:
            tree.raise_to(
                bisect_left(source_ends, ends[i][1]),
                (scores[i] + GAP_COST * sum(ends[i]), i),
            )

    chains = []
    for last in sorted(scores, key=scores.get, reverse=True):
        chain, current = [], last
        while current in predecessors:
            chain.append(fragments[current])
            current = predecessors.pop(current)
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    text: np.ndarray,
    source: np.ndarray,
    chain: Sequence[SeedFragment],
    min_identity: float,
) -> Iterator[Alignment]:
    """Align words along a chain, split it where the texts differ too much, and extend each segment at both ends."""
    segment = None
    for start, source_start, length in chain:
        if segment:
            overlap = max(segment.end - start, segment.source_end - source_start, 0)
            remainder = _align_diagonal(
                text, source, start + overlap, source_start + overlap, length - overlap
            )
            gap_edits = edit_distance(
                text[segment.end : remainder.start],
                source[segment.source_end : remainder.source_start],
            )
            merged = segment._replace(
                end=remainder.end,
                source_end=remainder.source_end,
                edits=segment.edits + gap_edits + remainder.edits,
            )
            if gap_edits <= MAX_GAP_EDITS and merged.identity >= min_identity:
                segment = merged
                continue
            yield _extend_alignment(text, source, segment, min_identity)
        segment = _align_diagonal(text, source, start, source_start, length)
    yield _extend_alignment(text, source, segment, min_identity)


def find_longest_alignment(
    text: np.ndarray,
    source: np.ndarray,
    fragment: SeedFragment,
    min_identity: float,
    max_edits: int,
) -> Alignment | None:
    """Return the longest alignment through a fragment that meets ``min_identity``, with up to ``max_edits`` per side.

    Unlike in ``align_chain``, matches on one side can offset edits on the other.
    """
    start, end, source_start, source_end, edits = _align_diagonal(
        text, source, *fragment
    )
    right_extensions = _ends(text[end:], source[source_end:], max_edits)
    candidates = (
        Alignment(
            start - left,
            end + right,
            source_start - source_left,
            source_end + source_right,
            left_edits + edits + right_edits,
        )
        for left, source_left, left_edits in _ends(
            text[:start][::-1], source[:source_start][::-1], max_edits
        )
        for right, source_right, right_edits in right_extensions
    )
    valid_alignments = (
        alignment for alignment in candidates if alignment.identity >= min_identity
    )
    return max(
        valid_alignments,
        key=lambda alignment: (alignment.end - alignment.start, -alignment.edits),
        default=None,
    )


def edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int = MAX_GAP_EDITS
) -> int:
    """Return the word-level Levenshtein distance, capped at ``max_edits + 1`` (Ukkonen, 1985)."""
    wavefront = {0: common_prefix_length(left, right)}
    for edits in range(max_edits + 1):
        if wavefront.get(len(right) - len(left)) == len(left):
            return edits
        wavefront = _advance_wavefront(left, right, wavefront)
    return max_edits + 1


def _align_diagonal(
    text: np.ndarray, source: np.ndarray, start: int, source_start: int, length: int
) -> Alignment:
    edits = np.count_nonzero(
        text[start : start + length] != source[source_start : source_start + length]
    )
    return Alignment(start, start + length, source_start, source_start + length, edits)


def _extend_alignment(
    text: np.ndarray, source: np.ndarray, segment: Alignment, min_identity: float
) -> Alignment:
    left, source_left, left_edits = _find_best_extension(
        text[: segment.start][::-1], source[: segment.source_start][::-1], min_identity
    )
    right, source_right, right_edits = _find_best_extension(
        text[segment.end :], source[segment.source_end :], min_identity
    )
    return Alignment(
        segment.start - left,
        segment.end + right,
        segment.source_start - source_left,
        segment.source_end + source_right,
        left_edits + segment.edits + right_edits,
    )


def _find_best_extension(
    left: np.ndarray, right: np.ndarray, min_identity: float
) -> tuple[int, int, int]:
    """Return the prefix lengths and edit count that maximise the unused edit budget under ``min_identity``."""
    wavefront, edits, best, best_score = (
        {0: common_prefix_length(left, right)},
        0,
        (0, 0, 0),
        0.0,
    )
    while wavefront:
        scores = {
            diagonal: (1 - min_identity) * offset - edits
            for diagonal, offset in wavefront.items()
        }
        diagonal = max(scores, key=scores.get)
        if scores[diagonal] > best_score:
            best, best_score = (
                wavefront[diagonal],
                wavefront[diagonal] + diagonal,
                edits,
            ), scores[diagonal]
        active = {
            diagonal: offset
            for diagonal, offset in wavefront.items()
            if scores[diagonal] > best_score - DROP_EDITS
        }
        wavefront, edits = _advance_wavefront(left, right, active), edits + 1
    return best


def _ends(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> list[tuple[int, int, int]]:
    """Return the prefix lengths and edit count of each alignment endpoint where no suffix is mostly edits."""
    wavefront, endpoints, best_score = {0: common_prefix_length(left, right)}, [], 0
    for edits in range(max_edits + 1):
        diagonal = max(wavefront, key=lambda k: (wavefront[k], -abs(k)))
        if wavefront[diagonal] - 2 * edits >= best_score:
            best_score = wavefront[diagonal] - 2 * edits
            endpoints.append(
                (wavefront[diagonal], wavefront[diagonal] + diagonal, edits)
            )
        if edits == max_edits or not (
            wavefront := _advance_wavefront(left, right, wavefront)
        ):
            break
    return endpoints


def _advance_wavefront(
    left: np.ndarray, right: np.ndarray, wavefront: dict[int, int]
) -> dict[int, int]:
    """Advance the wavefront, which maps each diagonal to its furthest offset in ``left``, by one edit."""
    next_wavefront = {}
    n_left = len(left)
    n_right = len(right)
    for diagonal, offset in wavefront.items():
        for next_diagonal, next_offset in (
            (diagonal, offset + 1),
            (diagonal - 1, offset + 1),
            (diagonal + 1, offset),
        ):
            if (
                next_wavefront.get(next_diagonal, -1) < next_offset <= n_left
                and next_offset + next_diagonal <= n_right
            ):
                next_wavefront[next_diagonal] = next_offset
    for diagonal, next_offset in next_wavefront.items():
        if (
            next_offset < n_left
            and next_offset + diagonal < n_right
            and left[next_offset] == right[next_offset + diagonal]
        ):
            next_wavefront[diagonal] += common_prefix_length(
                left[next_offset:], right[next_offset + diagonal :]
            )
    return next_wavefront

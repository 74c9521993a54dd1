"""Find an earlier occurrence of a seed whose context aligns with a given occurrence's to form a matching passage.

Occurrences are compared in tiles of bounded size, using 16-bit hashes of the words around the seed instead
of the full texts. An edit changes at most two bigrams, so at least one of any ``2 * max_edits + 1`` bigrams
in a passage also occurs in its source. Looking up only the rarest avoids comparing all occurrences of a
frequent line. Runs of a repeated word have no rare bigrams, so they are filtered by the words that end the run.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    CACHED_SLICE_BYTES,
    Columns,
    arrow_schema,
    split_by_size,
    map_slices,
)
from shelfwatch.llm.words import (
    GOLDEN_RATIO_64,
    alphanumeric,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

# A seed's occurrences are hashed into blocks of about this many rows. Each pair of blocks forms a tile.
BLOCK_ROWS = 2**14
# Approximate number of rows, or row pairs, per vectorised step.
STEP_ROWS = 2**12
# Chunk size for steps that make many passes over their rows, small enough to fit in the CPU cache.
CACHED_ROWS = 2**9

_HOLDER = (
    "seed bigint, count bigint, doc_id bigint, position int, open boolean, words binary"
)
_MATCH = "doc_id bigint, position int, source_doc_id bigint, source_position int"


@dataclass(frozen=True)
class _SeedBarriers:
    """Prefilter based on the ``run`` of a seed's first word on each side, and the barrier words after that run.

    An alignment cannot cross a barrier or end inside it without matching one of its words. ``wall`` stores
    two 64-bit sketches of the barrier, and ``held`` two of the whole side. Without such a match, an alignment
    extends into the query's run by at most the candidate's ``supply``, and both sides must sum to ``needed``.
    """

    wall: np.ndarray
    held: np.ndarray
    run: np.ndarray
    supply: np.ndarray
    needed: int

    def leave_room(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask over pairs of row indices that is false only where the rows cannot form a passage."""
        overlap = (
            self.wall.take(queries, axis=0) & self.held.take(candidates, axis=0)
        ) != 0
        may_cross = (overlap[:, 0, 0] & overlap[:, 1, 0]) | (
            overlap[:, 0, 1] & overlap[:, 1, 1]
        )
        max_extension = np.minimum(
            self.run.take(queries, axis=0), self.supply.take(candidates, axis=0)
        )
        return may_cross | (max_extension[:, 0] + max_extension[:, 1] >= self.needed)


@dataclass(frozen=True)
class ContextMatcher:
    """Finds passages of ``min_words`` words with at most ``max_edits`` edits around a seed of ``seed_words`` words."""

    min_words: int
    min_identity: float
    max_edits: int
    seed_words: int

    @property
    def reach(self) -> int:
        """The number of context words kept on each side of a seed."""
        return self.min_words - self.seed_words + self.max_edits

    def holders(self, batch: pa.RecordBatch) -> Columns:
        """Return one row per seed occurrence with its context hashes, zero-padded beyond the ends of the text."""
        hashes = split_words(batch["text"].to_pylist(), alphanumeric).hashes
        seeds = batch["seeds"].flatten()
        doc_rows = np.repeat(np.arange(len(batch)), batch["seeds"].value_lengths())
        sizes = hashes.sizes()
        width = 2 * self.reach + self.seed_words
        starts = hashes.bounds[:-1] + self.reach * np.arange(len(batch))
        padded = np.zeros(len(hashes.values) + self.reach * (len(batch) + 1), np.uint16)
        padded[concat_ranges(starts + self.reach, sizes)] = np.maximum(
            hashes.values >> 48, 1
        )
        contexts = sliding_window_view(padded, width)[
            starts[doc_rows] + seeds.field("position").to_numpy()
        ]
        return {name: seeds.field(name) for name in ("seed", "count", "position")} | {
            "doc_id": batch["doc_id"].take(doc_rows),
            "open": seeds.field("open").to_numpy(zero_copy_only=False)
            & (sizes[doc_rows] >= self.min_words),
            "words": [context.tobytes() for context in contexts],
        }

    def search(self, tiles: pa.Table) -> Columns:
        """Find matches within complete tiles, dropping non-open rows that duplicate an earlier row's context.

        Two rows inside runs of a repeated word have the same alignment as their predecessors, so they only
        need comparing if the search for an earlier row in the run stopped at a match.
        """
        tile, doc, position, is_open = (
            tiles[name].to_numpy() for name in ("tile", "doc_id", "position", "open")
        )
        in_run = np.append(
            False, (np.diff(tile) == 0) & (np.diff(doc) == 0) & (np.diff(position) == 1)
        )
        after_open, run_id = in_run & np.roll(is_open, 1), np.cumsum(~in_run)
        contexts = tiles["words"].to_pylist()
        first_seen = {}
        keys = enumerate(zip(tile.tolist(), contexts, strict=True))
        deduped_rows = np.flatnonzero(
            is_open | [first_seen.setdefault(key, row) == row for row, key in keys]
        )
        tile, doc, position, is_open, in_run, after_open, run_id = (
            column[deduped_rows]
            for column in (tile, doc, position, is_open, in_run, after_open, run_id)
        )
        words = np.frombuffer(
            b"".join(contexts[row] for row in deduped_rows), np.uint16
        ).reshape(len(deduped_rows), -1)

        lookups = self._lookups(tile, words, is_open)
        barriers = self._walls(words)
        source = self._sources(
            tile,
            doc,
            words,
            barriers,
            _use_scans_if_cheaper(lookups, tile, after_open, ~in_run),
            is_open,
        )
        if (
            retry := is_open
            & after_open
            & (source < 0)
            & np.isin(run_id, run_id[source >= 0])
        ).any():
            source[retry] = self._sources(tile, doc, words, barriers, lookups, retry)[
                retry
            ]
        matched_rows = np.flatnonzero(source >= 0)
        return {
            "doc_id": doc[matched_rows],
            "position": position[matched_rows],
            "source_doc_id": doc[source[matched_rows]],
            "source_position": position[source[matched_rows]],
        }

    def _sources(
        self,
        tile: np.ndarray,
        doc: np.ndarray,
        words: np.ndarray,
        barriers: _SeedBarriers,
        lookups: tuple[np.ndarray, ...],
        is_open: np.ndarray,
    ) -> np.ndarray:
        """Return a matching source row for each open row, or -1. Candidates are checked in growing batches."""
        postings, lookup_rows, starts, counts = _use_scans_if_cheaper(
            lookups, tile, is_open, np.ones(len(tile), bool)
        )
        lookup_rows, starts, counts = (
            array[is_open[lookup_rows]] for array in (lookup_rows, starts, counts)
        )
        source, batch_size = np.full(len(words), -1), 1

        def iter_pairs(
            lookup_rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
        ) -> Iterator[np.ndarray]:
            for low, high in split_by_size(sizes, STEP_ROWS):
                queries = np.repeat(lookup_rows[low:high], sizes[low:high])
                candidates = postings[concat_ranges(starts[low:high], sizes[low:high])]
                feasible = np.flatnonzero(barriers.leave_room(queries, candidates))
                queries = queries[feasible]
                candidates = candidates[feasible]
                valid = (
                    (source[queries] < 0)
                    & (tile[candidates] == tile[queries])
                    & (doc[candidates] < doc[queries])
                )
                pairs = np.sort(queries[valid] * len(words) + candidates[valid])
                yield pairs[pairs != np.append(-1, pairs[:-1])]

        while len(lookup_rows):
            sizes = np.minimum(counts, batch_size)
            for pairs in _rechunk(
                iter_pairs(lookup_rows, starts, sizes), STEP_ROWS // 2
            ):
                queries, candidates = np.divmod(
                    pairs[source[pairs // len(words)] < 0], len(words)
                )
                is_match = self._may_fit(words[queries], words[candidates])
                if is_match.any():
                    is_match[is_match] = self._fits(
                        words[queries[is_match]], words[candidates[is_match]]
                    )
                    rows, first_match = np.unique(queries[is_match], return_index=True)
                    source[rows] = candidates[is_match][first_match]
            pending = (counts > sizes) & (source[lookup_rows] < 0)
            lookup_rows, starts, counts = (
                lookup_rows[pending],
                (starts + sizes)[pending],
                (counts - sizes)[pending],
            )
            batch_size = min(8 * batch_size, STEP_ROWS)
        return source

    def _walls(self, words: np.ndarray) -> _SeedBarriers:
        """Build barriers of ``max_edits + 1`` words. After a run ends, each copy of its word offsets one edit."""
        barrier_bits, side_bits = np.empty((2, len(words), 2, 2), np.uint64)
        run_lengths, word_counts = np.empty((2, len(words), 2), np.int32)
        for start in range(0, len(words), CACHED_ROWS):
            rows = slice(start, start + CACHED_ROWS)
            sides = self._sides(words[rows])
            is_seed_word = sides == words[rows, self.reach, None, None]
            in_run = np.logical_and.accumulate(is_seed_word, axis=2)
            run_lengths[rows], word_counts[rows] = (
                mask.sum(axis=2, dtype=np.int32) for mask in (in_run, is_seed_word)
            )
            in_barrier = ~in_run
            in_barrier[:, :, self.max_edits + 1 :] &= in_run[
                :, :, : -self.max_edits - 1
            ]
            for n in range(2):
                bits = (sides != 0).astype(np.uint64) << (sides >> 8 * n & 63)
                barrier_bits[rows, n], side_bits[rows, n] = (
                    np.bitwise_or.reduce(x, axis=2) for x in (bits * in_barrier, bits)
                )
        return _SeedBarriers(
            barrier_bits,
            side_bits,
            run_lengths,
            2 * word_counts - run_lengths,
            self.min_words - self.seed_words,
        )

    def _sides(self, words: np.ndarray) -> np.ndarray:
        """Return each row's left and right context, both ordered from the seed outwards."""
        return np.stack(
            [words[:, : self.reach][:, ::-1], words[:, self.reach + self.seed_words :]],
            axis=1,
        )

    def _lookups(
        self, tile: np.ndarray, words: np.ndarray, is_open: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Select rare bigrams to look up. Return the postings and each lookup's row, postings offset and length."""
        width = words.shape[1] - 1
        postings, starts, prior_counts = _build_pair_index(tile, words, self.reach)
        inner = slice(self.max_edits, width - self.max_edits)
        span = self.min_words - 1
        lookup_mask = np.zeros(prior_counts.shape, bool)
        for rows in np.array_split(
            np.flatnonzero(is_open), len(words) // STEP_ROWS + 1
        ):
            counts, max_count = prior_counts[rows, inner], 0
            selected = counts == 0
            while len(rows) and max_count < prior_counts.size:
                uncovered = _window_sums(selected, span) <= 2 * self.max_edits
                pending = uncovered.any(axis=1)
                max_count = 2 * max_count + 1
                rows = rows[pending]
                counts = counts[pending]
                selected = selected[pending]
                in_uncovered = (
                    _window_sums(
                        np.pad(uncovered[pending], ((0, 0), (span - 1, span - 1))), span
                    )
                    > 0
                )
                selected |= in_uncovered & (counts <= max_count)
                lookup_mask[rows, inner] = selected & (counts > 0)
        return (
            postings,
            np.flatnonzero(lookup_mask) // width,
            starts[lookup_mask],
            prior_counts[lookup_mask].astype(np.int64),
        )

    def _may_fit(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Prefilter pairs, counting a word as matched if the candidate has it within ``max_edits`` positions."""
        padded = np.pad(candidates.ravel(), self.max_edits)
        matched = np.zeros(queries.size, bool)
        for shift in range(2 * self.max_edits + 1):
            matched |= queries.ravel() == padded[shift : shift + queries.size]
        matched = matched.reshape(queries.shape) & (queries != 0)
        min_matches = self.min_words - self.max_edits
        feasible = matched.sum(axis=1, dtype=np.int32) >= min_matches
        # The seed's first word may fill a whole run, so cap its matches at its count in the candidate.
        hits = matched[feasible]
        seed_word = queries[feasible, self.reach, None]
        max_hits = (candidates[feasible] == seed_word).sum(
            axis=1, dtype=np.int16, keepdims=True
        )
        excess = np.maximum(
            _window_sums(hits & (queries[feasible] == seed_word), self.min_words)
            - max_hits,
            0,
        )
        feasible[feasible] = (_window_sums(hits, self.min_words) - excess).max(
            axis=1
        ) >= min_matches
        length = 0
        for side in (
            matched[feasible, self.reach :],
            matched[feasible, self.reach :: -1],
        ):
            length += side.shape[1] - np.cumsum(2 * side - 1, axis=1)[:, ::-1].argmax(
                axis=1
            )
        feasible[feasible] = length > self.min_words
        return feasible

    def _fits(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Check, for a batch of row pairs, whether ``chaining.find_longest_alignment`` would find a passage."""
        ends = self._ends(
            *(
                self._sides(x).reshape(2 * len(x), self.reach)
                for x in (queries, candidates)
            )
        )
        longest = np.fmax.reduce(ends, axis=0)
        is_match = longest[0::2] + self.seed_words + longest[1::2] >= self.min_words
        left = ends.T[0::2][is_match]
        right = ends.T[1::2][is_match]
        length = left[:, :, None] + self.seed_words + right[:, None, :]
        edits = np.arange(self.max_edits + 1)
        identity = (length - edits - edits[:, None]) / length
        is_match[is_match] = (
            (length >= self.min_words) & (identity >= self.min_identity)
        ).any(axis=(1, 2))
        return is_match

    def _ends(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the alignment length in words for each edit count and pair, or NaN if it has no valid end.

        A diagonal that has advanced n words has its lowest n + 1 bits set. Bitwise OR then gives the
        further of two diagonals, and adding one carries through all the matching words that follow.
        """
        match_bits = self._equal_words(queries, candidates)
        middle = self.max_edits + 1
        wavefront = np.zeros((2 * middle + 1, *match_bits.shape[1:]), np.uint64)
        furthest = []
        for edits in range(self.max_edits + 1):
            low, high = middle - edits, middle + edits + 1
            advancing = wavefront[low:high] | wavefront[low + 1 : high + 1]
            reached = (
                advancing << 1
                | wavefront[low - 1 : high - 1]
                | match_bits[low - 1 : high - 1]
            )
            reached[:, 0] |= 1
            for limb in range(1, match_bits.shape[1]):
                reached[:, limb] |= advancing[:, limb - 1] >> 63
                reached[:, limb] *= ~reached[:, limb - 1] == 0
            wavefront[low:high] = reached & ~(reached + 1)
            furthest.append(np.bitwise_or.reduce(wavefront[low:high], axis=0))
        furthest = np.array(furthest)
        lengths = np.frexp(furthest ^ furthest >> 1)[1].sum(axis=1) - 1
        scores = lengths - 2 * np.arange(self.max_edits + 1)[:, None]
        return np.where(scores == np.maximum.accumulate(scores), lengths, np.nan)

    def _equal_words(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return bitmasks indexed by diagonal, 64-bit limb and pair, with bit n + 1 set if query word n matches."""
        shifts = np.arange(-self.max_edits, self.max_edits + 1)
        width = 64 * (self.reach // 64 + 1)
        padded = np.zeros((2, len(queries) + 2, width), np.uint16)
        padded[0, 1:-1, 1 : self.reach + 1], padded[1, 1:-1, 1 : self.reach + 1] = (
            queries,
            candidates,
        )
        queries, candidates = padded[0, 1:-1].ravel(), padded[1].ravel()

        def pack(flags: np.ndarray) -> np.ndarray:
            return (
                np.packbits(flags, bitorder="little")
                .view("<u8")
                .reshape(-1, width // 64)
            )

        equal = np.array(
            [
                pack(queries == candidates[width + shift :][: len(queries)]).T
                for shift in shifts.tolist()
            ]
        )
        return (
            equal
            & pack(queries != 0).T
            & pack(np.arange(width) + shifts[:, None] <= self.reach)[:, :, None]
        )


def find_context_matches(texts: DataFrame, matcher: ContextMatcher) -> DataFrame:
    """For each ``open`` seed, return one matching occurrence in an earlier document per tile that has one.

    Each text has a ``doc_id`` and ``seeds``: the ``seed``, its ``count`` in all texts, ``position`` and ``open``.
    """
    num_blocks = F.ceil(F.col("count") / BLOCK_ROWS)
    block_id = F.pmod(F.xxhash64("doc_id", F.shiftright("position", 10)), num_blocks)
    other_blocks = F.filter(
        F.sequence(F.lit(0), num_blocks - 1),
        lambda other: (other != block_id) | (num_blocks == 1),
    )
    tile = F.xxhash64("seed", F.least(block_id, "other"), F.greatest(block_id, "other"))
    schema = arrow_schema(_MATCH)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(matcher.search(tiles), schema=schema)
            for tiles in _rebatch_by_tile(batches)
        )

    return (
        map_slices(texts, matcher.holders, _HOLDER, CACHED_SLICE_BYTES)
        .withColumn("other", F.explode(other_blocks))
        .select(tile.alias("tile"), "doc_id", "position", "open", "words")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id", "position")
        .mapInArrow(search_partition, _MATCH)
        .distinct()
    )


def _use_scans_if_cheaper(
    lookups: tuple[np.ndarray, ...],
    tile: np.ndarray,
    rows: np.ndarray,
    is_candidate: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """For each of ``rows``, replace its lookups with a scan of its tile's earlier candidates if that is cheaper."""
    postings, lookup_rows, starts, counts = lookups
    prior_counts = np.cumsum(is_candidate) - is_candidate
    tile_starts = prior_counts[np.searchsorted(tile, tile)]
    use_scan = rows & (
        np.bincount(lookup_rows, counts, len(tile)) > prior_counts - tile_starts
    )
    use_index = ~use_scan[lookup_rows]
    return (
        np.append(postings, np.flatnonzero(is_candidate).astype(postings.dtype)),
        np.append(lookup_rows[use_index], np.flatnonzero(use_scan)),
        np.append(starts[use_index], len(postings) + tile_starts[use_scan]),
        np.append(counts[use_index], (prior_counts - tile_starts)[use_scan]),
    )


def _build_pair_index(
    tile: np.ndarray, words: np.ndarray, middle: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index of bigrams, keyed by tile, side of the seed and words.

    Returns the postings (row indices) and, for each bigram, its posting list's offset and the number of earlier
    entries in it. Bigrams beyond the ends of a text match nothing. Hash collisions only cost extra comparisons.
    """
    width = words.shape[1] - 1
    sizes = np.unique(tile, return_counts=True)[1]
    postings, starts, prior_counts = (
        np.zeros((len(words), width), np.int32) for _ in range(3)
    )
    for start, end in lengths_to_offsets(sizes)[
        list(split_by_size(sizes, CACHED_ROWS))
    ].tolist():
        keys = words[start:end, :-1].astype(np.uint64) << 16
        keys |= words[start:end, 1:]
        keys[:, middle:] |= 1 << 32
        keys ^= tile[start:end, None].view(np.uint64)
        keys *= GOLDEN_RATIO_64
        keys, index_mask = keys.ravel(), np.uint64((1 << keys.size.bit_length()) - 1)
        keys &= ~index_mask
        keys |= np.arange(len(keys), dtype=np.uint32)
        keys.sort()
        order = keys.astype(np.int32) & int(index_mask)
        keys &= ~index_mask
        duplicates = np.flatnonzero(keys[1:] == keys[:-1]).astype(np.int32) + 1
        group_starts = np.maximum.accumulate(
            (duplicates - 1) * (np.diff(duplicates, prepend=np.int32(-1)) > 1)
        )
        postings[start:end], positions = order.reshape(
            -1, width
        ) // width + start, order[duplicates].astype(np.intp)
        starts[start:end].ravel()[positions] = group_starts + start * width
        prior_counts[start:end].ravel()[positions] = duplicates - group_starts
    prior_counts *= (words[:, :-1] != 0) & (words[:, 1:] != 0)
    return postings.ravel(), starts, prior_counts


def _window_sums(flags: np.ndarray, width: int) -> np.ndarray:
    """Compute rolling sums of ``width`` flags along each row by repeatedly doubling the window size."""
    values = np.zeros(flags.size + width - 1, np.min_scalar_type(width))
    values[: flags.size] = flags.ravel()
    sums, window_size = values, 1
    for bit in f"{width:b}"[1:]:
        sums = sums[:-window_size] + sums[window_size:]
        window_size = 2 * window_size
        if bit == "1":
            sums = sums[:-1] + values[window_size:]
            window_size = window_size + 1
    return sums.reshape(flags.shape)[:, : flags.shape[1] - width + 1]


def _rechunk(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Regroup integer arrays into chunks of ``size``, preserving order. The last chunk may be shorter."""
    buffer = np.empty(0, np.int64)
    for chunk in chunks:
        buffer = np.append(buffer, chunk)
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if len(buffer):
        yield buffer


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``tile`` so that no tile is split across tables."""
    buffer = []
    for batch in filter(len, batches):
        tile = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile, tile[-1]))
        if last_tile_start or (buffer and buffer[-1]["tile"][-1].as_py() != tile[-1]):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_tile_start)])
            buffer = []
        buffer.append(batch.slice(last_tile_start))
    if buffer:
        yield pa.Table.from_batches(buffer)

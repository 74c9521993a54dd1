"""Find passages that repeat an earlier document, verbatim or with edits, using seed-chain-align.

Each seed, the minimizer of a window of word k-mers, is joined to the first document that contains it,
so a passage in n documents produces n matches rather than n squared. Consecutive matches are chained
and aligned. Seeds can point to documents that contain only small parts of a passage, so uncovered
regions are searched again with passage-length seeds. Each seed that is still uncovered is then
compared with its earlier occurrences until one yields a passage or none remain.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.chaining import (
    Alignment,
    SeedFragment,
    align_chain,
    chain_fragments,
    find_longest_alignment,
)
from shelfwatch.llm.frames import (
    CACHED_SLICE_BYTES,
    Columns,
    broadcast_if_small,
    map_slices,
    deduplicate_by_key,
    pack_rows,
    replace_spans,
)
from shelfwatch.llm.seeds import (
    find_candidate_occurrences,
    seed_rows,
    seed_schema,
    compute_seeds,
)
from shelfwatch.llm.shared_seeds import pack_seeds, find_shared_seeds, unpack_seeds
from shelfwatch.llm.surroundings import ContextMatcher, find_context_matches
from shelfwatch.llm.words import (
    Runs,
    alphanumeric,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from shelfwatch.operators.keyed import salted_join
from shelfwatch.runtime import Stager, releasing_shuffles, stage, stages

_PASSAGE_FIELDS = {
    "doc_id": "bigint",
    "source_doc_id": "bigint",
    "start": "int",
    "end": "int",
    "source_start": "int",
    "source_end": "int",
    "first_word": "int",
    "n_words": "int",
    "identity": "double",
}
_FRAGMENT_SCHEMA = """doc_id bigint, source_doc_id bigint, start int, source_start int, end int, length int,
    stretch_start int, stretch_end int"""
_MARKED_SEED_SCHEMA = (
    "doc_id bigint, seed bigint, count bigint, position int, open boolean"
)
# Packed seeds need little extra memory during processing, so their slices can be larger than text slices.
_SEED_SLICE_BYTES = 2**22


@dataclass(frozen=True)
class PassageConfig:
    """Settings for finding passages of at least ``min_words`` words and at most ``1 - min_identity`` edits per word.

    Seeds are ``seed_words`` long, and one is selected from every ``window`` consecutive seeds. They
    must fit between edits: longer or fewer seeds are cheaper, but only suit a higher identity threshold.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    window: int = 4

    def __post_init__(self) -> None:
        if (
            not 0
            < self.seed_words
            <= self.seed_words + self.window - 1
            <= self.min_words
        ):
            raise ValueError(
                "a passage must be long enough to hold a whole window of seeds"
            )

    @property
    def max_edits(self) -> int:
        """The edit budget for ``min_words`` around a seed, with slack since edits may cluster in a longer passage."""
        edit_rate = 1 - self.min_identity
        return int(self.min_words * edit_rate * (1 + edit_rate) + 1e-9)


def find_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage of ``doc_id`` that repeats ``source_doc_id``, a document with a lower id.

    ``start``, ``end``, ``source_start`` and ``source_end`` are character offsets. ``first_word``,
    ``n_words`` and ``identity`` are word-based and ignore case and punctuation. Every word of a verbatim
    repeat of at least ``min_words`` is covered; edited repeats are searched for from each intact seed.
    Nested passages are dropped, and identical spans are deduplicated by highest identity, then lowest source id.

    Null and short texts have no passages, and repeats within one document are ignored. Rows that
    share an id are deduplicated to the minimum text, and rows with a null id are dropped.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    with releasing_shuffles(docs.sparkSession), stages() as materialize:
        shared_seeds = materialize(_shared_minimizers(texts, config))
        fragments = materialize(
            _build_fragments(shared_seeds, config.seed_words, config)
        )
        passages = materialize(
            _align_fragments(
                fragments.where("promising"), texts, config.seed_words, config
            )
        )

        uncovered = materialize(
            _find_uncovered_windows(fragments, passages, texts, config)
        )
        if not uncovered.isEmpty():
            occurrences = find_candidate_occurrences(
                texts, "doc_id", uncovered, config.min_words
            )
            matches = materialize(
                pack_seeds(_with_first_occurrence(uncovered, occurrences, materialize))
            )
            exact_fragments = materialize(
                _build_fragments(matches, config.min_words, config)
            )
            passages = passages.union(
                materialize(
                    _align_fragments(exact_fragments, texts, config.min_words, config)
                )
            )

        extra_fragments = materialize(
            _find_additional_fragments(
                shared_seeds, passages, texts, config, materialize
            )
        )
        passages = passages.union(
            _align_fragments(extra_fragments, texts, config.seed_words, config)
        )

        doc_window = Window.partitionBy("doc_id").orderBy(
            "start", F.desc("end"), F.desc("identity"), "source_doc_id"
        )
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return stage(
            passages.withColumn("reach", prev_max_end)
            .where("reach IS NULL OR reach < end")
            .drop("reach")
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove repeated passages from the documents, leaving only the first occurrence of each."""
    span = F.struct("start", "end", F.lit("").alias("replacement"))
    spans = passages.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    return replace_spans(
        pack_rows(docs, doc_id=F.col("doc_id")).join(spans, "doc_id", "left"),
        F.col("spans"),
    )


def find_minimizers(seeds: Runs, window: int) -> np.ndarray:
    """Return the indexes of seeds that are the minimum of some ``window`` consecutive seeds in their text."""
    padding = np.zeros(window - 1, np.uint64)
    window_minima = _sliding_reduce(
        np.minimum, np.append(seeds.values, padding), window
    )
    n_partial_windows = np.minimum(seeds.sizes(), window - 1)
    window_minima[
        concat_ranges(seeds.bounds[1:] - n_partial_windows, n_partial_windows)
    ] = 0
    return np.flatnonzero(
        _sliding_reduce(np.maximum, np.append(padding, window_minima), window)
        == seeds.values
    )


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    window: int,
) -> np.ndarray:
    width = 1
    while step := min(width, window - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _shared_minimizers(texts: DataFrame, config: PassageConfig) -> DataFrame:
    def extract_minimizers(batch: pa.RecordBatch) -> Columns:
        seeds = compute_seeds(batch["text"], config.seed_words)
        return seed_rows(
            batch["doc_id"], "doc_id", seeds, find_minimizers(seeds, config.window)
        )

    return find_shared_seeds(texts, extract_minimizers)


def _with_first_occurrence(
    seeds: DataFrame, occurrences: DataFrame, materialize: Stager
) -> DataFrame:
    """Keep the ``seeds`` that appear more than once in ``occurrences``, adding their ``count`` and first occurrence."""
    first_occurrences = materialize(
        occurrences.groupBy("seed")
        .agg(
            F.min(F.struct("doc_id", "position")).alias("first"),
            F.count("*").alias("count"),
        )
        .where("count > 1")
        .selectExpr(
            "seed",
            "first.doc_id AS source_doc_id",
            "first.position AS source_position",
            "count",
        )
    )
    return salted_join(seeds, first_occurrences, "seed", counts=first_occurrences)


def _build_fragments(
    matches: DataFrame, seed_words: int, config: PassageConfig
) -> DataFrame:
    """Merge consecutive matches on a diagonal into fragments, each with the bounds of its contiguous *stretch* of matches.

    In repetitive text such as "la la la", every seed points to the same source position. Aligning one
    such match extends through the following ones, so one fragment per ``min_words`` is enough.

    A document pair is ``promising``, and worth fetching in full, if enough nearby words match to form
    a passage. Seeds of other pairs are left to ``_find_additional_fragments``, which is cheaper for them.
    """

    def merge_matches(batch: pa.RecordBatch) -> Columns:
        seeds, _ = unpack_seeds(batch)
        is_repeat = seeds["source_doc_id"] < seeds["doc_id"]
        doc_id, position, source_doc_id, source_position = (
            seeds[name][is_repeat]
            for name in ("doc_id", "position", "source_doc_id", "source_position")
        )
        step = position - np.roll(position, 1)
        source_step = source_position - np.roll(source_position, 1)
        in_window = (
            (doc_id == np.roll(doc_id, 1)) & (step > 0) & (step <= config.window)
        )
        is_adjacent = in_window & (source_doc_id == np.roll(source_doc_id, 1))
        is_redundant = (
            is_adjacent & (source_step == 0) & (step <= position % config.min_words)
        )
        on_diagonal = is_adjacent & (source_step == step) & ~np.roll(is_redundant, 1)
        fragment_starts = np.flatnonzero(~(is_redundant | on_diagonal))
        stretch_starts = np.flatnonzero(~in_window)
        stretch_idx = np.cumsum(~in_window[fragment_starts]) - 1
        return {
            "doc_id": doc_id[fragment_starts],
            "source_doc_id": source_doc_id[fragment_starts],
            "start": position[fragment_starts],
            "source_start": source_position[fragment_starts],
            "end": np.maximum.reduceat(
                np.where(is_redundant, 0, position), fragment_starts
            )
            + seed_words,
            "length": np.maximum.reduceat(position, fragment_starts)
            + seed_words
            - position[fragment_starts],
            "stretch_start": position[stretch_starts][stretch_idx],
            "stretch_end": np.maximum.reduceat(position, stretch_starts)[stretch_idx]
            + seed_words,
        }

    pair_window = Window.partitionBy("doc_id", "source_doc_id")
    lookahead_window = pair_window.orderBy("start").rangeBetween(
        0, 2 * config.min_words
    )
    return (
        map_slices(matches, merge_matches, _FRAGMENT_SCHEMA, _SEED_SLICE_BYTES)
        .withColumn("matched", F.sum("length").over(lookahead_window))
        .withColumn(
            "promising",
            F.max("matched").over(pair_window) >= config.min_words - config.max_edits,
        )
        .where(
            f"promising OR stretch_end - stretch_start >= {config.min_words - 2 * (config.window - 1)}"
        )
    )


def _align_fragments(
    fragments: DataFrame, texts: DataFrame, seed_words: int, config: PassageConfig
) -> DataFrame:
    """Join both texts to each document pair's fragments and align them into passages."""

    def align_batch(batch: pa.RecordBatch) -> Columns:
        words, source_words = (
            split_words(batch[name].to_pylist(), alphanumeric)
            for name in ("text", "source_text")
        )
        rows = []
        for i, pair in enumerate(
            batch.select(["doc_id", "source_doc_id", "fragments"]).to_pylist()
        ):
            pair_fragments = [SeedFragment(**fields) for fields in pair["fragments"]]
            for alignment in _find_alignments(
                words.hashes.of(i),
                source_words.hashes.of(i),
                pair_fragments,
                seed_words,
                config,
            ):
                span = words.characters(i, alignment.start, alignment.end)
                source_span = source_words.characters(
                    i, alignment.source_start, alignment.source_end
                )
                word_stats = (
                    alignment.start,
                    alignment.end - alignment.start,
                    alignment.identity,
                )
                rows.append(
                    (
                        pair["doc_id"],
                        pair["source_doc_id"],
                        *span,
                        *source_span,
                        *word_stats,
                    )
                )
        return {
            name: [row[col_idx] for row in rows]
            for col_idx, name in enumerate(_PASSAGE_FIELDS)
        }

    fragment = F.struct(
        "start", "source_start", (F.col("end") - F.col("start")).alias("length")
    )
    pairs = fragments.groupBy("doc_id", "source_doc_id").agg(
        F.sort_array(F.collect_list(fragment)).alias("fragments")
    )
    pairs_with_texts = salted_join(
        pairs.join(_select_texts_by_key(texts, fragments, "doc_id"), "doc_id"),
        _select_texts_by_key(
            texts.toDF("source_doc_id", "source_text"), fragments, "source_doc_id"
        ),
        "source_doc_id",
        counts=pairs.groupBy("source_doc_id").count(),
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PASSAGE_FIELDS.items()
    )
    return map_slices(pairs_with_texts, align_batch, schema, CACHED_SLICE_BYTES)


def _find_alignments(
    text: np.ndarray,
    source: np.ndarray,
    fragments: list[SeedFragment],
    seed_words: int,
    config: PassageConfig,
) -> list[Alignment]:
    """Return alignments that meet the length and identity thresholds, skipping chains covered by better ones.

    Any fragment not contained in a passage is then extended on its own, as far as ``min_identity`` allows.
    """
    covered = np.zeros(len(text), bool)
    alignments = []
    for chain in chain_fragments(fragments, overlap=seed_words - 1):
        if not covered[chain[0].start : chain[-1].start + chain[-1].length].all():
            for alignment in align_chain(text, source, chain, config.min_identity):
                covered[alignment.start : alignment.end] = True
                if (
                    alignment.end - alignment.start >= config.min_words
                    and alignment.identity >= config.min_identity
                ):
                    alignments.append(alignment)
    for fragment in fragments:
        if not any(
            alignment.start <= fragment.start <= alignment.end - fragment.length
            for alignment in alignments
        ):
            longest = find_longest_alignment(
                text, source, fragment, config.min_identity, config.max_edits
            )
            if longest and longest.end - longest.start >= config.min_words:
                alignments.append(longest)
    return alignments


def _find_uncovered_windows(
    fragments: DataFrame, passages: DataFrame, texts: DataFrame, config: PassageConfig
) -> DataFrame:
    """Return seeds for the ``min_words`` windows that could be verbatim repeats and are not fully covered by passages."""

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        seeds = compute_seeds(batch["text"], config.min_words)
        selected = Runs(np.zeros(len(seeds.values), bool), seeds.bounds)
        for row, intervals in enumerate(batch["marks"].to_pylist()):
            covered = np.zeros(len(selected.of(row)) + length - 1, bool)
            for interval in intervals:
                if interval["explained"]:
                    covered[interval["first"] : interval["last"] + length] = True
                else:
                    selected.of(row)[
                        max(interval["first"], 0) : interval["last"] + 1
                    ] = True
            uncovered_cumsum = lengths_to_offsets(~covered)
            selected.of(row)[
                uncovered_cumsum[length:] == uncovered_cumsum[:-length]
            ] = False
        return seed_rows(
            batch["doc_id"], "doc_id", seeds, np.flatnonzero(selected.values)
        )

    slack = config.window - 1
    length = config.min_words
    candidate_intervals = fragments.selectExpr(
        "doc_id",
        "false AS explained",
        f"stretch_start - {slack} AS first",
        f"stretch_end + {slack - length} AS last",
    )
    covered_intervals = passages.selectExpr(
        "doc_id", "true", "first_word", f"first_word + n_words - {length}"
    )
    intervals = (
        candidate_intervals.where("last >= greatest(first, 0)")
        .union(covered_intervals)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("explained", "first", "last"))).alias(
                "marks"
            )
        )
        .where(
            """exists(marks, open -> NOT open.explained AND NOT exists(marks, done ->
                   done.explained AND done.first <= open.first AND open.last <= done.last))"""
        )
    )
    return map_slices(
        intervals.join(_select_texts_by_key(texts, intervals, "doc_id"), "doc_id"),
        extract_windows,
        seed_schema(texts, "doc_id"),
    )


def _find_additional_fragments(
    shared_seeds: DataFrame,
    passages: DataFrame,
    texts: DataFrame,
    config: PassageConfig,
    materialize: Stager,
) -> DataFrame:
    """Match each *open* seed (an uncovered repeat of an earlier document) to an occurrence with similar context."""

    def mark_seeds(batch: pa.RecordBatch) -> Columns:
        return _mark_open_seeds(batch, config.seed_words)

    def mark_and_hash_seeds(batch: pa.RecordBatch) -> Columns:
        columns = mark_seeds(batch)
        return {**columns, **_hash_adjacent_seeds(columns, config.seed_words)}

    with_spans = materialize(_with_spans(shared_seeds, passages))
    adjacency_schema = "seed bigint, open boolean, before bigint, after bigint"
    anchors = materialize(
        _select_anchor_seeds(
            map_slices(
                with_spans, mark_and_hash_seeds, adjacency_schema, _SEED_SLICE_BYTES
            )
        )
    )
    seeds = map_slices(with_spans, mark_seeds, _MARKED_SEED_SCHEMA, _SEED_SLICE_BYTES)
    seeds_by_doc = materialize(
        salted_join(seeds, anchors.select("seed"), "seed", counts=anchors)
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("seed", "count", "position", "open")).alias("seeds")
        )
    )
    matcher = ContextMatcher(
        config.min_words, config.min_identity, config.max_edits, config.seed_words
    )
    with_texts = seeds_by_doc.hint("merge").join(
        _select_texts_by_key(texts, seeds_by_doc, "doc_id"), "doc_id"
    )
    return find_context_matches(with_texts, matcher).selectExpr(
        "doc_id",
        "source_doc_id",
        "position AS start",
        "source_position AS source_start",
        f"position + {config.seed_words} AS end",
    )


def _with_spans(shared_seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """Add passage ``spans`` to each document's seeds. The many documents without passages bypass that join."""
    span = F.struct("first_word", "n_words")
    spans = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    passage_doc_ids = broadcast_if_small(passages.select("doc_id").distinct())
    joined = shared_seeds.join(passage_doc_ids, "doc_id", "left_semi").join(
        spans, "doc_id"
    )
    return joined.unionByName(
        shared_seeds.join(passage_doc_ids, "doc_id", "left_anti"),
        allowMissingColumns=True,
    )


def _mark_open_seeds(batch: pa.RecordBatch, seed_words: int) -> Columns:
    """Unpack seeds, flagging as ``open`` those that repeat an earlier document and have a word outside all ``spans``."""
    seeds, row_idx = unpack_seeds(batch)
    spans = batch["spans"].flatten()
    span_counts = batch["spans"].value_lengths().fill_null(0)
    starts = (np.repeat(np.arange(len(batch)), span_counts) << 32) + spans.field(
        "first_word"
    ).to_numpy()
    running_max_end = np.maximum.accumulate(
        np.append(-1, starts + spans.field("n_words").to_numpy())
    )
    follows_gap = starts > running_max_end[:-1]
    positions = (row_idx << 32) + seeds["position"]
    covered_end = running_max_end[np.append(follows_gap, True)][
        np.searchsorted(starts[follows_gap], positions, "right")
    ]
    is_open = (seeds["source_doc_id"] < seeds["doc_id"]) & (
        covered_end < positions + seed_words
    )
    return {
        name: seeds[name].copy() for name in ("doc_id", "seed", "count", "position")
    } | {"open": is_open}


def _hash_adjacent_seeds(seeds: Columns, seed_words: int) -> Columns:
    """Hash the seeds ``before`` and ``after`` each seed with their distance, using 0 if they can't substitute for it.

    The following seed must be strictly more frequent, so that two seeds never substitute for each other.
    """
    hashes = {}
    for name, shift, min_count_diff in (("before", 1, 0), ("after", -1, 1)):
        neighbour = {field: np.roll(values, shift) for field, values in seeds.items()}
        distance = (seeds["position"] - neighbour["position"]) * shift
        is_adjacent = (
            (neighbour["doc_id"] == seeds["doc_id"])
            & (distance > 0)
            & (distance <= seed_words)
        )
        can_substitute = (
            is_adjacent
            & (neighbour["count"] >= seeds["count"] + min_count_diff)
            & (neighbour["open"] | ~seeds["open"])
        )
        hashes[name] = np.where(can_substitute, neighbour["seed"] ^ distance, 0)
    return hashes


def _select_anchor_seeds(seeds: DataFrame) -> DataFrame:
    """Select seeds with an open occurrence, unless the same adjacent seed can substitute in all their occurrences."""
    no_prev_substitute, no_next_substitute = (
        (F.min(name) != F.max(name)) | (F.min(name) == 0)
        for name in ("before", "after")
    )
    return (
        seeds.groupBy("seed")
        .agg(
            F.count("*").alias("count"),
            (F.bool_or("open") & no_prev_substitute & no_next_substitute).alias(
                "needed"
            ),
        )
        .where("needed")
        .drop("needed")
    )


def _select_texts_by_key(texts: DataFrame, df: DataFrame, join_key: str) -> DataFrame:
    return texts.join(
        broadcast_if_small(df.select(join_key).distinct()), join_key, "left_semi"
    )

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import surroundings
from shelfwatch.llm.chaining import (
    GAP_COST,
    SeedFragment,
    chain_fragments,
    edit_distance,
)
from shelfwatch.llm.passages import (
    remove_passages,
    find_repeated_passages,
    find_minimizers,
)
from shelfwatch.llm.words import Runs, lengths_to_offsets
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    plain_words,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
    words,
)

FRAGMENTS = st.builds(
    SeedFragment, st.integers(0, 80), st.integers(0, 80), st.integers(1, 20)
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def covered_words(passages, doc_id):
    return {
        row.first_word + offset
        for row in passages
        if row.doc_id == doc_id
        for offset in range(row.n_words)
    }


def get_fragment_gaps(previous, current):
    return (
        current.start - previous.start - previous.length,
        current.source_start - previous.source_start - previous.length,
    )


@settings(deadline=None)
@given(st.lists(FRAGMENTS, min_size=1, max_size=15))
def test_best_chain_matches_quadratic_recurrence(fragments):
    scores = {}
    for fragment in sorted(fragments):
        gains = [
            score - GAP_COST * sum(get_fragment_gaps(previous, fragment))
            for previous, score in scores.items()
            if min(get_fragment_gaps(previous, fragment)) >= 0
        ]
        scores[fragment] = fragment.length + max([0, *gains])
    chains = chain_fragments(fragments)
    assert sorted(fragment for chain in chains for fragment in chain) == sorted(
        fragments
    )
    assert all(
        min(get_fragment_gaps(*pair)) >= 0
        for chain in chains
        for pair in pairwise(chain)
    )
    cost = GAP_COST * sum(sum(get_fragment_gaps(*pair)) for pair in pairwise(chains[0]))
    assert sum(fragment.length for fragment in chains[0]) - cost == max(scores.values())


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=25), st.lists(st.integers(0, 3), max_size=25)
)
def test_edit_distance(left, right):
    assert edit_distance(np.array(left), np.array(right), 10) == min(
        levenshtein(left, right), 11
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 9), max_size=20), min_size=1, max_size=4),
    st.integers(1, 7),
)
def test_minimizers_are_window_minima_within_each_text(texts, window_size):
    runs = Runs(
        np.array(sum(texts, []), np.uint64),
        lengths_to_offsets([len(text) for text in texts]),
    )
    windows = [
        range(pos, pos + window_size)
        for start, end in pairwise(runs.bounds)
        for pos in range(start, end - window_size + 1)
    ]
    expected = {
        pos
        for window in windows
        for pos in window
        if runs.values[pos] == runs.values[window].min()
    }
    assert find_minimizers(runs, window_size).tolist() == sorted(expected)


def test_passages_are_valid_and_cover_all_exact_repeats(spark):
    exact = generate_text(1, 50)
    fuzzy = generate_text(2, 200)
    fragment_words = words(3, 60)
    line = generate_text(4, 7)
    injected_passages = [
        *[
            exact,
            exact.upper().replace(" ", ", "),
            f"{exact} {generate_text(5, 90)} {exact}",
        ],
        *[fuzzy, *(apply_random_edits(fuzzy, 10, seed) for seed in range(1, 6))],
        *[
            " ".join(fragment_words[:35]),
            " ".join(fragment_words[25:]),
            " ".join(fragment_words),
            " ".join(fragment_words),
        ],
        *[" ".join([line] * repeats) for repeats in (3, 40, 40)],
        *[
            generate_text(6, 49),
            generate_text(6, 49),
            f"{generate_text(7, 80)} {generate_text(7, 80)}",
        ],
        *[generate_text(8, 70)] * 200,
        *["la di " * 28, "la di " * 500],
    ]
    texts = [
        f"{generate_text(1000 + n, 30 + n % 40)} {text} {generate_text(2000 + n, 60)}"
        for n, text in enumerate(injected_passages)
    ]
    passages = find_repeated_passages(documents(spark, texts)).collect()

    for row in passages:
        passage_words = plain_words(texts[row.doc_id][row.start : row.end])
        source_words = plain_words(
            texts[row.source_doc_id][row.source_start : row.source_end]
        )
        assert (
            row.source_doc_id < row.doc_id and len(passage_words) == row.n_words >= 50
        )
        assert (
            0.8
            <= row.identity
            <= 1 - levenshtein(passage_words, source_words) / len(passage_words) + 1e-9
        )
    first_seen = {}
    for doc_id, doc_words in enumerate(map(plain_words, texts)):
        covered = covered_words(passages, doc_id)
        for pos in range(len(doc_words) - 49):
            is_repeat = (
                first_seen.setdefault(tuple(doc_words[pos : pos + 50]), doc_id) < doc_id
            )
            assert not is_repeat or covered.issuperset(range(pos, pos + 50))
    regular_doc_ids = sorted(row.doc_id for row in passages if row.doc_id < 220)
    # By chance, these documents match two earlier ones: one shares the word before the passage, the other the word after.
    double_match_ids = [177, 194]
    assert regular_doc_ids == sorted(
        [1, 2, 2, 4, 5, 6, 7, 8, 12, 15, *range(20, 219), *double_match_ids]
    )
    assert all(
        row.n_words > 185 and row.identity < 1
        for row in passages
        if 4 <= row.doc_id <= 8
    )


def substitute_words(passage, positions):
    # The replacement words are synthetic test data.
    return " ".join(
        f"changed{pos}" if pos in positions else word
        for pos, word in enumerate(passage)
    )


def test_finds_short_passages_with_many_edits(spark):
    rng, cases, texts = (
        random.Random(1),
        [(50, 5), (60, 6), (60, 9), (60, 12), (100, 15), (100, 20)],
        [],
    )
    for n, (length, num_edits) in enumerate(cases * 100):
        passage = words(n, length)
        edited_copy = substitute_words(
            passage, rng.sample(range(1, length - 1), num_edits)
        )
        texts += [
            " ".join(passage),
            f"{generate_text(1000 + n, 30)} {edited_copy} {generate_text(2000 + n, 30)}",
        ]
    matched_pairs = {
        (row.doc_id, row.source_doc_id)
        for row in find_repeated_passages(documents(spark, texts)).collect()
    }
    hits = [
        (copy_id, copy_id - 1) in matched_pairs for copy_id in range(1, len(texts), 2)
    ]
    recall_percent = {case: sum(hits[n :: len(cases)]) for n, case in enumerate(cases)}
    assert min(recall_percent.values()) >= 95, recall_percent


@pytest.mark.parametrize("block_rows", [surroundings.BLOCK_ROWS, 40])
def test_edited_copy_matches_source_despite_many_partial_matches(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(surroundings, "BLOCK_ROWS", block_rows)
    passage = words(3, 60)
    partial_copies = [" ".join(passage[:40]), " ".join(passage[20:])] * 100
    injected_passages = [
        *partial_copies,
        " ".join(passage),
        substitute_words(passage, [30]),
        substitute_words(passage, range(40, 60, 4)),
    ]
    texts = [
        f"{generate_text(1000 + n, 30)} {text} {generate_text(2000 + n, 30)}"
        for n, text in enumerate(injected_passages)
    ]
    passages = find_repeated_passages(documents(spark, texts)).collect()
    assert sorted((row.doc_id, row.first_word, row.n_words) for row in passages) == [
        (201, 30, 60),
        (202, 30, 60),
    ]
    assert {row.source_doc_id for row in passages} == {200}


def test_repeat_extending_past_another_passage_is_fully_covered(spark):
    texts = []
    for margin in (1, 2, 3, 10, 30):
        full_passage = words(margin, 80 + 2 * margin)
        texts += map(
            " ".join,
            [
                full_passage[margin:-margin],
                full_passage[:38],
                full_passage[-38:],
                full_passage,
                full_passage,
            ],
        )
    passages = find_repeated_passages(documents(spark, texts)).collect()
    for doc_id in range(4, len(texts), 5):
        assert covered_words(passages, doc_id) == set(range(len(texts[doc_id].split())))


def test_finds_and_removes_passages_in_edge_case_rows(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 120_000)
    rows = [
        (1, passage),
        (1, passage),
        (2, f"{long_text} 😀 {passage}!"),
        (3, None),
        (4, ""),
        (None, passage),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, "la " * 3000), (6, "la " * 5000)])
    )
    passages_df = find_repeated_passages(docs)
    assert set(collect_sorted(passages_df.select("doc_id", "source_doc_id"))) == {
        (2, 1),
        (6, 5),
    }
    deduplicated_df = remove_passages(docs, passages_df)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == collect_sorted(
        [*rows[:2], (2, f"{long_text} 😀 !"), *rows[3:], (5, "la " * 3000), (6, "  ")]
    )


def test_empty_table(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()

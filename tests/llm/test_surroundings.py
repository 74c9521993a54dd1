import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm.chaining import SeedFragment, find_longest_alignment
from shelfwatch.llm.passages import PassageConfig
from shelfwatch.llm.surroundings import ContextMatcher


def make_surroundings(config):
    return ContextMatcher(
        config.min_words, config.min_identity, config.max_edits, config.seed_words
    )


def generate_similar_contexts(rng, context_length):
    # Synthetic test data: integers represent words, with random repeats and edits.
    vocab_size, max_run_length, original = (
        rng.choice([3, 8, 60_000]),
        rng.choice([1, 1, 4, 20, 70]),
        [],
    )
    while len(original) < context_length:
        original += [rng.randint(1, vocab_size) if original else 1] * rng.randint(
            1, max_run_length
        )
    edited = original.copy()
    for _ in range(rng.randint(0, context_length // 3)):
        pos = rng.randint(0, len(edited))
        edited[pos : pos + rng.choice([0, 1, 1, 6])] = [
            rng.randint(1, vocab_size)
        ] * rng.choice([0, 1, 1, 6])
    if rng.random() < 0.3:
        edited = [word if word == 1 else word + 10 for word in edited]
    return [
        context[: rng.choice([context_length, rng.randint(0, context_length)])]
        for context in (original, edited)
    ]


@pytest.mark.parametrize(
    "repeats",
    [
        PassageConfig(),
        PassageConfig(12, 0.7, 3),
        PassageConfig(56),
        PassageConfig(57),
        PassageConfig(120, 0.85),
    ],
)
def test_row_pairs_match_if_and_only_if_texts_align(repeats):
    matcher = make_surroundings(repeats)
    rng = random.Random(1)
    rows = []
    expected = []
    for _ in range(600):
        prefixes = generate_similar_contexts(rng, matcher.reach)
        suffixes = generate_similar_contexts(rng, matcher.reach)
        texts = []
        for prefix, suffix in zip(prefixes, suffixes, strict=True):
            texts.append(
                np.array(prefix[::-1] + [1] * matcher.seed_words + suffix, np.uint16)
            )
            rows.append(
                np.pad(
                    texts[-1],
                    (matcher.reach - len(prefix), matcher.reach - len(suffix)),
                )
            )
        seed = SeedFragment(*map(len, prefixes), matcher.seed_words)
        alignment = find_longest_alignment(
            *texts, seed, matcher.min_identity, matcher.max_edits
        )
        expected.append(alignment.end - alignment.start >= matcher.min_words)
    rows = np.array(rows)
    match_indices = 2 * np.flatnonzero(expected)
    assert 50 < len(match_indices) < 550
    assert matcher._fits(rows[0::2], rows[1::2]).tolist() == expected
    assert matcher._walls(rows).leave_room(match_indices, match_indices + 1).all()


def test_unrelated_single_word_runs_are_pruned_before_word_comparison(monkeypatch):
    # Synthetic repeated-word texts, with integers as words. Only the last one repeats a passage from another text.
    flanking_words = np.reshape(random.Random(1).sample(range(2, 2**16), 402), (201, 2))
    flanking_words[200, 1] = flanking_words[150, 1]
    matcher = make_surroundings(PassageConfig())
    original_may_fit = ContextMatcher._may_fit
    comparison_counts = []
    rows = []
    for doc_id, (prefix_word, suffix_word) in enumerate(flanking_words):
        text = np.pad(
            np.repeat([prefix_word, 1, suffix_word], 35), matcher.reach
        ).astype(np.uint16)
        for pos in range(35, 66):
            context = text[pos : pos + 2 * matcher.reach + matcher.seed_words].tobytes()
            rows.append(
                {
                    "tile": 1,
                    "doc_id": doc_id,
                    "position": pos,
                    "open": doc_id > 0,
                    "words": context,
                }
            )

    def may_fit_spy(self, contexts, source_contexts):
        comparison_counts.append(len(contexts))
        return original_may_fit(self, contexts, source_contexts)

    monkeypatch.setattr(ContextMatcher, "_may_fit", may_fit_spy)
    matches = matcher.search(pa.Table.from_pylist(rows))
    assert matches["position"].tolist() == list(range(35, 66))
    assert set(zip(matches["doc_id"], matches["source_doc_id"], strict=True)) == {
        (200, 150)
    }
    assert sum(comparison_counts) < len(rows)

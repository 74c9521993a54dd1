import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.frames import split_by_size
from shelfwatch.llm.words import (
    alphanumeric,
    common_prefix_length,
    hash_ngrams,
    non_blank,
    split_words,
)

TEXTS = st.lists(
    st.none() | st.text("abAÉé1 \t\n\x0b\x00\xa0.😀", max_size=30), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_match(texts):
    tokenized, word_hash_pairs = split_words(texts, non_blank), set()
    for i, text in enumerate(texts):
        matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        assert list(zip(tokenized.starts.of(i), tokenized.ends.of(i), strict=True)) == [
            m.span() for m in matches
        ]
        word_hash_pairs |= {
            (m[0].replace("A", "a"), word_hash)
            for m, word_hash in zip(matches, tokenized.hashes.of(i), strict=True)
        }
    assert (
        len(word_hash_pairs)
        == len({word for word, _ in word_hash_pairs})
        == len({word_hash for _, word_hash in word_hash_pairs})
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_ngrams_do_not_depend_on_neighbouring_texts(
    texts, ngram_size, include_short_texts
):
    batch_ngrams = hash_ngrams(
        split_words(texts, alphanumeric).hashes, ngram_size, include_short_texts
    )
    for i, text in enumerate(texts):
        expected = hash_ngrams(
            split_words([text], alphanumeric).hashes, ngram_size, include_short_texts
        ).values.tolist()
        assert batch_ngrams.of(i).tolist() == expected
        assert batch_ngrams.distinct().of(i).tolist() == sorted(set(expected))


def test_common_prefix_of_long_arrays():
    for prefix_length in (0, 1, 63, 64, 65, 999):
        assert (
            common_prefix_length(
                np.arange(1000),
                np.where(np.arange(2000) == prefix_length, -1, np.arange(2000)),
            )
            == prefix_length
        )
    assert common_prefix_length(np.arange(1000), np.arange(500)) == 500


def test_split_by_size_covers_input_and_keeps_elements_intact():
    assert list(split_by_size(np.array([4, 4, 4, 100, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(split_by_size(np.array([], int), 10)) == []

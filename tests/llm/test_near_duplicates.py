import re
from itertools import combinations

import numpy as np
import pytest

from shelfwatch.llm.near_duplicates import (
    BLOCK_WEIGHT,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfwatch.llm.similarity import Similarity, compute_sketches
from shelfwatch.llm.words import Runs, lengths_to_offsets, mix64
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
    words,
)


def brute_force_groups(texts, shingle_size, threshold_percent):
    tokenized_texts = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        }
        - {()}
        for tokens in tokenized_texts
    ]
    group_ids = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            low, high = sorted([group_ids[left_id], group_ids[right_id]])
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def make_hashed_sets(*sets):
    return Runs(
        mix64(np.concatenate(sets).astype(np.uint64)),
        lengths_to_offsets([len(elements) for elements in sets]),
    )


def test_nonempty_sets_fill_every_sketch_coordinate():
    sketches = compute_sketches(make_hashed_sets([1], [1, 2], range(5000), []), 128)
    assert (sketches == 2**64 - 1).sum(axis=1).tolist() == [0, 0, 0, 128]
    assert np.array_equal(
        sketches[1],
        np.minimum(sketches[0], compute_sketches(make_hashed_sets([2]), 128)[0]),
    )


@pytest.mark.parametrize("size", [3, 30, 900])
def test_jaccard_estimate_is_at_least_as_precise_as_standard_minhash(size):
    starts = [
        start + shift for start in range(0, 10**6, 2500) for shift in (0, size // 3)
    ]
    sketches = compute_sketches(
        make_hashed_sets(*(range(start, start + size) for start in starts)), 128
    )
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() <= np.sqrt(0.25 / 128) * 1.1


@pytest.mark.parametrize(
    "length, percent, block_weight",
    [(3, 85, BLOCK_WEIGHT), (3, 85, 2500), (5, 80, 1200)],
)
def test_duplicate_groups_match_brute_force(spark, length, percent, block_weight):
    sliding_window_words = words(3, 400)
    texts = [
        *(apply_random_edits(generate_text(1, 150), 6 - i % 7, i) for i in range(90)),
        *(
            f"{generate_text(2, 60)} {generate_text(i, i % 30)}"
            for i in range(100, 160)
        ),
        *(
            " ".join(sliding_window_words[start : start + 100])
            for start in range(300, 0, -6)
        ),
        *(generate_text(i % 7 + 200, i % 6) for i in range(50)),
        *[
            "One  two",
            "one\tTWO",
            "one two three",
            "É b",
            "é b",
            "a\xa0b",
            "a b",
            None,
            None,
            "",
            " \n",
        ],
        *[
            generate_text(9, 22),
            generate_text(9, 19),
            generate_text(8, 22),
            generate_text(8, 18),
        ],
    ]
    actual = find_near_duplicates(
        documents(spark, texts), Similarity(length, percent), block_weight
    )
    assert collect_sorted(actual) == collect_sorted(
        brute_force_groups(texts, length, percent)
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 120_000)
    short_text = generate_text(2, 30)
    rows = [
        (-5, long_text),
        (2**62, f"{long_text} end"),
        (1, short_text),
        (1, short_text),
        (2, short_text),
        (3, None),
        (3, "x"),
        (None, short_text),
    ]
    rows += [(4, None), (5, None), (6, f"{long_text[:9000]} {generate_text(3, 9000)}")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(
        docs.select("text", *(f"`{name}`" for name in docs.columns if name != "text"))
    )
    assert sorted(deduplicated_df.columns) == sorted(docs.columns)
    assert collect_sorted(
        deduplicated_df.selectExpr("doc_id", "length(text) = 1")
    ) == collect_sorted(
        [
            (-5, False),
            (1, False),
            (3, True),
            (None, False),
            (4, None),
            (5, None),
            (6, False),
        ]
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()

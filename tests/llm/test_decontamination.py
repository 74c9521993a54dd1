import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.decontamination import drop_contaminated, find_contamination
from shelfwatch.llm.tiling import find_greedy_tiles
from shelfwatch.llm.words import mix64
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    plain_words,
    generate_text,
    make_df,
    collect_sorted,
    with_conflicting_columns,
    words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        match_lengths = {}
        for pattern_pos in reversed(range(len(pattern))):
            for text_pos in (
                text_pos
                for text_pos, word in enumerate(text)
                if word == pattern[pattern_pos]
            ):
                match_lengths[pattern_pos, text_pos] = 1 + match_lengths.get(
                    (pattern_pos + 1, text_pos + 1), 0
                )
        neg_length, pattern_pos, text_pos = min(
            ((-length, *start) for start, length in match_lengths.items()),
            default=(0, 0, 0),
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((pattern_pos, text_pos, -neg_length))
        (
            pattern[pattern_pos : pattern_pos - neg_length],
            text[text_pos : text_pos - neg_length],
        ) = ["tiled"] * -neg_length, [None] * -neg_length


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(5, 7), max_size=40),
    st.lists(st.integers(5, 7), max_size=60),
    st.integers(1, 5),
)
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    hashed = [mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text)]
    assert find_greedy_tiles(*hashed, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_contamination_matches_all_pairs_tiling(spark):
    rng = random.Random(1)
    template = generate_text(99, 9)
    items = [f"{template} {generate_text(i, rng.randint(8, 40))}" for i in range(20)]
    texts = [template, generate_text(500, 80)]
    for i, item in enumerate(items):
        chunks = np.array_split(
            apply_random_edits(item, i % 5, i).split(), rng.randint(1, 7)
        )
        rng.shuffle(chunks)
        filler = f", {generate_text(i + 100, 3)}. "
        texts.append(filler.join(" ".join(chunk).upper() for chunk in chunks[i % 3 :]))

    def compute_coverage(item, text):
        return sum(
            length
            for *_, length in brute_force_tiles(item.split(), plain_words(text), 4)
        ) / len(item.split())

    expected = []
    for doc_id, text in enumerate(texts):
        coverages = [compute_coverage(item, text) for item in items]
        num_leaked = sum(coverage >= 0.5 for coverage in coverages)
        best_match = (
            (max(coverages), int(np.argmax(coverages))) if num_leaked else (0.0, None)
        )
        expected.append((doc_id, num_leaked > 0, num_leaked, *best_match))
    actual = find_contamination(
        documents(spark, texts), make_df(spark, list(enumerate(items)), ITEM_SCHEMA)
    )
    assert collect_sorted(actual.drop("tiles")) == collect_sorted(expected)
    assert 5 < sum(row[1] for row in expected) < len(texts)


def test_edge_case_rows_and_tile_offsets(spark):
    prefix = " ".join(words(1, 20)[:12])
    suffix = " ".join(words(1, 20)[12:])
    contaminated_text = f"{generate_text(2, 150_000)} 😀 {suffix}! {prefix}"
    items = [
        (7, generate_text(1, 20)),
        (3, generate_text(1, 20)),
        (None, generate_text(5, 10)),
        (4, None),
        (5, ""),
        (6, "too short"),
    ]
    rows = [
        (1, contaminated_text),
        (2, None),
        (3, ""),
        (4, "too short"),
        (None, generate_text(5, 10)),
        (5, prefix),
        (5, prefix),
        (5, "clean"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = with_conflicting_columns(make_df(spark, items, ITEM_SCHEMA))

    actual = find_contamination(docs, benchmark).collect()
    assert len(actual) == len(rows)
    assert collect_sorted(
        (row.doc_id, row.item_id) for row in actual if row.contaminated
    ) == collect_sorted([(1, 3), (None, None), (5, 3), (5, 3)])
    [tiles] = [row.tiles for row in actual if row.doc_id == 1]
    assert [contaminated_text[tile.start : tile.end] for tile in tiles] == [
        prefix,
        suffix,
    ]

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_sorted(clean_df.select("doc_id", "text")) == collect_sorted(
        [*rows[1:4], rows[-1]]
    )


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), make_df(spark, [(1, generate_text(1, 9))], ITEM_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [generate_text(1, 9)]), make_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )

import pytest

from shelfwatch.llm.language import (
    drop_unidentified,
    identify_languages,
    train_dictionaries,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id in range(60)
        for lang in SYLLABLES
    ]
    edge_case_rows = [
        (1, None, "null"),
        (2, "123", "digits"),
        (None, generate_text(1, 50), None),
        *rows[:5],
    ]
    return train_dictionaries(
        with_conflicting_columns(documents(spark, rows + edge_case_rows)),
        dictionary_bytes=20_000,
    )


def test_identifies_language_of_held_out_texts(spark, dictionaries):
    assert {
        lang: len(content) for lang, content in dictionaries.items()
    } == dict.fromkeys(SYLLABLES, 20_000)
    langs = list(SYLLABLES) * 50
    docs = documents(
        spark, [generate_text(1000 + i, 12 + i, lang) for i, lang in enumerate(langs)]
    )
    actual = identify_languages(docs, dictionaries).orderBy("doc_id").collect()
    assert [row.lang_pred for row in actual] == langs
    assert all(0 < row.score <= 1 and not row.rejected for row in actual)


def test_edge_case_rows(spark, dictionaries):
    mixed_language_text = (
        f"{generate_text(1, 2000, 'bb')} {generate_text(2, 150_000, 'cc').upper()}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 %!"),
        (4, "中"),
        (5, mixed_language_text),
        (None, generate_text(3, 30)),
        (None, generate_text(3, 30)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert [
        (*row[:2], row.score > 0, row.rejected)
        for row in identify_languages(docs, dictionaries).collect()
    ] == [
        *((doc_id, "und", False, True) for doc_id in (1, 2, 3)),
        (4, "aa", False, True),
        (5, "cc", True, False),
        *[(None, "aa", True, False)] * 2,
    ]
    identified_df = drop_unidentified(docs, dictionaries)
    assert identified_df.columns == docs.columns and collect_sorted(
        identified_df.select("doc_id", "text")
    ) == collect_sorted(rows[4:])


def test_rejects_mixed_language_texts_only_near_decision_boundary(spark, dictionaries):
    docs = documents(
        spark,
        [
            f"{generate_text(1, 100 - bb_percent)} {generate_text(2, bb_percent, 'bb')}"
            for bb_percent in range(101)
        ],
    )
    actual = (
        identify_languages(docs, dictionaries, min_margin=0.05)
        .orderBy("doc_id")
        .collect()
    )
    predictions = [None if row.rejected else row.lang_pred for row in actual]
    assert (predictions[0], predictions[-1]) == ("aa", "bb") and 0 < predictions.count(
        None
    ) < 30
    assert (
        predictions.index(None) < predictions.index("bb")
        and "aa" not in predictions[predictions.index("bb") :]
    )


def test_single_language_no_languages_and_empty_input(spark, dictionaries):
    docs = documents(spark, [generate_text(1, 30), "中"])
    empty_df = documents(spark, [])
    assert [
        row.rejected
        for row in identify_languages(docs, {"aa": dictionaries["aa"]}).collect()
    ] == [False, True]
    assert {
        row.lang_pred
        for row in identify_languages(docs, train_dictionaries(empty_df)).collect()
    } == {"und"}
    assert identify_languages(empty_df, dictionaries).isEmpty()

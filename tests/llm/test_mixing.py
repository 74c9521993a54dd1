from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import mixing
from shelfwatch.llm.mixing import Margin, mix, mix_documents, rake, text_profile
from tests.llm.corpus import (
    documents,
    make_df,
    collect_sorted,
    with_conflicting_columns,
)

CELL_SCHEMA = "source string, lang string, topic string, n_tokens bigint"
TARGETS = {
    "source": {"a": 5, "b": 3, None: 2},
    "lang": {"x": 0.6, "y": 0.4},
    "topic": {"s": 1, "t": 1},
}
MARGINS = [Margin(column, weights) for column, weights in TARGETS.items()]


@pytest.mark.parametrize("small_table", [mixing.SMALL_TABLE, 0])
def test_probabilities_match_dense_table_raking(spark, monkeypatch, small_table):
    monkeypatch.setattr(mixing, "SMALL_TABLE", small_table)
    token_counts = np.random.default_rng(0).integers(500, 3000, (3, 2, 2))
    fitted = token_counts.astype(float)
    for axis, weights in list(enumerate(TARGETS.values())) * 100:
        other_axes = tuple({0, 1, 2} - {axis})
        target_totals = (
            np.array(list(weights.values()))
            / sum(weights.values())
            * 0.2
            * token_counts.sum()
        )
        fitted *= np.expand_dims(
            target_totals / fitted.sum(axis=other_axes), other_axes
        )

    cells = list(product(*TARGETS.values()))
    df = make_df(
        spark,
        [
            (*cell, int(count))
            for cell, count in zip(cells, token_counts.flat, strict=True)
        ],
        CELL_SCHEMA,
    )
    probabilities = {
        tuple(row.cell): row.probability for row in rake(df, MARGINS, 0.2).collect()
    }
    assert [probabilities[cell] for cell in cells] == pytest.approx(
        (fitted / token_counts).ravel(), abs=1e-4
    )


def test_sample_matches_target_margins_when_a_cell_is_fully_sampled(spark):
    def build_level_expr(seed, levels):
        return f"array({', '.join(levels)})[pmod(hash(id, {seed}), {len(levels)})]"

    df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        build_level_expr(1, ["'a'", "'a'", "'b'", "'b'", "NULL", "'unwanted'"])
        + " AS source",
        build_level_expr(2, ["'x'", "'x'", "'y'"]) + " AS lang",
        build_level_expr(3, ["'s'", "'s'", "'t'"]) + " AS topic",
        "1 + id % 90 AS n_tokens",
    )
    sampled_df = mix(df, MARGINS, 0.45)
    sampled_rows = sampled_df.collect()
    assert "Python" not in sampled_df._jdf.queryExecution().executedPlan().toString()
    assert max(row.probability for row in sampled_rows) == 1
    for column, weights in TARGETS.items():
        shares = Counter()
        for row in sampled_rows:
            shares[row[column]] += row.n_tokens / (0.45 * 60_000 * 45.5)
        expected = {
            name: weight / sum(weights.values()) for name, weight in weights.items()
        }
        assert shares == pytest.approx(expected, abs=0.012)


def test_level_with_insufficient_tokens_is_fully_sampled(spark):
    df = make_df(
        spark,
        [
            ("a", "x", "s", 900),
            ("b", "x", "s", 100),
            ("c", "x", "s", None),
            ("d", "x", "s", -4),
        ],
        CELL_SCHEMA,
    )
    probabilities = {
        row.cell[0]: row.probability
        for row in rake(df, [Margin("source", exponent=0)], 0.9).collect()
    }
    assert probabilities == pytest.approx({"a": 0.5, "b": 1})


def test_text_profile(spark):
    texts = [
        None,
        "",
        " ,",
        "Price: 5€, déjà vu",
        "server price",
        "price token Server",
        "word " * 200_000 + "theorem",
    ]
    assert [
        tuple(row) for row in documents(spark, texts).select(text_profile()).collect()
    ] == [
        *[(0, "general")] * 3,
        *[(4, "commerce"), (2, "commerce"), (3, "technical"), (200_001, "science")],
    ]


def test_edge_case_rows(spark):
    rows = [
        (doc_id, "some words", None, None) for doc_id in range(100) for _ in range(2)
    ] + [(None, None), (None, "")]
    docs = with_conflicting_columns(documents(spark, rows))
    margins = [Margin("source"), Margin("lang"), Margin("topic")]
    sampled_df = mix_documents(docs, margins, 0.5)
    assert sampled_df.columns == docs.columns and sampled_df.first().topic == "topic"
    assert (
        set(Counter(row.doc_id for row in sampled_df.collect()).values()) == {2}
        and 60 < sampled_df.count() < 140
    )
    assert collect_sorted(sampled_df) == collect_sorted(
        mix_documents(docs.repartition(5, F.col("doc_id")), margins, 0.5)
    )
    assert mix_documents(documents(spark, []), margins, 0.5).isEmpty()

import random

import numpy as np
import pytest

from shelfwatch.llm.toxicity import fit_severity, score_severity
from tests.llm.corpus import documents, generate_text, make_df, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, grade int"
# Placeholder insults for testing, indexed by severity grade.
INSULTS = [[""], ["dolt", "oaf"], ["wretch", "cur"], ["fiend", "vermin"]]


def make_labeled_text(seed):
    grade = max(seed % 6 - 2, 0)
    return (
        f"{generate_text(seed, 30)} {random.Random(seed).choice(INSULTS[grade]).title()}! {generate_text(-seed, 9)}",
        grade,
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, make_labeled_text(doc_id)[1]) for doc_id in range(600)]
    labels += [*labels[:5], (None, 1), (700, None), (9999, 7)]
    docs = with_conflicting_columns(
        documents(spark, [make_labeled_text(doc_id)[0] for doc_id in range(800)])
    )
    return fit_severity(docs, make_df(spark, labels, LABEL_SCHEMA), max_labels=500)


def test_predicts_grades_for_held_out_documents(spark, model):
    held_out = [make_labeled_text(seed) for seed in range(1000, 1300)]
    scored = (
        score_severity(documents(spark, [text for text, _ in held_out]), model)
        .orderBy("doc_id")
        .collect()
    )
    grades = np.array([grade for _, grade in held_out])
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    assert np.mean([row.grade for row in scored] == grades) >= 0.97
    assert np.abs([row.expected_severity for row in scored] - grades).mean() < 0.15
    for row in scored:
        assert row.toxic == (row.grade > 0) and sum(row.probabilities) == pytest.approx(
            1
        )
        assert row.expected_severity == pytest.approx(
            np.dot(row.probabilities, range(4))
        )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "fine " * 300_000),
        (4, "fine " * 300_000 + "fiend"),
        (None, "oaf"),
        (None, "oaf"),
    ]
    scored = score_severity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert [(row.doc_id, row.grade) for row in scored] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 3),
        (None, 1),
        (None, 1),
    ]
    assert score_severity(documents(spark, []), model).isEmpty()


def test_probabilities_match_class_priors_without_informative_words(spark):
    docs = documents(spark, [None] * 100)
    labels = [(n, 2 if n < 50 else 5 if n < 80 else 9) for n in range(100)]
    scored = score_severity(
        docs, fit_severity(docs, make_df(spark, labels, LABEL_SCHEMA))
    ).first()
    assert scored.probabilities == pytest.approx([0.5, 0.3, 0.2], abs=0.005)


@pytest.mark.parametrize("labels, grade", [([], 0), ([(0, 4)], 4)])
def test_fewer_than_two_grades(spark, labels, grade):
    docs = documents(spark, ["some text"])
    [row] = score_severity(
        docs, fit_severity(docs, make_df(spark, labels, LABEL_SCHEMA))
    ).collect()
    assert (row.grade, row.expected_severity, row.toxic) == (grade, grade, False)

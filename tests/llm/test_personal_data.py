"""All names, addresses, numbers and credentials in this file are synthetic test data."""

import random
import re

import numpy as np
import pytest

from shelfwatch.llm.label_model import estimate_accuracies, fit_logistic, sigmoid
from shelfwatch.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    label_candidates,
    redact,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(digits(text)[::-1])
    )
    return 16 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [*"@..--++  (😀é\n", "a@b.c", "x", "10", "007", "256", "1.2.3.4", "9" * 12]
    parts += ["4111 1111 1111 1111", "+49 30 1234"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(1500)]
    spans_by_doc = {
        row.doc_id: row.spans
        for row in find_personal_data(documents(spark, texts)).collect()
    }
    for doc_id, text in enumerate(texts):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [
            (span.kind, span.start, span.end)
            for span in spans_by_doc[doc_id]
            if span.base
        ] == expected
    assert {span.kind for spans in spans_by_doc.values() for span in spans} >= set(
        REFERENCE_DETECTORS
    )


def test_labeler_votes_add_spans_without_false_positives(spark):
    cases = {
        "write to jo.doe [at] example [dot] org now": ["jo.doe [at] example [dot] org"],
        "call 212 555 0147 today": ["212 555 0147"],
        "call +1 (212) 555-0147": ["+1 (212) 555-0147"],
        "SSN: 219-09-9999": ["219-09-9999"],
        "IBAN DE89 3704 0044 0532 0130 00.": ["DE89 3704 0044 0532 0130 00"],
        'api_key = "4f9a1c77e0b24d6aa1c3e5f7"': ["4f9a1c77e0b24d6aa1c3e5f7"],
        "Dear Ottoline Quill, meet Maria Vexley.": ["Ottoline Quill", "Maria Vexley"],
        "who lives at 12 Fable Street, born on 1980-02-03": [
            "12 Fable Street",
            "1980-02-03",
        ],
        "order 212 555 0147 and commit 4f9a1c77e0b24d6aa1c3e5f7": [],
        "the Apache License, published 2004-01-31 in Big Town": [],
        "000-12-3456 and DE00 3704 0044 0532 0130 00 and 4111111111111112": [],
    }
    results = (
        find_personal_data(documents(spark, list(cases))).orderBy("doc_id").collect()
    )
    assert {
        text: [text[span.start : span.end] for span in row.spans]
        for text, row in zip(cases, results, strict=True)
    } == cases


def test_outvoted_labeler_gets_low_estimated_accuracy(spark):
    labeled_df = label_candidates(documents(spark, ["mail info@example.com"] * 60))
    accuracies = fit_span_model(labeled_df).accuracies
    assert (
        accuracies["public"] < 0.6
        and min(accuracies[name] for name in ("format", "known", "cue")) > 0.95
    )
    assert not re.search(
        "Python|Arrow", labeled_df._jdf.queryExecution().executedPlan().toString()
    )


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.6])
    votes = rng.choice([-1, 1], (40_000, 1)) * np.where(
        rng.random((40_000, 5)) < accuracies, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.7
    assert estimate_accuracies(votes, np.ones(len(votes))) == pytest.approx(
        accuracies, abs=0.02
    )


def test_classifier_reproduces_additive_log_odds():
    features = np.array([[0, 2], [0, 3], [1, 2], [1, 3]])
    targets = sigmoid(np.array([-2.0, 1.0, 0.5, 3.0])[features].sum(axis=1))
    weights = fit_logistic(features, 4, targets, np.full(4, 1000))
    assert sigmoid(weights[features].sum(axis=1)) == pytest.approx(targets, abs=1e-3)


def test_detection_and_redaction_handle_edge_case_rows(spark):
    long_text = f"{'a' * 200_000} @ {'1 ' * 100_000} {'7' * 100_000} {'Ab ' * 3000} {generate_text(1, 50_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} a@b{'.c' * 50_000}"),
        *[(None, "😀 a@b.c, 1.2.3.4!")] * 2,
        (3, "clean"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    redacted_df = redact(docs)
    assert redacted_df.columns == docs.columns
    assert collect_sorted(redacted_df.select("doc_id", "text")) == collect_sorted(
        [
            *rows[:2],
            (3, f"{long_text} [email]"),
            *[(None, "😀 [email], [ip]!")] * 2,
            (3, "clean"),
        ]
    )
    assert [
        row.spans for row in find_personal_data(documents(spark, [None, ""])).collect()
    ] == [[], []]
    assert find_personal_data(documents(spark, [])).isEmpty()

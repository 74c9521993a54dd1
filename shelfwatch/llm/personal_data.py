"""Detect personal data (PII) with weak supervision, using only DataFrame expressions.

Patterns extract candidate spans, and regex, gazetteer and context labeling functions vote on each.
Labeler accuracies are estimated from their agreement across the corpus. The weighted votes then serve
as soft labels for a classifier that also uses a span's kind, length and preceding word as features.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm import label_model
from shelfwatch.llm.frames import identity, pack_rows, replace_spans
from shelfwatch.llm.span_kinds import KINDS, SpanKind
from shelfwatch.runtime import stage, staged

CONTEXT_CHARS = 32
LABELERS = (
    "format",
    "boundary",
    "placeholder",
    "known",
    "public",
    "cue",
    "counter_cue",
)
# Classifier features and their cardinalities. Six labelers vote in only one direction, so at most
# 442,368 combinations occur, which bounds the counts collected to the driver during training.
FEATURES = {
    **dict.fromkeys(LABELERS, 3),
    "kind": len(KINDS),
    "length": 6,
    "word_before": 32,
}
SPANS_TYPE = (
    "array<struct<kind:string,start:bigint,end:bigint,base:boolean,probability:double>>"
)


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and the classifier weight for each feature value."""

    accuracies: dict[str, float]
    weights: dict[str, list[float]]

    def probability(self) -> Column:
        """Return the probability that a ``label_candidates`` row is personal data."""
        logit = reduce(
            add, (F.lit(weights)[F.col(name)] for name, weights in self.weights.items())
        )
        return 1 / (1 + F.exp(-logit))


def find_personal_data(docs: DataFrame, min_probability: float = 0.6) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each input row, with spans sorted by ``KINDS`` order and start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``probability``. Matches of a ``base`` kind are kept if and only if they pass its format check.
    Other kinds are kept if they score at least ``min_probability`` and do not overlap a base span.
    Null or empty text yields no spans. Rows with a null or duplicate ID get the spans of their own
    text, and other columns are ignored.
    """
    doc_keys = docs.select("doc_id", identity().alias("doc"))
    return doc_keys.join(_detect_spans(docs, min_probability), "doc", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans")
    )


def redact(docs: DataFrame, min_probability: float = 0.6) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[email]``."""

    def build_replacement(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            span.end.alias("end"),
            F.format_string("[%s]", span.kind).alias("replacement"),
        )

    joined = pack_rows(docs, doc=identity()).join(
        _detect_spans(docs, min_probability), "doc", "left"
    )
    return replace_spans(joined, F.transform("spans", build_replacement))


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return the candidate spans of each distinct ``doc``, with ``start``, ``end`` and the ``FEATURES`` columns.

    Labeler columns encode a negative vote as 0, an abstention as 1 and a positive vote as 2.
    """
    span, before = F.col("span"), F.col("before")
    votes = F.coalesce(
        *(
            F.when(F.col("kind") == kind_id, _labeler_votes(kind))
            for kind_id, kind in enumerate(KINDS)
        )
    )
    word_before = F.regexp_extract(F.lower(before), r"(\p{L}++)\P{L}*+$", 1)
    return (
        _extract_candidates(docs)
        .withColumn("votes", votes)
        .select(
            "doc",
            (F.col("end") - F.length(span)).alias("start"),
            "end",
            *((F.col("votes")[name] + 1).alias(name) for name in LABELERS),
            "kind",
            F.least(
                F.log2(F.length(span)).cast("int"), F.lit(FEATURES["length"] - 1)
            ).alias("length"),
            F.pmod(F.hash(word_before), F.lit(FEATURES["word_before"])).alias(
                "word_before"
            ),
        )
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Estimate labeler accuracies from all candidates and train the classifier on the weighted votes."""
    groups = np.array(
        sorted(candidates.groupBy(*FEATURES).count().collect()), np.int64
    ).reshape(-1, len(FEATURES) + 1)
    features, counts = groups[:, :-1], groups[:, -1]
    votes = features[:, : len(LABELERS)] - 1
    accuracies = label_model.estimate_accuracies(votes, counts)
    offsets = np.cumsum([0, *FEATURES.values()])
    weights = label_model.fit_logistic(
        features + offsets[:-1],
        offsets[-1],
        label_model.posteriors(votes, accuracies),
        counts,
    )
    return SpanModel(
        dict(zip(LABELERS, accuracies.tolist(), strict=True)),
        {
            name: part.tolist()
            for name, part in zip(
                FEATURES, np.split(weights, offsets[1:-1]), strict=True
            )
        },
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Split each text into regex matches and gaps, and derive match offsets from their cumulative length."""
    text = F.col("text")
    hint_cols = {
        hint: f"hint_{index}"
        for index, hint in enumerate(dict.fromkeys(kind.hint for kind in KINDS))
    }

    def extract_matches(kind: SpanKind) -> Column:
        return F.when(
            F.col(hint_cols[kind.hint]),
            F.regexp_extract_all(text, F.lit(kind.pattern), 0),
        ).alias(kind.name)

    def split_on_matches(kind_id: int, kind: SpanKind) -> Column:
        gaps = F.when(F.size(kind.name) > 0, F.split(text, kind.pattern))
        return F.struct(
            F.lit(kind_id).alias("kind"),
            gaps.alias("gap"),
            F.col(kind.name).alias("span"),
        )

    docs_with_hints = docs.select(
        identity().alias("doc"),
        text,
        *(text.rlike(hint or "").alias(name) for hint, name in hint_cols.items()),
    )
    gap = F.col("piece.gap")
    segments = (
        docs_with_hints.select("doc", text, *map(extract_matches, KINDS))
        .select(
            "doc",
            F.inline(
                F.array(
                    *(
                        split_on_matches(kind_id, kind)
                        for kind_id, kind in enumerate(KINDS)
                    )
                )
            ),
        )
        .select(
            "doc",
            "kind",
            F.posexplode(F.arrays_zip("gap", "span")).alias("place", "piece"),
        )
        .select(
            "doc",
            "kind",
            "place",
            "piece.span",
            F.length(gap).alias("gap_length"),
            F.substring(gap, 1, 1).alias("gap_start"),
            F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
        )
        .distinct()
    )
    window = Window.partitionBy("doc", "kind").orderBy("place")
    end = F.sum(F.col("gap_length") + F.length("span")).over(window)
    return segments.withColumns(
        {"end": end, "after": F.lead("gap_start").over(window)}
    ).where("span IS NOT NULL")


def _labeler_votes(kind: SpanKind) -> Column:
    """Return each labeler's vote (1, 0 or -1) on a ``span`` of this kind, given its ``before`` and ``after`` context."""
    span, before = F.col("span"), F.col("before")

    def matches_pattern(text: Column, pattern: str | None) -> Column:
        return text.rlike(pattern).cast("int") if pattern else F.lit(0)

    def has_preceding_cue(cues: str | None) -> Column:
        trailing_words = r"(?:\P{L}++\p{L}++){0,2}\P{L}*+$"
        return matches_pattern(
            before, cues and rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}}){trailing_words}"
        )

    is_valid = kind.check(span) if kind.check else F.lit(None)
    votes = {
        "format": F.coalesce(2 * is_valid.cast("int") - 1, F.lit(0)),
        "boundary": -matches_pattern(
            F.concat(F.right(before, F.lit(1)), "after"), r"[\p{L}\p{N}]"
        ),
        "placeholder": -matches_pattern(span, r"(?i)([0-9x])(?:\W?\1){6}"),
        "known": matches_pattern(span, kind.known),
        "public": -matches_pattern(span, kind.public),
        "cue": has_preceding_cue(kind.cues),
        "counter_cue": -has_preceding_cue(kind.counter_cues),
    }
    return F.struct(*(votes[name].alias(name) for name in LABELERS))


def _detect_spans(docs: DataFrame, min_probability: float) -> DataFrame:
    """Return the detected ``spans`` for each ``doc``, omitting documents with none."""
    is_base = F.col("base")
    start = F.col("start")
    end = F.col("end")
    w_asc = Window.partitionBy("doc").orderBy(start)
    w_desc = Window.partitionBy("doc").orderBy(start.desc())
    overlaps = (F.max(F.when(is_base, end)).over(w_asc) > start) | (
        F.min(F.when(is_base, start)).over(w_desc) < end
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("kind", start, end, is_base, "probability"))
    )
    kind_names = F.lit([kind.name for kind in KINDS])
    with staged(label_candidates(docs)) as candidates:
        scored = candidates.withColumns(
            {
                "base": F.lit([kind.base for kind in KINDS])[F.col("kind")],
                "probability": fit_span_model(candidates).probability(),
            }
        )
        return stage(
            scored.where(
                F.when(is_base, F.col("format") == 2).otherwise(
                    F.col("probability") >= min_probability
                )
            )
            .withColumn("overlaps", F.coalesce(overlaps, F.lit(False)))
            .where(is_base | ~F.col("overlaps"))
            .groupBy("doc")
            .agg(
                F.transform(
                    sorted_spans,
                    lambda span: span.withField("kind", kind_names[span["kind"]]),
                ).alias("spans")
            )
        )

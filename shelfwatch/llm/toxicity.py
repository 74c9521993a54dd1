"""Grade toxicity with cumulative-link ordinal regression (McCullagh, 1980).

Each text gets one score, a weighted sum of its log-scaled word counts. Ordered thresholds map the score
to grades, P(grade <= k) = sigmoid(threshold k - score), so all grades share the same weights.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import Columns, bounded_sample, map_slices, apply_text_udf
from shelfwatch.llm.label_model import sigmoid
from shelfwatch.llm.words import alphanumeric, offsets_to_run_ids, split_words

# A word becomes a feature if its association with grades above the lowest has at least this z-score.
MIN_EVIDENCE = 3.0
# Prefixes of these lengths also count as words, so that unseen inflections of an insult still match.
STEM_LENGTHS = (3, 4, 5, 6)
L1_PENALTY, L2_PENALTY = 0.5, 0.02
STEPS, STEP_SIZE = 600, 0.2


class Features(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray, num_texts: int) -> np.ndarray:
        """Return the weighted sum of each row."""
        return np.bincount(self.rows, weights[self.columns] * self.values, num_texts)


@dataclass(frozen=True)
class SeverityModel:
    """Ascending ``grades``, the thresholds between adjacent grades, and a weight per word hash in ``vocabulary``."""

    grades: np.ndarray
    thresholds: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray

    def at_most(self, texts: list[str | None]) -> np.ndarray:
        """Return the cumulative probability P(grade <= k) for each text and grade k."""
        scores = _extract_features(texts, self.vocabulary).scores(
            self.weights, len(texts)
        )
        return sigmoid(np.append(self.thresholds, np.inf) - scores[:, None])


def fit_severity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 50_000, max_words: int = 2048
) -> SeverityModel:
    """Fit a model on at most ``max_labels`` of the ``labels`` (``doc_id``, integer ``grade``), sampled by hash.

    Spark tests each word in those documents for association with higher grades, and the top ``max_words``
    become features. Weights are non-negative, so harmless text can't mask abuse.
    Labels with nulls or no matching document are ignored, and duplicates are dropped. With
    fewer than two grades, the model predicts the only observed grade, or 0 if there is none.
    """
    valid_labels = (
        labels.select("doc_id", F.col("grade").cast("int")).dropna().distinct()
    )
    sampled_labels = bounded_sample(valid_labels, "doc_id", max_labels)
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("grade", "text")
    )
    grades, counts = np.array(
        sorted(sample.groupBy("grade").count().collect()) or [(0, 0)]
    ).T
    if len(grades) == 1:
        return SeverityModel(grades, np.empty(0), np.empty(0, np.uint64), np.empty(0))

    vocabulary = _select_vocabulary(
        sample, grades[0], 1 - counts[0] / counts.sum(), max_words
    )
    features, observed_grades = _build_training_matrix(sample, vocabulary, max_labels)
    levels = np.searchsorted(grades, observed_grades)
    weights, thresholds = _maximise_likelihood(
        features, levels, len(vocabulary), len(grades)
    )
    return SeverityModel(
        grades, thresholds, vocabulary[weights > 0], weights[weights > 0]
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``expected_severity``, ``grade`` and ``probabilities`` for each input row.

    ``grade`` is the predicted median, and ``toxic`` is true if it exceeds the lowest grade. Texts are scored
    in full; a null or empty text scores the same as one with no vocabulary words. Other columns are ignored.
    """

    def score(texts: list[str | None]) -> Columns:
        cdf = model.at_most(texts)
        probabilities = np.diff(cdf, prepend=0)
        median = (cdf < 0.5).sum(axis=1)
        return {
            "toxic": median > 0,
            "expected_severity": probabilities @ model.grades,
            "grade": model.grades[median],
            "probabilities": probabilities.tolist(),
        }

    scored = apply_text_udf(
        lambda: score,
        "toxic boolean, expected_severity double, grade int, probabilities array<double>",
    )
    return docs.select("doc_id", scored.alias("scored")).select("doc_id", "scored.*")


def _select_vocabulary(
    sample: DataFrame, min_grade: int, base_rate: float, limit: int
) -> np.ndarray:
    """Return the sorted hashes of words whose rate of grades above ``min_grade`` most clearly exceeds ``base_rate``."""

    def compute_word_stats(batch: pa.RecordBatch) -> Columns:
        doc_words = split_words(
            batch["text"].to_pylist(), alphanumeric, STEM_LENGTHS
        ).hashes.distinct()
        excess = ((batch["grade"].to_numpy() > min_grade) - base_rate)[
            offsets_to_run_ids(doc_words.bounds)
        ]
        words, inverse, doc_counts = np.unique(
            doc_words.values, return_inverse=True, return_counts=True
        )
        return {
            "word": words.view(np.int64),
            "docs": doc_counts,
            "excess": np.bincount(inverse, excess, len(words)),
        }

    top_words = (
        map_slices(
            sample, compute_word_stats, "word bigint, docs bigint, excess double"
        )
        .groupBy("word")
        .agg(
            F.round(
                F.sum("excess")
                / F.sqrt(F.sum("docs") * float(base_rate * (1 - base_rate))),
                6,
            ).alias("evidence")
        )
        .where(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "word")
        .limit(limit)
    )
    return np.sort(
        np.array([row.word for row in top_words.collect()], np.int64).view(np.uint64)
    )


def _extract_features(texts: list[str | None], vocabulary: np.ndarray) -> Features:
    words = split_words(texts, alphanumeric, STEM_LENGTHS).hashes
    indices = np.searchsorted(vocabulary, words.values)
    hits = np.flatnonzero(
        (indices < len(vocabulary))
        & (np.append(vocabulary, np.uint64(0))[indices] == words.values)
    )
    coords = np.stack([np.searchsorted(words.bounds, hits, "right") - 1, indices[hits]])
    (rows, columns), counts = np.unique(coords, axis=1, return_counts=True)
    return Features(rows, columns, np.log2(1 + counts))


def _build_training_matrix(
    sample: DataFrame, vocabulary: np.ndarray, limit: int
) -> tuple[Features, np.ndarray]:
    def to_sparse_rows(batch: pa.RecordBatch) -> Columns:
        features = _extract_features(batch["text"].to_pylist(), vocabulary)
        offsets = np.searchsorted(features.rows, np.arange(batch.num_rows + 1))
        return {
            "grade": batch["grade"],
            "columns": pa.ListArray.from_arrays(
                offsets, features.columns.astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, features.values.astype(np.float32)
            ),
        }

    rows = map_slices(
        sample, to_sparse_rows, "grade int, columns array<int>, values array<float>"
    )
    # The sample can only have more rows than the sampled labels if document ids are duplicated.
    table = rows.orderBy(F.xxhash64(*rows.columns)).limit(limit).toArrow()
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    features = Features(
        *(
            arr.to_numpy()
            for arr in (columns.value_parent_indices(), columns.values, values.values)
        )
    )
    return features, table["grade"].to_numpy()


def _maximise_likelihood(
    features: Features, levels: np.ndarray, num_words: int, num_grades: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds with projected Adam. Threshold gaps are stored in log space to preserve ordering."""

    def to_thresholds(cut_params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(cut_params[0], np.exp(cut_params[1:])))

    def compute_gradient(weights: np.ndarray, cut_params: np.ndarray) -> np.ndarray:
        scores = features.scores(weights, len(levels))
        edges = np.concatenate([[-np.inf], to_thresholds(cut_params), [np.inf]])
        cdf_low = sigmoid(edges[levels] - scores)
        cdf_high = sigmoid(edges[levels + 1] - scores)
        likelihood = np.maximum(cdf_high - cdf_low, 1e-12)
        edge_grad = np.bincount(
            levels, cdf_low * (1 - cdf_low) / likelihood, num_grades + 1
        )
        edge_grad -= np.bincount(
            levels + 1, cdf_high * (1 - cdf_high) / likelihood, num_grades + 1
        )
        cut_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
            1, np.exp(cut_params[1:])
        )
        weight_grad = np.bincount(
            features.columns,
            (1 - cdf_low - cdf_high)[features.rows] * features.values,
            num_words,
        )
        return np.append(weight_grad + L1_PENALTY + L2_PENALTY * weights, cut_grad)

    parameters, first_moment, second_moment = np.zeros((3, num_words + num_grades - 1))
    for step in range(1, STEPS + 1):
        grad = compute_gradient(parameters[:num_words], parameters[num_words:])
        first_moment += (grad - first_moment) / min(step, 10)
        second_moment += (grad**2 - second_moment) / min(step, 50)
        parameters -= (
            STEP_SIZE
            * (1 - step / STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        parameters[:num_words] = np.maximum(parameters[:num_words], 0)
    return parameters[:num_words], to_thresholds(parameters[num_words:])

"""Sample a corpus to target token shares by iterative proportional fitting (Deming and Stephan, 1940).

Tokens are counted per cell, a combination of levels such as one source, language and topic. Each
cell's sampling probability is rescaled to each margin in turn until it converges, and every
document is then sampled with its cell's probability. Only DataFrame expressions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import pack_rows
from shelfwatch.operators.keyed import skew_safe_lookup
from shelfwatch.runtime import stage, stages

SWEEPS_PER_JOB = 6
# A table of at most this many cells is raked in one task and broadcast; a larger one is shuffled.
SMALL_TABLE = 200_000

GENERAL_TOPIC = "general"
# Keywords used to infer a topic for corpora that have no topic labels.
TOPIC_CUES = {
    "commerce": ("price", "sale", "discount", "shipping", "buy", "cart"),
    "contact": ("com", "email", "mail", "phone", "contact", "address"),
    "legal": ("license", "licensed", "licence", "copyright", "terms", "privacy"),
    "science": ("study", "theorem", "experiment", "research", "analysis", "equation"),
    "technical": ("token", "function", "server", "config", "import", "error"),
}


@dataclass(frozen=True)
class Margin:
    """Target token shares for the levels of one column. Null is treated as its own level.

    ``weights`` gives relative shares in any unit; levels it omits are not sampled. By default, a level's
    weight is its token count raised to ``exponent``: 1 preserves the shares and 0 makes them equal.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def weight(self, level: Column, token_count: Column) -> Column:
        """Return the weight of a level with the given token count."""
        if self.weights is None:
            return F.pow(token_count, self.exponent)
        if any(weight < 0 for weight in self.weights.values()):
            raise ValueError(f"the weights of {self.column} must not be negative")
        level_weights = (
            F.when(level.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*level_weights, F.lit(0.0))


def text_profile(cues: Mapping[str, Sequence[str]] = TOPIC_CUES) -> Column:
    """Derive ``n_tokens`` (word count) and ``topic`` (most distinct keyword matches) from ``text``.

    Ties go to the topic listed first. Text that matches no ``cues`` is general, and null text has no tokens.
    """

    def infer_topic(matched: Column) -> Column:
        match_counts = [
            F.size(F.array_intersect(matched, F.lit(list(keywords))))
            for keywords in cues.values()
        ]
        scores = F.array(F.lit(0), *match_counts)
        return F.element_at(
            F.lit([GENERAL_TOPIC, *cues]),
            F.array_position(scores, F.array_max(scores)).cast("int"),
        )

    def build_profile(words: Column) -> Column:
        matched = F.array_intersect(
            words,
            F.lit([word for keywords in cues.values() for word in keywords]).cast(
                "array<string>"
            ),
        )
        return F.struct(
            (F.size(words) - 2).cast("bigint").alias("n_tokens"),
            F.transform(F.array(matched), infer_topic)[0].alias("topic"),
        )

    # Padding makes the split yield exactly two empty strings. Wrapping a value in a one-element array evaluates it once.
    padded_text = F.concat(
        F.lit(" "), F.lower(F.coalesce("text", F.lit(""))), F.lit(" ")
    )
    return F.inline(
        F.transform(
            F.array(F.split(padded_text, r"[^\p{L}\p{M}\p{N}]+")), build_profile
        )
    )


def rake(
    rows: DataFrame,
    margins: Sequence[Margin],
    share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 120,
) -> DataFrame:
    """Return each ``cell`` of ``rows`` with its ``tokens`` and the ``probability`` that satisfies all margins.

    The target sample size is ``share`` of the total ``n_tokens``. Sampling is without replacement, so a
    level with too few tokens is included in full and the sample falls short. Null or negative token counts
    are treated as 0, and cells without tokens are dropped. Raking stops when a sweep changes no probability
    by more than ``tolerance``, or after ``max_sweeps`` if the margins conflict.
    """
    if not 0 < share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    with stages() as materialize:
        token_count = F.sum(F.greatest("n_tokens", F.lit(0))).alias("tokens")
        cells = materialize(
            rows.groupBy(_cell_key(margins).alias("cell"))
            .agg(token_count)
            .where("tokens > 0")
        )
        n_cells, total_tokens = cells.agg(
            F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))
        ).first()

        def coalesce_if_small(df: DataFrame) -> DataFrame:
            return df.coalesce(1) if n_cells <= SMALL_TABLE else df

        cells = _with_targets(
            coalesce_if_small(cells), margins, share * total_tokens
        ).withColumn("rate", F.lit(float(share)))
        for _ in range(0, max_sweeps, SWEEPS_PER_JOB):
            for _ in range(SWEEPS_PER_JOB):
                cells = _rescale_to_margins(cells, len(margins))
            cells = coalesce_if_small(materialize(cells))
            if cells.where(
                F.abs(_sampling_probability() - F.col("before")) > tolerance
            ).isEmpty():
                break
        return stage(
            cells.select("cell", "tokens", _sampling_probability().alias("probability"))
        )


def mix(
    rows: DataFrame, margins: Sequence[Margin], share: float, seed: int = 0
) -> DataFrame:
    """Sample rows to satisfy the margins and add each row's sampling ``probability``; see ``rake``.

    ``rows`` must have ``doc_id``, ``n_tokens`` and the margin columns. Sampling depends only on these and
    the seed, so it is deterministic and duplicate rows are kept or dropped together. All columns pass
    through, except that an existing ``probability`` is overwritten. Empty input gives empty output.
    """
    rates = rake(rows, margins, share).select("cell", "probability")
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "n_tokens"), 11)
        / 2.0**53
    )
    packed = pack_rows(
        rows.drop("probability"), cell=_cell_key(margins), draw=uniform_draw
    )
    if rates.count() <= SMALL_TABLE:
        joined = packed.join(F.broadcast(rates), "cell")
    else:
        joined = skew_safe_lookup(packed, rates, ["cell"], "inner")
    return joined.where("draw < probability").select("row.*", "probability")


def mix_documents(
    docs: DataFrame, margins: Sequence[Margin], share: float, seed: int = 0
) -> DataFrame:
    """Sample documents with ``mix``, using token counts and topics from ``text_profile``. Rows are unchanged."""
    margin_cols = {
        margin.column: F.col(margin.column)
        for margin in margins
        if margin.column != "topic"
    }
    rows = pack_rows(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), **margin_cols
    ).select("row", "doc_id", *margin_cols, text_profile())
    return mix(rows, margins, share, seed).select("row.*")


def _cell_key(margins: Sequence[Margin]) -> Column:
    return F.array(*(F.col(margin.column).cast("string") for margin in margins))


def _sampling_probability() -> Column:
    return F.least("rate", F.lit(1.0))


def _level_sum(values: Column, axis: int) -> Column:
    return F.sum(values).over(Window.partitionBy(F.col("cell")[axis]))


def _with_targets(
    cells: DataFrame, margins: Sequence[Margin], token_budget: float
) -> DataFrame:
    """Add ``targets``: for each margin, the target token count of the cell's level."""
    level_tokens = [_level_sum(F.col("tokens"), axis) for axis in range(len(margins))]
    weights = [
        margin.weight(F.col("cell")[axis], F.col("held")[axis])
        for axis, margin in enumerate(margins)
    ]
    cells = cells.withColumn("held", F.array(*level_tokens))
    weight_totals = cells.agg(
        *(
            F.sum(weight * F.col("tokens") / F.col("held")[axis])
            for axis, weight in enumerate(weights)
        )
    ).first()
    targets = (
        weight * (token_budget / total if total else 0.0)
        for weight, total in zip(weights, weight_totals, strict=True)
    )
    return cells.select("cell", "tokens", F.array(*targets).alias("targets"))


def _rescale_to_margins(cells: DataFrame, n_margins: int) -> DataFrame:
    """Rescale the rates to each margin in turn. A rate above 1 tracks how far a fully sampled cell is oversubscribed."""
    cells = cells.withColumn("before", _sampling_probability())
    for axis in range(n_margins):
        factor = F.try_divide(
            F.col("targets")[axis],
            _level_sum(F.col("tokens") * _sampling_probability(), axis),
        )
        cells = cells.withColumn(
            "rate", F.least(F.col("rate") * F.coalesce(factor, F.lit(0.0)), F.lit(1e12))
        )
    return cells

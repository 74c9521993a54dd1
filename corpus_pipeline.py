"""Five-stage pipeline from raw documents to a token store. Each stage consumes the previous stage's full output.

Every stage except the last only filters rows, preserving all input columns regardless of their
names. All stages accept empty input, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm import decontamination, language, mixing, near_duplicates
from shelfwatch.llm.queries import MIX_MARGINS, MIX_SHARE, read_table, store_and_verify
from shelfwatch.runtime import stage, stages


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled rows, then drop texts that are null, have no letters or tie between languages.

    Unlabelled rows are classified like any other. If no row has a label, every row is dropped.
    """
    return language.drop_unidentified(docs, language.train_dictionaries(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by 80 percent five-word shingle similarity.

    Duplicate ids are kept once. Rows with no id or no words never match and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains at least half of a ``benchmark`` item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions.

    A null source or language is its own category, and duplicate rows are kept or dropped together.
    """
    return mixing.mix_documents(docs, MIX_MARGINS, MIX_SHARE)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row to a token store, treating null text as empty, and return the read-back results."""
    return store_and_verify(docs, output)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's result as Parquet.

    The token store is written to ``output``, which defaults to the shared scratch folder.
    """
    *filters, (_, write) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with stages() as materialize:
        for _, apply_filter in filters:
            docs = materialize(apply_filter(spark, docs, sf_dir))
        return stage(write(spark, docs, sf_dir, output))

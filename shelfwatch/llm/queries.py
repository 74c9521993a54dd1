"""Run the corpus operators with production settings on a directory of ``<table>.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    neighbours,
    passages,
    personal_data,
    sharding,
    token_store,
    toxicity,
)
from shelfwatch.llm.similarity import Similarity
from shelfwatch.llm.span_kinds import KINDS
from shelfwatch.runtime import new_scratch_path

SHARDS = 8
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
# The mix samples half of the tokens, upweighting small sources the most and small topics the least.
MIX_SHARE = 0.5
MIX_MARGINS = (
    mixing.Margin("topic", exponent=0.9),
    mixing.Margin("lang", exponent=0.7),
    mixing.Margin("source", exponent=0.5),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain half of a benchmark item, counting matches of four or more words in any order."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's expected severity on the same scale as the labels' ``toxic`` column."""
    docs = read_table(spark, sf_dir, "documents")
    grades = read_table(spark, sf_dir, "labels").selectExpr("doc_id", "toxic AS grade")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, grades))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, sf_dir, "documents"), Similarity(words=3, percent=85)
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, with the recall measured during calibration."""
    vectors = read_table(spark, sf_dir, "embeddings")
    index = neighbours.build_index(vectors)
    queries = vectors.where("vec_id % 100 = 0")
    calibration = neighbours.calibrate(index, queries)
    results = neighbours.search(index, queries, calibration.leaf_visits)
    return results.withColumn("calibrated_recall", F.lit(calibration.recall))


def token_digests(
    spark: SparkSession, sf_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read it back; see ``store_and_verify``."""
    return store_and_verify(read_table(spark, sf_dir, "documents"), output_path)


def store_and_verify(
    docs: DataFrame, output_path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back, and return each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    spark = docs.sparkSession
    output_path = output_path or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_store.write_token_store(docs, output_path, tokenizer_path, END_ID)
    stored_docs = token_store.read_documents(spark, output_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot for eight shards, and its shard after resharding to nine."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    digests = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(digests, SHARDS).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base span counts and digest, and all its spans formatted as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return personal_data.find_personal_data(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        *(count_spans(kind.name) for kind in KINDS if kind.base),
        F.sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents sampled for the mix, with their source, language, tokens, topic and probability."""
    profiles = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", "lang", mixing.text_profile()
    )
    return mixing.mix(profiles, MIX_MARGINS, MIX_SHARE)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries trained without the 25% ``held_out`` split."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = language.identify_languages(
        docs, language.train_dictionaries(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages of at least 50 words that match an earlier document with at most one edit per five words."""
    return passages.find_repeated_passages(read_table(spark, sf_dir, "documents"))

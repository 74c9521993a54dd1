"""Test the predefined queries and the corpus pipeline on sample tables and edge-case rows."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from shelfwatch.llm import queries, queries_sql
from shelfwatch.runtime import stage
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    make_df,
    collect_sorted,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def write_input_tables(input_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.NEAR_DUPLICATE_GROUPS).fetchall()
    assert collect_sorted(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == collect_sorted(expected)


def test_nearest_neighbours_meet_recall_target(spark, data_root):
    embeddings = pd.read_parquet(data_root / "sf0.1" / "embeddings.parquet").set_index(
        "vec_id"
    )["embedding"]
    vectors = np.stack(embeddings).astype(float)
    expected = {
        (query_id, vec_id)
        for query_id in embeddings.index[embeddings.index % 100 == 0]
        for vec_id in embeddings.index[
            np.linalg.norm(vectors - embeddings[query_id], axis=1).argsort()
        ].drop(query_id)[:10]
    }
    results = queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert (
        len(results) == len(expected)
        and np.mean([(row.query_id, row.vec_id) in expected for row in results]) >= 0.9
    )


def test_language_predictions_are_accurate_on_held_out_split(spark, sample_dir):
    predictions = queries.language_predictions(spark, sample_dir).toPandas()
    predictions = predictions.merge(pd.read_parquet(f"{sample_dir}/documents.parquet"))
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97 and predictions.score.between(0, 1).all()


def test_detects_toxicity_in_held_out_documents(spark, data_root, tmp_path):
    docs, labels = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    grades_df = queries.toxicity_grades(
        spark,
        write_input_tables(
            tmp_path, documents=docs, labels=labels.where("doc_id % 4 > 0")
        ),
    )
    held_out = grades_df.join(
        labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    held_out = held_out.toPandas()
    assert (
        held_out.toxic[held_out.truth].mean() > 0.9
        and held_out.toxic[~held_out.truth].mean() < 0.01
    )


def test_digest_columns(spark, tmp_path):
    # The IP address, email address and token are synthetic test data.
    text = "é 1.2.3.4 a@b.c token 4f9a1c77e0b24d6aa1c3e5f7"
    input_dir = write_input_tables(tmp_path, documents=documents(spark, [None, text]))
    manifest = queries.shard_manifest(spark, input_dir).orderBy("doc_id").collect()
    assert [row[:4] for row in manifest] == [
        (0, 1, 0, "key"),
        (1, len(text) + 2, zlib.crc32(text.encode()), "key"),
    ]
    assert all(row.grown_shard in (row.shard, 8) for row in manifest)

    base_spans = "email:10:15,ip:2:9"
    assert collect_sorted(queries.personal_data_spans(spark, input_dir)) == [
        (0, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},secret:22:46",
        ),
    ]


def test_each_stage_drops_only_targeted_rows_and_preserves_the_rest(spark, tmp_path):
    clean = [
        (n, generate_text(n, 120, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 40)
    ]
    clean += [
        (80, generate_text(80, 60_000), None, None),
        (None, generate_text(81, 50), "aa", None),
    ]
    unreadable = [
        (90, None, "aa"),
        (91, "", "aa"),
        (92, "12 34", None),
        (93, "中", None),
    ]
    duplicates = [
        clean[0],
        (94, clean[2][1], "aa"),
        (95, apply_random_edits(clean[4][1], 1, 1), "aa"),
    ]
    contaminated = [(96, f"{generate_text(96, 40)} {generate_text(999, 30)}", "aa")]
    input_dir = write_input_tables(
        tmp_path,
        benchmark=make_df(
            spark, [(1, generate_text(999, 30))], "item_id bigint, text string"
        ),
    )

    docs = with_conflicting_columns(
        documents(spark, clean + unreadable + duplicates + contaminated)
    )
    results = [docs]
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(stage(run_stage(spark, results[-1], input_dir)))
    assert all(df.columns == docs.columns for df in results[:-1])
    for result_df, expected_rows in zip(
        results[1:],
        [clean + duplicates + contaminated, clean + contaminated, clean],
        strict=False,
    ):
        assert collect_sorted(result_df) == collect_sorted(
            with_conflicting_columns(documents(spark, expected_rows))
        )

    mixed_ids = collect_sorted(results[4].select("doc_id"))
    stored_rows = results[5].orderBy("start").collect()
    assert (
        20 < len(mixed_ids) <= len(clean)
        and collect_sorted(row[:1] for row in stored_rows) == mixed_ids
    )
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows)]
    )[:-1].tolist()


def test_pipeline_handles_empty_tables(spark, tmp_path):
    empty_tables = {
        "documents": documents(spark, []),
        "benchmark": make_df(spark, [], "item_id bigint, text string"),
    }
    assert corpus_pipeline.run(
        spark, write_input_tables(tmp_path, **empty_tables), str(tmp_path / "store")
    ).isEmpty()

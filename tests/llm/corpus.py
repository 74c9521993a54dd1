"""Builders for small synthetic corpora and the edge cases that every corpus operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.frames import arrow_schema

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka to mi ne su ro pa li vu de".split(),
    "bb": "schü ber ung keit ach zwe pfo lich gro ßen".split(),
    "cc": "до ри мо жа лу ве ски на ту пре".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """count seed position row doc cell draw probability rank tile leader component content spans guess
    n_tokens topic kind start end score stretch offset part word ids item grade""".split()


def words(seed: int, count: int, lang: str = "aa") -> list[str]:
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def generate_text(seed: int, count: int, lang: str = "aa") -> str:
    return " ".join(words(seed, count, lang))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to the text."""
    rng, tokens = random.Random(seed), text.split()
    for new_word in words(-seed, num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, tokens[index]]]
        )
    return " ".join(tokens)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from texts (assigned IDs from 0) or (doc_id, text[, lang[, source]]) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    column_names = [field.split()[0] for field in DOCUMENT_SCHEMA.split(", ")]
    return make_df(
        spark,
        [dict(zip(column_names, row, strict=False)) for row in rows],
        DOCUMENT_SCHEMA,
    )


def make_df(spark: SparkSession, rows: list, ddl: str) -> DataFrame:
    schema = arrow_schema(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        | {"a.map": F.create_map(F.lit(1), F.lit(2))}
    )


def collect_sorted(rows) -> list[tuple]:
    return sorted(
        (
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ),
        key=repr,
    )

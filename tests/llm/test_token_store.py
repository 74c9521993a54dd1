import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwatch.llm import tokenization
from shelfwatch.llm.rans import Coder, quantise
from shelfwatch.llm.token_store import read_documents, read_range, write_token_store
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's  A.B.\x0bTest's,'re 12.5%, isn't it?.. 'S.",
    "ΟΔΟΣ. İi é, ́e no\xa0break here \x1c 😀 中文",
    "a<|endoftext|>b <|startoftext|>. \x01 x\x01 \x00",
]


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_zipf_token_ids(count):
    return np.minimum(np.random.default_rng(0).zipf(1.3, count), 70_000)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40), max_size=900), st.integers(0, 900), st.integers(0, 900)
)
def test_any_block_range_round_trips(symbols, start, end):
    symbols = np.array(symbols, np.int64)
    coder = Coder.of(quantise(np.bincount(symbols, minlength=1)))
    block = coder.encode(symbols)
    assert coder.decode(block).tolist() == symbols.tolist()
    assert coder.decode(block, start, end).tolist() == symbols[start:end].tolist()


def test_segments_compress_near_entropy_decode_independently_and_detect_corruption():
    symbols = generate_zipf_token_ids(1_300_001)
    counts = np.bincount(symbols)
    coder = Coder.of(quantise(counts))
    block = coder.encode(symbols)
    entropy_bytes = (
        -(counts[counts > 0] * np.log2(counts[counts > 0] / len(symbols))).sum() / 8
    )
    assert len(block.offsets) == 3 and len(block.stream) < 1.02 * entropy_bytes
    assert np.array_equal(coder.decode(block), symbols)

    # Deliberately corrupt one byte of the first segment.
    corrupted_block = block._replace(
        stream=bytes([block.stream[0] ^ 1]) + block.stream[1:]
    )
    assert np.array_equal(
        coder.decode(corrupted_block, 600_000, 1_200_000), symbols[600_000:1_200_000]
    )
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(corrupted_block)


def test_encode_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="missing"):
        Coder.of(quantise(np.array([5, 0, 1]))).encode(np.array([0, 1]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_store_round_trips_token_ids_in_doc_id_order(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        *(generate_text(n, n, "bb") for n in range(60)),
    ]
    rows = [
        (None, "no id"),
        (-3, "twice"),
        (-3, "twice"),
        (-2, "a"),
        (-2, "b"),
        *enumerate(texts),
    ]
    path = str(tmp_path / "store")
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    write_token_store(
        with_conflicting_columns(documents(spark, rows[::-1])),
        path,
        tokenizer_path(name),
        2,
        300,
    )

    stream, expected = [], []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert [
        tuple(row) for row in read_documents(spark, path).orderBy("start").collect()
    ] == expected
    chunks = sorted(read_range(spark, path, 17, len(stream) - 900).collect())
    assert (
        np.frombuffer(b"".join(row.ids for row in chunks), "<u4").tolist()
        == stream[17:-900]
    )


def test_token_counts_are_exact_and_ids_are_independent_of_cache_size(spark):
    shared_tokenizer = tokenization.SharedTokenizer.read(spark, tokenizer_path(), 2)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 3000), *EDGE_CASE_TEXTS]
    expected = [
        token_id
        for text in texts
        for token_id in (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
    ]
    counts = tokenization.count_token_ids(
        tokenization.tokenize(documents(spark, texts), shared_tokenizer),
        shared_tokenizer,
    )
    assert np.array_equal(
        counts, np.bincount(expected, minlength=shared_tokenizer.size)
    )
    for cache_limit in (0, 50, 10_000):
        packed = pa.concat_arrays(
            [
                shared_tokenizer.pack(pa.array([text], pa.string()), cache_limit)
                for text in texts
            ]
        )
        assert np.concatenate(shared_tokenizer.unpack(packed)).tolist() == expected
        assert 0 < len(shared_tokenizer.memo.value) <= cache_limit + 10


def test_handles_32_bit_token_ids_and_hot_doc_id_spanning_partitions(
    spark, tmp_path, many_partitions
):
    rows = [(None if n % 3 == 0 else n, generate_text(n, 9)) for n in range(600)]
    path = str(tmp_path / "store")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    write_token_store(documents(spark, rows), path, tokenizer_path(), 70_000)
    expected = sorted(
        (doc_id or 0, [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000])
        for doc_id, text in rows
    )
    stored_rows = sorted(
        read_documents(spark, path).collect(), key=lambda row: row.start
    )
    assert [
        (row.doc_id or 0, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == expected
    assert (
        max(
            len(block.doc_ids)
            for block in spark.read.parquet(f"{path}/blocks").collect()
        )
        < 50
    )


def test_per_word_encoding_matches_full_text_encoding(spark):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    parts = [
        *string.printable,
        *"éÉİıßΣ\u0301\u030c\u0338\xa0\x85\x01\u2028中😀",
        *"   aJst'",
        "'re",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(20_000)]
    shared_tokenizer = tokenization.SharedTokenizer.read(spark, tokenizer_path(), 2)
    expected = [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        shared_tokenizer.by_word
        and [
            ids.tolist()
            for ids in shared_tokenizer.unpack(shared_tokenizer.pack(pa.array(texts)))
        ]
        == expected
    )


def test_empty_table(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path / "store"), tokenizer_path(), 2
    )
    assert read_documents(spark, str(tmp_path / "store")).isEmpty()
    assert read_range(spark, str(tmp_path / "store"), 0, 10).isEmpty()

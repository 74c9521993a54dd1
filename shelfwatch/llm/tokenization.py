"""Tokenize texts with a ``tokenizers`` file, caching token ids to avoid re-encoding frequent words.

If a tokenizer discards whitespace, lowercases and splits on punctuation, a text's token ids are the
concatenation of its words' ids. Each worker can therefore cache the ids of the words it has seen.
With any other tokenizer, each whole text is treated as a single word.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwatch.llm.frames import Columns, split_by_size, map_slices, slice_batches
from shelfwatch.llm.words import lengths_to_offsets

# Most words in a slice this large are duplicates, and each distinct word is looked up only once.
SLICE_BYTES = 4 * 2**20
BYTES_PER_CALL = 8192
# Per-worker cache limits: approximate entry count and maximum bytes per word. A full cache (about 150 MB) is cleared.
MEMO_WORDS, MEMO_WORD_BYTES = 2**20, 32

_IDS_TYPE = pa.list_(pa.int32())
_SEPARATOR = "\x01"
# Punctuation that starts a new word when it follows a letter.
_PUNCTUATION = ".,;:!?#$%&*"
# Sample text used to check whether a tokenizer can be applied word by word.
_PROBE_TEXT = f" It's 12\tNaïve,\v--\fOf\r\n\n  the {_SEPARATOR} " + "".join(
    f"end{mark}Yet " for mark in _PUNCTUATION
)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer that is broadcast to the tasks, so that executors don't need its file.

    ``memo`` is a cache that is broadcast empty and populated by each worker. It does not affect the output.
    """

    tokenizer: Broadcast
    memo: Broadcast
    end_id: int
    size: int
    by_word: bool

    @classmethod
    def read(cls, spark: SparkSession, path: str, end_id: int) -> "SharedTokenizer":
        """Load a local ``tokenizers`` JSON file, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        word_ids = _encode_words(
            tokenizer, _pretokenize(pa.array([_PROBE_TEXT])).values, by_word=True
        )
        by_word = word_ids.flatten().to_pylist() == _ids(
            tokenizer, _PROBE_TEXT
        ) and _split_preserves_added_tokens(tokenizer)
        vocab_size = max(end_id, *tokenizer.get_vocab().values()) + 1
        broadcast = spark.sparkContext.broadcast
        return cls(broadcast(tokenizer), broadcast({}), end_id, vocab_size, by_word)

    @property
    def id_type(self) -> np.dtype:
        """The dtype of packed ids: 16-bit if possible, and big-endian so that the bytes sort in id order."""
        return np.dtype(">u2" if self.size <= 2**16 else ">u4")

    def pack(self, texts: pa.Array, max_cache_size: int = MEMO_WORDS) -> pa.BinaryArray:
        """Return the packed token ids of each full text, followed by the end id. Nulls are treated as empty."""
        words = self._words(texts)
        distinct = words.values.dictionary_encode()
        packed_words = self._recall(distinct.dictionary, max_cache_size).take(
            distinct.indices
        )
        packed_texts = pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, packed_words), b""
        )
        return pc.binary_join_element_wise(
            packed_texts, np.array([self.end_id], self.id_type).tobytes(), b""
        )

    def unpack(self, packed: pa.BinaryArray) -> list[np.ndarray]:
        """Convert the output of ``pack`` to one array of token ids per text."""
        id_type = self.id_type
        return [np.frombuffer(data, id_type) for data in packed.to_pylist()]

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pieces that can be encoded independently."""
        texts = texts.fill_null("").cast(pa.string())
        if not self.by_word:
            return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        return pa.concat_arrays(
            [
                _pretokenize(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
        )

    def _recall(self, words: pa.Array, max_cache_size: int) -> pa.BinaryArray:
        """Return the packed token ids of distinct words, calling the tokenizer only for cache misses."""
        cache = self.memo.value
        keys = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        if len(cache) > max_cache_size:
            cache.clear()
        cached = pa.array(list(map(cache.get, keys)), pa.binary())
        is_miss = cached.is_null().to_numpy(zero_copy_only=False)
        ids = _encode_words(self.tokenizer.value, words.filter(is_miss), self.by_word)
        data = ids.values.to_numpy().astype(self.id_type).tobytes()
        offsets = ids.offsets.to_numpy()
        packed = [
            data[start:end]
            for start, end in pairwise((offsets * self.id_type.itemsize).tolist())
        ]
        cache.update(
            entry
            for entry in zip(keys[is_miss], packed, strict=True)
            if len(entry[0]) <= MEMO_WORD_BYTES
        )
        return pc.replace_with_mask(cached, is_miss, pa.array(packed, pa.binary()))


def tokenize(docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and packed token ``ids``."""

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "ids": tokenizer.pack(batch["text"])}

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_slices(texts, tokenize_batch, "doc_id bigint, ids binary", SLICE_BYTES)


def count_token_ids(tokenized: DataFrame, tokenizer: SharedTokenizer) -> np.ndarray:
    """Count the occurrences of each vocabulary id in the output of ``tokenize``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tokenizer.size, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                np.concatenate(tokenizer.unpack(batch["ids"])), minlength=tokenizer.size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    table = partial_counts.groupBy("id").sum("count").toArrow()
    totals = np.zeros(tokenizer.size, np.int64)
    totals[table["id"].to_numpy()] = table["sum(count)"].to_numpy()
    return totals


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _split_preserves_added_tokens(tokenizer: Tokenizer) -> bool:
    """Check that all added tokens (matched before splitting) are bracketed names, which ``_pretokenize`` preserves."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return all(
        re.fullmatch(r"[<\[][\w|/]+[>\]]", token.content) for token in added_tokens
    )


def _pretokenize(texts: pa.StringArray) -> pa.ListArray:
    """Split on ASCII whitespace and between an ASCII letter and punctuation, and lowercase leading ASCII capitals."""
    text_offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]
    is_space = (raw == ord(" ")) | (raw - ord("\t") < 5)
    is_lower = raw - ord("a") < 26
    is_word_start = np.ones(len(raw) + 1, bool)
    is_word_start[1:-1] = is_space[:-1] | is_lower[:-1] & reduce(
        or_, (raw[1:] == ord(mark) for mark in _PUNCTUATION)
    )
    is_word_start[text_offsets] = True
    is_word_start[:-1] &= ~is_space

    data = raw.copy()
    data[
        np.flatnonzero(is_word_start[:-2] & (raw[:-1] - ord("A") < 26) & is_lower[1:])
    ] += ord("a") - ord("A")
    data = data[~is_space]
    starts = np.flatnonzero(is_word_start[:-1][~is_space])
    word_offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    word_counts = [
        np.count_nonzero(is_word_start[start:end])
        for start, end in pairwise(text_offsets.tolist())
    ]
    words = pa.StringArray.from_buffers(len(starts), word_offsets, pa.py_buffer(data))
    return pa.ListArray.from_arrays(lengths_to_offsets(word_counts), words)


def _encode_words(tokenizer: Tokenizer, words: pa.Array, by_word: bool) -> pa.ListArray:
    """Return each word's token ids. Words of only a-z need no normalising or splitting and go straight to the model."""
    if not by_word:
        return pa.array(
            [_ids(tokenizer, text) for text in words.to_pylist()], _IDS_TYPE
        )
    is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(
        zero_copy_only=False
    )
    encode = tokenizer.model.tokenize
    other_words = words.filter(~is_plain)
    parts = [
        pa.array(
            [
                [token.id for token in encode(word)]
                for word in words.filter(is_plain).to_pylist()
            ],
            _IDS_TYPE,
        )
    ]
    for start, end in split_by_size(
        pc.binary_length(other_words).to_numpy(), BYTES_PER_CALL
    ):
        parts.append(
            _encode_concatenated(tokenizer, other_words[start:end].to_pylist())
        )
    return pa.concat_arrays(parts).take(
        np.where(is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain))
        - 1
    )


def _encode_concatenated(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode separator-joined words in one call to reduce overhead, or individually if any contains the separator."""
    ids = np.array(_ids(tokenizer, f" {_SEPARATOR} ".join([*words, ""])), np.int32)
    ends = np.flatnonzero(np.isin(ids, _ids(tokenizer, _SEPARATOR)))
    if len(ends) != len(words):
        return pa.array([_ids(tokenizer, word) for word in words], _IDS_TYPE)
    return pa.ListArray.from_arrays(
        np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
    )

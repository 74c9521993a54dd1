"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from sample text. A document is assigned the
language whose dictionary compresses it best, unless the margin over the second best is too small.
"""

import unicodedata
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import Columns, apply_text_udf
from shelfwatch.llm.words import to_code_points

UNDETERMINED = "und"
MIN_MARGIN = 0.005
MAX_LANGUAGES = 256
SNIPPET_CHARS = 512
# Compress in independent frames; otherwise a long text soon matches its own content more than any dictionary.
FRAME_BYTES = 4096


def train_dictionaries(
    docs: DataFrame, max_snippets: int = 1000, dictionary_bytes: int = 2**17
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from the middle of up to ``max_snippets`` texts sampled across its documents.

    Rows with no language or no letters are ignored, and snippets are deduplicated.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the documents are labelled with more than {MAX_LANGUAGES} languages"
        )
    doc_count = F.coalesce(
        *(F.when(F.col("lang") == lang, count) for lang, count in lang_counts), F.lit(1)
    )
    sample_hash = F.xxhash64("doc_id", "text")
    snippet_start = F.greatest(
        F.floor((F.length("text") - SNIPPET_CHARS) / 2), F.lit(0)
    ).cast("int")
    # Downsample each language to about twice max_snippets so the ranking stays small for any corpus size.
    snippets_by_lang = (
        labelled.where(F.pmod(sample_hash, doc_count) < 2 * max_snippets)
        .select(
            "lang",
            F.substring("text", snippet_start + 1, SNIPPET_CHARS).alias("snippet"),
            sample_hash.alias("draw"),
        )
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("rank") <= max_snippets)
        .groupBy("lang")
        .agg(
            F.array_distinct(
                F.sort_array(F.collect_list(F.struct("rank", "snippet")))["snippet"]
            ).alias("snippets")
        )
    )
    samples = snippets_by_lang.select(
        "lang", F.substring(F.array_join("snippets", " "), 1, 2 * dictionary_bytes)
    )
    return {
        lang: _normalise_texts([text])[0][:dictionary_bytes]
        for lang, text in sorted(samples.collect())
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each input row, based only on its full text.

    ``score`` is the fraction of bytes the best language saves over the second best, or over using
    no dictionary if there is only one language. Predictions below ``min_margin`` are ``rejected``,
    and ties are broken alphabetically. If the text is null or has no letters, or ``dictionaries`` is
    empty, the row is labelled ``und``, scores 0 and is rejected. Other input columns are ignored.
    """
    return docs.select(
        "doc_id", _predict_language(dictionaries, min_margin).alias("guess")
    ).select("doc_id", "guess.*")


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving the rest unchanged."""
    return docs.where(~_predict_language(dictionaries, min_margin)["rejected"])


def _predict_language(dictionaries: Mapping[str, bytes], min_margin: float) -> Column:
    languages = sorted(dictionaries) or [UNDETERMINED]
    contents = [dictionaries.get(language, b"") for language in languages] + [b""] * (
        len(languages) == 1
    )

    def make_predictor() -> Callable[[list[str | None]], Columns]:
        compressors = [_build_compressor(content) for content in contents]

        def predict(texts: list[str | None]) -> Columns:
            sizes = np.array(
                [
                    [_compressed_size(text, compressor) for compressor in compressors]
                    for text in _normalise_texts(texts)
                ]
            )
            best_idx = sizes[:, : len(languages)].argmin(axis=1)
            best_size = sizes[np.arange(len(texts)), best_idx]
            second_size = np.sort(sizes)[:, 1]
            is_identifiable = np.array(
                [
                    bool(dictionaries) and any(map(str.isalpha, text or ""))
                    for text in texts
                ]
            )
            margin = (
                is_identifiable * (second_size - best_size) / np.maximum(second_size, 1)
            )
            return {
                "lang_pred": np.where(
                    is_identifiable, np.array(languages, object)[best_idx], UNDETERMINED
                ),
                "score": margin,
                "rejected": ~is_identifiable | (margin < min_margin),
            }

        return predict

    return apply_text_udf(
        make_predictor, "lang_pred string, score double, rejected boolean"
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor tuned for short matches (a syllable or two), which the built-in fast levels skip."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        search_log=3,
        hash_log=17,
        chain_log=17,
        window_log=19,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    return sum(
        len(compressor.compress(text[offset : offset + FRAME_BYTES]))
        for offset in range(0, len(text), FRAME_BYTES)
    )


def _normalise_letter(char: str) -> str | None:
    return char.lower()[0] if unicodedata.category(char)[0] in "LM" else None


def _normalise_texts(texts: Sequence[str | None]) -> list[bytes]:
    """Normalise texts to lowercase, single-spaced words, since digits and punctuation carry no language signal."""
    codes, offsets = to_code_points(texts, _normalise_letter)
    is_separator = codes == 0
    is_repeated_separator = is_separator & np.roll(is_separator, 1)
    joined = (
        np.where(is_separator, ord(" "), codes - 1)[~is_repeated_separator]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    offsets -= np.searchsorted(np.flatnonzero(is_repeated_separator), offsets)
    return [
        f" {joined[start:end]}".encode() for start, end in pairwise(offsets.tolist())
    ]

"""Store a corpus as one stream of token ids, entropy-coded in independently decodable blocks.

A store is a directory of three Parquet tables, so Spark's commit protocol handles executor failures:

    frequencies/  the frequency table shared by all blocks
    blocks/       one row per block of whole documents: their ids and lengths, and a ``rans.EncodedBlock``
    parts/        each partition's start offset in the stream; written last, it marks the store as complete
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import Columns, arrow_schema, slice_batches
from shelfwatch.llm.rans import BLOCK_FIELDS, EncodedBlock, Coder, quantise
from shelfwatch.llm.tokenization import SharedTokenizer, count_token_ids, tokenize
from shelfwatch.llm.words import lengths_to_offsets
from shelfwatch.runtime import ship_package, staged

BLOCK_TOKENS = 1_000_000

_FREQUENCIES_SCHEMA = "id bigint, frequency bigint"
_BLOCKS_SCHEMA = f"part int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, {BLOCK_FIELDS}"
_PARTS_SCHEMA = "part int, part_start bigint"
_PACKED_ID_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
# Rows are about 1 MB and already compressed, so check the page size after every row and use small row groups.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the results to a new directory in ``doc_id`` order.

    A null or empty text yields only the end id. Every row is written: null ids sort first, and rows with
    duplicate ids are ordered by their token ids. Documents are never split, so a block can exceed
    ``block_tokens``. Empty input produces an empty store, and other columns are ignored.

    Texts are read once. Their token ids are staged, counted for the frequency table, and then sorted.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.read(spark, tokenizer_path, end_id)
    with staged(tokenize(docs, tokenizer), **_PACKED_ID_WRITE_OPTIONS) as tokenized:
        frequencies = quantise(count_token_ids(tokenized, tokenizer))
        table = pa.table({"id": np.arange(len(frequencies)), "frequency": frequencies})
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")
        blocks = _encode_blocks(tokenized, tokenizer, frequencies, block_tokens)
        blocks.write.options(**_BLOCK_WRITE_OPTIONS).parquet(f"{path}/blocks")

    sizes = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes.select("part", part_start.alias("part_start")).write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, its ``start`` in the stream, ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """

    def decode_documents(coder: Coder, block: EncodedBlock, row: dict) -> Columns:
        offsets = lengths_to_offsets(row["lengths"])
        return {
            "doc_id": row["doc_ids"],
            "start": row["start"] + offsets[:-1],
            "n_tokens": row["lengths"],
            "ids": [
                ids.tobytes() for ids in np.split(coder.decode(block), offsets[1:-1])
            ],
        }

    return _decode_blocks(
        _read_blocks(spark, path),
        path,
        decode_documents,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read stream positions ``[start, end)`` as one row of ``start`` and ``ids`` per overlapping block."""

    def decode_slice(coder: Coder, block: EncodedBlock, row: dict) -> Columns:
        offset = max(start, row["start"])
        return {
            "start": [offset],
            "ids": [
                coder.decode(block, offset - row["start"], end - row["start"]).tobytes()
            ],
        }

    blocks = _read_blocks(spark, path)
    overlapping = blocks.where(
        (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
    )
    # Find the part range from the metadata columns first, so the scan can skip the encoded data of other parts.
    part_filter = F.col("part").between(
        *overlapping.agg(F.min("part"), F.max("part")).first()
    )
    return _decode_blocks(
        overlapping.where(part_filter), path, decode_slice, "start bigint, ids binary"
    )


def _encode_blocks(
    tokenized: DataFrame,
    tokenizer: SharedTokenizer,
    frequencies: np.ndarray,
    block_tokens: int,
) -> DataFrame:
    """Range-partition and sort the documents, then encode each partition into blocks."""
    schema = arrow_schema(_BLOCKS_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder.of(frequencies)
        part = TaskContext.get().partitionId()
        offset = 0
        tokenized_docs = (
            document
            for batch in slice_batches(batches)
            for document in zip(
                batch["doc_id"].to_pylist(), tokenizer.unpack(batch["ids"]), strict=True
            )
        )
        for doc_ids, documents in _group_into_blocks(tokenized_docs, block_tokens):
            block = coder.encode(np.concatenate(documents, dtype=np.intp))
            metadata = {
                "part": part,
                "offset": offset,
                "doc_ids": doc_ids,
                "lengths": [len(ids) for ids in documents],
            }
            yield pa.RecordBatch.from_pylist([metadata | block._asdict()], schema)
            offset += block.n_tokens

    # Include the leading token ids in the range key to spread a skewed or null doc_id across tasks.
    partitioned = tokenized.repartitionByRange("doc_id", F.substring("ids", 1, 32))
    return partitioned.sortWithinPartitions("doc_id", "ids").mapInArrow(
        encode_partition, _BLOCKS_SCHEMA
    )


def _group_into_blocks(
    tokenized_docs: Iterable[tuple[int | None, np.ndarray]], block_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Group consecutive documents into blocks of at least ``block_tokens`` tokens. The last may be smaller."""
    doc_ids, documents, n_tokens = [], [], 0
    for doc_id, ids in tokenized_docs:
        doc_ids.append(doc_id)
        documents.append(ids)
        n_tokens += len(ids)
        if n_tokens >= block_tokens:
            yield doc_ids, documents
            doc_ids, documents, n_tokens = [], [], 0
    if documents:
        yield doc_ids, documents


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the blocks with their ``start`` in the stream. Parts are broadcast, as there is only one per write task."""
    parts = F.broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts"))
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    return blocks.join(parts, "part").withColumn(
        "start", F.col("part_start") + F.col("offset")
    )


def _decode_blocks(
    blocks: DataFrame,
    path: str,
    decode_block: Callable[[Coder, EncodedBlock, dict], Columns],
    ddl: str,
) -> DataFrame:
    ship_package()
    table = (
        blocks.sparkSession.read.schema(_FREQUENCIES_SCHEMA)
        .parquet(f"{path}/frequencies")
        .toArrow()
    )
    frequencies = table.sort_by("id")["frequency"].to_numpy()
    schema = arrow_schema(ddl)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder.of(frequencies)
        for batch in batches:
            for row_index in range(batch.num_rows):
                [row] = batch.slice(row_index, 1).to_pylist()
                block = EncodedBlock(*(row[name] for name in EncodedBlock._fields))
                yield pa.record_batch(decode_block(coder, block, row), schema=schema)

    return blocks.mapInArrow(decode_partition, ddl)

"""Read and write a tokenized corpus as range-coded blocks of token IDs, sorted by ``doc_id``.

Each block holds whole documents and decodes independently; see :mod:`vivier.llm.range_coder`.
Blocks are stored as Parquet rows with their document IDs and lengths, so Spark commits them safely
on any file system, and a reader can locate a document without decoding any other block.
A manifest, written last, records the token count of each partition so missing files are detected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vivier.llm.batches import lengths_to_offsets, slice_text_batches
from vivier.llm.documents import body, origin
from vivier.llm.pre_tokens import SLICE_BYTES, encoder_for, broadcast_tokenizer
from vivier.llm.range_coder import CorruptBlockError, decode_block, encode_block

# Partitions are ordered by ``part``; ``offset`` is the block's token offset within its partition.
BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block": pa.binary(),
    }
)

_MANIFEST = "_manifest/parts"

# Rows are few and large, so Parquet has to check sizes after each one.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize documents with a byte-level ``tokenizers`` file and write them to a new directory.

    ``end_id`` is appended to every document and is the only token of a null or empty text.
    Duplicate rows are kept. Null IDs sort first, and a hash of the text breaks ties between equal
    IDs. Long texts are never split: they produce larger blocks and need about 30 times their size
    in task memory. Other columns are ignored, and empty input produces files with no blocks.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in slice_text_batches(batches, SLICE_BYTES):
            token_ids, lengths = encoder_for(tokenizer.value).encode(
                batch["text"], end_id
            )
            doc_ids = batch["doc_id"].to_pylist()
            bounds = pc.min_max(batch["doc_id"]).as_py()
            row = [
                partition_id,
                offset,
                len(token_ids),
                *bounds.values(),
                doc_ids,
                lengths,
                encode_block(token_ids),
            ]
            yield pa.record_batch([[value] for value in row], schema=BLOCK_SCHEMA)
            offset += len(token_ids)

    texts = docs.select(F.col("doc_id").cast("long"), body().alias("text"))
    tiebreakers = {"tie": F.xxhash64("text"), "origin": origin()}
    sorted_texts = texts.withColumns(tiebreakers).orderBy("doc_id", *tiebreakers)
    blocks = sorted_texts.mapInArrow(encode_partition, from_arrow_schema(BLOCK_SCHEMA))
    blocks.write.options(**_WRITER_OPTIONS).parquet(path)
    _count_tokens_per_part(_read_blocks(docs.sparkSession, path)).write.parquet(
        f"{path}/{_MANIFEST}"
    )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary, one little-endian uint32 per token; use ``numpy.frombuffer(ids, "<u4")``.
    Blocks are decoded without a shuffle, and only one total per partition is collected. A corrupt,
    missing or duplicate block fails the read. ``between`` filters to an inclusive ``doc_id`` range,
    and only the blocks overlapping that range are decoded.
    """
    blocks = _read_blocks(spark, path)
    partition_sizes = dict(sorted(spark.read.parquet(f"{path}/{_MANIFEST}").collect()))
    if partition_sizes != dict(_count_tokens_per_part(blocks).collect()):
        raise CorruptBlockError(
            f"the blocks under {path} are not those of its manifest"
        )
    partition_offsets = spark.sparkContext.broadcast(
        dict(zip(partition_sizes, accumulate(partition_sizes.values(), initial=0)))
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                (row,) = batch.slice(row_index, 1).to_pylist()
                yield _decode_documents(row, partition_offsets.value[row["part"]])

    schema = "doc_id long, start long, n_tokens long, ids binary"
    if between is None:
        return blocks.mapInArrow(decode_partition, schema)
    min_id, max_id = between
    blocks = blocks.where((F.col("last_id") >= min_id) & (F.col("first_id") <= max_id))
    return blocks.mapInArrow(decode_partition, schema).where(
        F.col("doc_id").between(min_id, max_id)
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(path)


def _count_tokens_per_part(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))


def _decode_documents(row: dict, partition_offset: int) -> pa.RecordBatch:
    token_ids = decode_block(row["block"])
    offsets = lengths_to_offsets(np.array(row["lengths"]))
    if offsets[-1] != len(token_ids):
        raise CorruptBlockError("the block does not have as many ids as its documents")
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "start": partition_offset + row["offset"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
        }
    )

"""Compute exact token counts without materializing each document's token IDs.

A document's token count is the sum of frequency times subword count (``pieces``) over its distinct
pre-tokens. Subword counts are computed once per distinct pre-token in the corpus and joined to the
frequencies in two ways: common pre-tokens, which would be hot keys, are broadcast for a map-side
join; only rare pre-tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.llm.batches import slice_text_batches
from vivier.llm.documents import body
from vivier.llm.pre_tokens import (
    SLICE_BYTES,
    pre_tokenize,
    encoder_for,
    broadcast_tokenizer,
)
from vivier.scratch import stage

_COMMON_BYTES = 32
_DOC_COUNTS_SCHEMA = (
    "doc_id long, n_bytes long, n_common long,"
    " rare array<struct<pre_token: string, frequency: long>>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    sample_size: int = 5_000,
    max_common: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` using a byte-level ``tokenizers`` file.

    No special tokens are added; one that appears literally in the text counts as a single token.
    Null and empty texts have zero tokens. Duplicate rows and IDs are counted separately. Nothing
    is truncated, other columns are ignored, and empty input returns no rows.

    Common pre-tokens are the ``max_common`` most frequent ones of up to 32 bytes in a sample of
    about ``sample_size`` documents. Both parameters limit the broadcast size and do not affect
    the counts.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("long"), body().alias("text"))
    sample = texts.sample(min(1.0, sample_size / max(texts.count(), 1)), seed=0)
    common_lookup = _with_token_counts(
        _top_pre_tokens(sample, max_common), tokenizer
    ).toArrow()
    common_lookup = spark.sparkContext.broadcast(common_lookup)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_batch_tokens(batch, common_lookup.value)
            for batch in slice_text_batches(batches, SLICE_BYTES)
        )

    doc_counts = texts.mapInArrow(count_partition, _DOC_COUNTS_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )
    doc_counts = stage(doc_counts, "frequencies", compression="zstd")
    rare_freqs = doc_counts.select("row", F.inline("rare"))
    # Both sides are plain shuffles, so Spark's skew join handles any hot key the sample missed.
    rare_lookup = _with_token_counts(
        rare_freqs.select("pre_token").distinct(), tokenizer
    ).hint("merge")
    rare_totals = rare_freqs.join(rare_lookup, "pre_token").groupBy("row")
    rare_totals = rare_totals.agg(
        F.sum(F.col("frequency") * F.col("pieces")).alias("n_rare")
    )
    n_tokens = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    return doc_counts.join(rare_totals, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _top_pre_tokens(texts: DataFrame, limit: int) -> DataFrame:
    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            pre_tokens = pre_tokenize(batch["text"])
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.distinct,
                    "frequency": np.bincount(pre_tokens.codes),
                }
            )

    batch_freqs = texts.mapInArrow(
        count_frequencies, "pre_token string, frequency long"
    )
    batch_freqs = batch_freqs.filter(F.octet_length("pre_token") <= _COMMON_BYTES)
    totals = batch_freqs.groupBy("pre_token").agg(F.sum("frequency").alias("frequency"))
    return (
        totals.orderBy(F.desc("frequency"), "pre_token")
        .limit(limit)
        .select("pre_token")
    )


def _with_token_counts(pre_tokens: DataFrame, tokenizer: Broadcast[str]) -> DataFrame:
    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece_counts = encoder_for(tokenizer.value).count_pieces(batch["pre_token"])
            yield batch.append_column("pieces", piece_counts)

    return pre_tokens.mapInArrow(add_piece_counts, "pre_token string, pieces long")


def _count_batch_tokens(
    batch: pa.RecordBatch, common_lookup: pa.Table
) -> pa.RecordBatch:
    """Return each document's token count for common pre-tokens and frequencies for rare ones."""
    pre_tokens = pre_tokenize(batch["text"])
    n_docs = batch.num_rows
    doc_indices = np.repeat(np.arange(n_docs), np.diff(pre_tokens.starts))
    packed_pairs, frequency = np.unique(
        doc_indices << 32 | pre_tokens.codes, return_counts=True
    )
    pair_docs = packed_pairs >> 32
    pair_codes = packed_pairs & 0xFFFFFFFF

    counts_by_code = common_lookup["pieces"].take(
        pc.index_in(pre_tokens.distinct, value_set=common_lookup["pre_token"])
    )
    piece_counts = counts_by_code.fill_null(0).to_numpy()[pair_codes]
    is_rare = piece_counts == 0
    rare_freqs = pa.StructArray.from_arrays(
        [pre_tokens.distinct.take(pair_codes[is_rare]), pa.array(frequency[is_rare])],
        ["pre_token", "frequency"],
    )
    rare_offsets = np.searchsorted(pair_docs[is_rare], np.arange(n_docs + 1)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_common": np.bincount(pair_docs, frequency * piece_counts, n_docs).astype(
                np.int64
            ),
            "rare": pa.ListArray.from_arrays(rare_offsets, rare_freqs),
        }
    )

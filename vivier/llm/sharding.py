"""Sharding by weighted rendezvous hashing.

Each key is scored against every shard and assigned to the highest-scoring one. A score depends only
on the key and the shard's ID and weight, so adding, removing or reweighting one shard moves records
only into or out of that shard. See Schindelhauer and Schomaker, "Weighted distributed hash tables"
(2005).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.llm.documents import find_hot_keys, document_key, origin, unique_column_name
from vivier.llm.running_totals import assign_range_buckets, with_preceding_total
from vivier.scratch import stage
from vivier.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 16
# The low bits of a bucket ID are reserved for sub-buckets, in case the bucket is split.
_PART_BITS = 32


def uniform_shard_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards`` - 1."""
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key. Shards receive keys in proportion to their weights.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is
    treated like any other key, and ties go to the higher shard ID.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be shards, and each must have a positive weight")

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((F.log(uniform) / weight).alias("lot"), shard.alias("shard"))

    weight_array = F.lit([float(weight) for weight in weights.values()])
    return F.array_max(F.zip_with(F.lit(list(weights)), weight_array, score_shard))[
        "shard"
    ]


def assign_shards(
    docs: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard``, based on the ``key`` column, and its ``slot`` within that shard.

    Slots are contiguous from 0 and ordered by a hash of ID and text, giving a deterministic
    shuffle. Duplicate rows get adjacent slots. Null keys share a shard, as do identical texts with
    ``key="text"``. Each shard is numbered in parallel, even if a single key or row dominates it.
    Existing ``shard`` and ``slot`` columns are replaced. ``docs`` is read more than once and must
    be deterministic. Null, empty and long texts are assigned like any other, and empty input
    returns no rows.
    """
    shard_col, bucket_col, doc_col, slot_col = (
        unique_column_name(docs, name) for name in ("to", "stretch", "doc", "at")
    )
    n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    bucket_bits = max(n_buckets // min(len(weights), _BUCKETS_PER_TASK), 1).bit_length()
    df = docs.withColumns(
        {shard_col: shard_for_key(F.col(key), weights), doc_col: document_key()}
    )
    doc_hash = F.col(doc_col)["version"]
    order_by = [doc_hash, F.col(doc_col)["id"]]
    df = df.withColumn(
        bucket_col, F.shiftleft(F.shiftright(doc_hash, 64 - bucket_bits), _PART_BITS)
    )
    df, sizes = _split_skewed_buckets(df, shard_col, bucket_col, order_by)
    df = with_preceding_total(
        df, slot_col, F.lit(1), shard_col, bucket_col, order_by, sizes
    )
    sharded_df = df.withColumns({"shard": F.col(shard_col), "slot": F.col(slot_col)})
    return sharded_df.drop(shard_col, bucket_col, doc_col, slot_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by ``shard``.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _split_skewed_buckets(
    df: DataFrame, shard_col: str, bucket_col: str, order_by: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Split buckets skewed by duplicates, preserving order. Return the rows and bucket sizes."""
    sizes = stage(df.groupBy(shard_col, bucket_col).count(), "sizes")
    bucket_hash = F.xxhash64(shard_col, bucket_col)
    if not (hot_keys := find_hot_keys(sizes.select(bucket_hash, "count"))):
        return df, sizes
    is_skewed = bucket_hash.isin(hot_keys)
    part_col = unique_column_name(df, "part")
    split_df = assign_range_buckets(
        df.filter(is_skewed).withColumn(part_col, origin()),
        part_col,
        [shard_col, *order_by, part_col],
    )
    split_df = split_df.withColumn(
        bucket_col, F.col(bucket_col) + F.col(part_col)
    ).drop(part_col)
    split_sizes = split_df.groupBy(shard_col, bucket_col).count()
    return df.filter(~is_skewed).union(split_df), sizes.filter(~is_skewed).union(
        split_sizes
    )

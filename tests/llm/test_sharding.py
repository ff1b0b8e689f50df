"""Test key distribution, rebalancing and slot assignment in rendezvous sharding."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    make_skewed_corpus,
    sort_rows,
    largest_task_share,
    make_edge_case_rows,
    with_conflicting_columns,
)
from vivier.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    shard_for_key,
    write_shards,
)
from vivier.session import changed_settings

N_KEYS = 30_000


def count_shard_moves(spark, old_weights: dict, new_weights: dict) -> Counter:
    shard_columns = [
        shard_for_key(F.col("id"), weights) for weights in (old_weights, new_weights)
    ]
    return Counter(map(tuple, spark.range(N_KEYS).select(*shard_columns).collect()))


def test_adding_shard_moves_only_its_share_of_keys(spark):
    move_counts = count_shard_moves(
        spark, uniform_shard_weights(16), uniform_shard_weights(17)
    )
    assert all(new in (old, 16) for old, new in move_counts)
    assert sum(move_counts[old, 16] for old in range(16)) == pytest.approx(
        N_KEYS / 17, rel=0.08
    )


def test_distribution_follows_weights_and_only_removed_shard_loses_keys(spark):
    move_counts = count_shard_moves(spark, {3: 1, 5: 2, 9: 5}, {3: 1, 9: 5})
    shares = {move: 48 * count / N_KEYS for move, count in move_counts.items()}
    assert shares == pytest.approx(
        {(3, 3): 6, (9, 9): 30, (5, 3): 2, (5, 9): 10}, rel=0.08
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark, as_if_large):
    docs = with_conflicting_columns(
        corpus(spark, [*["same"] * 500, *make_edge_case_rows()])
    )
    sharded_df = assign_shards(docs, uniform_shard_weights(3))
    rows = sort_rows(sharded_df.select("doc_id", "text", "shard", "slot"))

    assert len(rows) == docs.count()
    assert len({row[0] for row in rows}) == len({(row[0], row[2]) for row in rows})
    for shard, size in Counter(row[2] for row in rows).items():
        assert sorted(row[3] for row in rows if row[2] == shard) == list(range(size))
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        repartitioned_df = assign_shards(docs.repartition(3), uniform_shard_weights(3))
        assert (
            sort_rows(repartitioned_df.select("doc_id", "text", "shard", "slot"))
            == rows
        )
    assert_conflicting_columns_preserved(sharded_df, "shard", "slot")


def test_slots_for_hot_key_are_assigned_across_tasks(spark, as_if_large):
    sharded_df = assign_shards(
        corpus(spark, ["same"] * 2000), uniform_shard_weights(4), key="text"
    )
    partition_counts = (
        sharded_df.groupBy("shard", F.spark_partition_id())
        .agg(F.count("slot"))
        .collect()
    )
    assert (
        len({shard for shard, _, _ in partition_counts}) == 1
        and max(size for _, _, size in partition_counts) < 1000
    )


def test_slots_for_heavily_duplicated_row_are_assigned_across_tasks(spark, as_if_large):
    docs = with_conflicting_columns(make_skewed_corpus(spark, 32_000))
    columns = ["doc_id", "shard", "slot"]
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_rows = sort_rows(
            assign_shards(docs, uniform_shard_weights(3)).select(columns)
        )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        sharded_df = assign_shards(docs, uniform_shard_weights(3))
        assert sort_rows(sharded_df.select(columns)) == single_partition_rows
        assert largest_task_share(sharded_df) < 0.25
        assert_conflicting_columns_preserved(
            sharded_df.filter("doc_id = 0"), "shard", "slot"
        )


def test_writes_each_shard_in_slot_order(spark, tmp_path, as_if_large):
    write_shards(
        assign_shards(corpus(spark, ["x"] * 300), uniform_shard_weights(2)),
        str(tmp_path / "out"),
    )
    sizes = []
    for shard in range(2):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        sizes.append(len(slots))
    assert sum(sizes) == 300


def test_handles_empty_corpus_and_rejects_invalid_weights(spark):
    assert assign_shards(corpus(spark, []), uniform_shard_weights(2)).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        shard_for_key(F.col("id"), {0: 0.0})

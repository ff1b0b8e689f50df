"""Test mix targets against a water-filling reference, and check systematic sampling guarantees."""

import math
import random
from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    make_skewed_corpus,
    sort_rows,
    largest_task_share,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan
from vivier.llm.mixing import MixConfig, mix_sources, plan_mix
from vivier.llm.queries import RECIPE


def reference_targets(source_sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["B", "a", "", "é", "￿", "😀", None]
    word_counts = [int(9 * rng.paretovariate(1.5)) for _ in range(900)]
    rows = [
        (idx, "w " * n_words, rng.choice(sources))
        for idx, n_words in enumerate(word_counts)
    ]
    return [*rows, (901, None, "silent"), *make_edge_case_rows()]


def test_sampled_sizes_approximate_targets_regardless_of_partitioning(
    spark, as_if_large
):
    rows, source_sizes = make_skewed_rows(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len((text or "").encode().split())
    docs = corpus(spark, rows)
    plan_rows = plan_mix(with_conflicting_columns(docs), RECIPE).collect()

    assert Counter(row.doc_id for row in plan_rows) == Counter(row[0] for row in rows)
    for source, target in reference_targets(source_sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        sampling_rate = target / max(source_sizes[source], 1)
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)
    assert sort_rows(plan_mix(docs.repartition(5), RECIPE)) == sort_rows(plan_rows)


def test_mix_replicates_rows_as_planned_and_shuffles_each_join_side_once(
    spark, as_if_large
):
    docs = with_conflicting_columns(corpus(spark, make_skewed_rows()))
    planned_counts = Counter()
    for row in plan_mix(docs, RECIPE).collect():
        planned_counts[row.doc_id] += row.copies
    mixed_df = mix_sources(docs, RECIPE)

    assert physical_plan(mixed_df).count("Exchange hashpartitioning(id_") == 2
    assert mixed_df.columns == docs.columns
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == planned_counts
    )
    assert_conflicting_columns_preserved(mixed_df)


def test_hot_key_is_upsampled_across_multiple_partitions(spark, as_if_large):
    docs = with_conflicting_columns(make_skewed_corpus(spark, 32_000))
    mixed_df = mix_sources(docs, RECIPE)
    id_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())

    assert (id_counts.total(), id_counts.pop(0), set(id_counts.values())) == (
        48_000,
        24_000,
        {1, 2},
    )
    assert largest_task_share(mixed_df.filter("doc_id = 0")) <= 0.5
    assert mixed_df.columns == docs.columns
    assert_conflicting_columns_preserved(mixed_df.filter("doc_id = 0"))


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    docs = corpus(
        spark, [(idx, "two words", ["a", None, "c"][idx % 3]) for idx in range(30)]
    )
    config = MixConfig({"a": 1, None: 9}, volume=10, max_epochs=3)
    counts_df = mix_sources(docs, config).groupBy("source").count()
    assert dict(counts_df.collect()) == {"a": 30, None: 30}


@pytest.mark.parametrize("rows", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    assert mix_sources(corpus(spark, rows), RECIPE).isEmpty()


def test_mix_config_rejects_empty_or_negative_weights():
    for weights in ((), (1, -1)):
        with pytest.raises(ValueError, match="recipe"):
            MixConfig(weights)

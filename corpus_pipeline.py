"""Build a sharded training mix from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full text of every document output by the
previous stage. All stages except the last preserve the input columns, regardless of their names,
and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from vivier.llm.decontamination import drop_contaminated
from vivier.llm.mixing import mix_sources
from vivier.llm.quality_classifier import filter_by_quality, train_classifier
from vivier.llm.queries import (
    BENCHMARK_WINDOW,
    MAX_BIT_DISTANCE,
    N_SHARDS,
    RECIPE,
    SHINGLE_WORDS,
    read_corpus,
)
from vivier.llm.sharding import assign_shards, uniform_shard_weights, write_shards
from vivier.llm.simhash import drop_near_duplicates
from vivier.scratch import stage, staged
from vivier.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and drop those it rejects.

    Texts with no words, including null texts, are also dropped. Rows are scored independently, so
    duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, train_classifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Identical rows count as duplicates, as do all null and empty texts. Null IDs sort last, and ties
    on ID are broken by a hash of the text.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Each row is filtered on its own text, even if its ID is null or
    duplicated.
    """
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words.

    Upsampled rows keep their ID. A null source is treated as a separate source, a null text has
    zero words, and duplicate rows are counted individually.
    """
    return mix_sources(docs, RECIPE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard.

    Duplicates get the same shard but distinct slots, as do rows with a null ID. Existing ``shard``
    and ``slot`` columns are overwritten.
    """
    return assign_shards(docs, uniform_shard_weights(N_SHARDS))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the session's checkpoint directory and read back,
    so executor loss only forces recomputation within the current stage. Each checkpoint is deleted
    once the next one is written.
    """
    docs, (*upstream_stages, (final_name, final_transform)) = (
        read_corpus(spark, sf_dir),
        STAGES,
    )
    with ExitStack() as checkpoint_stack:
        for name, transform in upstream_stages:
            with checkpoint_stack.pop_all():
                docs = checkpoint_stack.enter_context(
                    staged(transform(spark, docs, sf_dir), name)
                )
        return stage(final_transform(spark, docs, sf_dir), final_name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the shards. Launch this file with ``spark-submit`` or Python."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(get_session(), args.data_dir), args.out)


if __name__ == "__main__":
    main()

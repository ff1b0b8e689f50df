"""Mix sources to target weights using systematic sampling.

Each source gets a target word count, which sets the expected number of copies of its documents.
These are accumulated within the source from a random offset, and a document is emitted once for
each integer the running total crosses at its row. Documents are sorted by size, so a source misses
its target by less than its longest document; independent sampling would miss by many documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.llm.documents import (
    WORD_PATTERN,
    body,
    document_key,
    origin,
    replicate_documents,
)
from vivier.llm.running_totals import assign_range_buckets, with_preceding_total
from vivier.relational.lookups import look_up
from vivier.relational.ranking import add_global_row_number
from vivier.scratch import stage

# Copies are summed in fixed point with this many fractional bits, so sums are order-independent.
_FRACTION_BITS = 24


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is assigned
    round-robin to the sources, sorted by code point with null last. The mix has ``volume`` times
    the corpus's word count, with each source capped at ``max_epochs`` times its own. A capped
    source's shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its figures may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each row of ``docs``, which must have a ``source`` column.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies`` and the document key as ``doc``. Null is treated as its own source, null or empty
    text has size 0, and duplicate rows each count. Ties in size are broken by hash, and the same
    rows and config give the same plan regardless of partitioning. Texts are never truncated or
    split, other columns are ignored, and empty input produces an empty plan.
    """
    doc_sizes = docs.select(
        "doc_id",
        document_key("source").alias("doc"),
        F.struct(F.col("source").cast("string").alias("source")).alias("group"),
        F.regexp_count(body(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        origin().alias("origin"),
    )
    doc_sizes = stage(doc_sizes, "sizes")
    df = look_up(
        doc_sizes,
        _compute_source_targets(doc_sizes, config),
        ["group"],
        spread_by=F.struct("doc", "origin"),
    )

    # Range bucketing splits a large source, and even duplicates of one row, across many buckets.
    df = df.withColumn("lot", F.xxhash64(F.lit(config.seed), "doc"))
    df = assign_range_buckets(df, "stretch", ["group", "size", "lot", "origin"])

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected = F.round(rate * (1 << _FRACTION_BITS)).cast("long")
    df = with_preceding_total(
        df, "before", expected, "group", "stretch", ["size", "lot"]
    )
    offset = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "group"), 64 - _FRACTION_BITS
    )
    start = offset + F.col("before")
    copies = F.shiftright(start + expected, _FRACTION_BITS) - F.shiftright(
        start, _FRACTION_BITS
    )
    return df.select(
        "doc_id",
        "group.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "doc",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs``, replicated according to :func:`plan_mix`.

    Copies keep their ``doc_id``. Rows with the same ID, text and source are deduplicated before
    replication. All columns are kept, whatever their names.
    """
    copy_counts = (
        plan_mix(docs, config).groupBy("doc").agg(F.sum("copies").alias("copies"))
    )
    return replicate_documents(
        docs, stage(copy_counts, "copies"), document_key("source")
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return a staged table of each source's size and target, for any number of sources."""
    sources = _assign_source_weights(
        doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size")), config
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(config.max_epochs)

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words = F.sum(size) * float(config.volume)
        remaining_words -= F.sum(F.when(is_capped, size).otherwise(0)) * float(
            config.max_epochs
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-12)
        ):
            break
        words_per_weight = next_words_per_weight
    target = F.least(cap, weight * words_per_weight).alias("target")
    return sources.select("group", "source_size", target)


def _assign_source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    source = F.col("group.source")
    if isinstance(config.weights, Mapping):
        weight_rows = [
            ((name,), float(weight)) for name, weight in config.weights.items()
        ]
        schema = "group struct<source: string>, weight double"
        weights = sources.sparkSession.createDataFrame(weight_rows, schema)
        return stage(
            sources.join(weights, "group", "left").fillna({"weight": 0.0}), "sources"
        )
    weight_array = F.lit([float(weight) for weight in config.weights])
    weight_index = ((F.col("rang") - 1) % len(config.weights)).cast("int")
    return add_global_row_number(sources, [source.asc_nulls_last()]).withColumn(
        "weight", weight_array[weight_index]
    )

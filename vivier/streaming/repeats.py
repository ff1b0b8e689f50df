"""Deduplication of streaming DataFrames."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop duplicate rows, however late they arrive. Rows with equal ``keys`` must be identical.

    Unlike in batch mode, streaming ``dropDuplicates`` does no partial aggregation before the
    shuffle, so all duplicates of a row would go to one task. To limit skew, each task first
    deduplicates within each Arrow batch. Only ``keys`` (default: all columns) are stored in state.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)

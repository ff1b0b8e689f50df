"""Helpers for processing Arrow batches in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_values(values: Column, func: Callable, result_type: str) -> Column:
    """Apply ``func`` to each value in an Arrow UDF, converting inputs to Python one at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in batch], arrow_type)

    return F.arrow_udf(apply, spark_type)(values)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into balanced (start, stop) ranges, each at most ``limit`` plus one item."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    total = int(sizes.sum(dtype=np.int64))
    split_points = np.linspace(0, total, max(1, -(-total // limit)), endpoint=False)
    return pairwise(
        np.unique([*np.searchsorted(starts, split_points), len(sizes)]).tolist()
    )


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of ``text``, which must not be null."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices

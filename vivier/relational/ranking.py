"""Global row numbering without shuffling the whole table into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivier.scratch import stage

# monotonically_increasing_id stores the row's position within its partition in the low 33 bits.
_POSITION_BITS = 33


def add_global_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``rang``, a consecutive row number starting at 1. ``order_by`` must not produce ties.

    Rows are range-partitioned by the sort, numbered within each partition, and offset by the sizes
    of preceding partitions. The sorted rows are materialized first, so sizes and positions use the
    same range bounds even if tasks are retried. Only one count per partition is collected.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "rang", F.monotonically_increasing_id()
    )
    sorted_df = stage(sorted_df, "sorted")
    partition_id = F.shiftright("rang", _POSITION_BITS).cast("int")
    position = F.col("rang").bitwiseAND((1 << _POSITION_BITS) - 1) + 1
    if len(sorted_df.inputFiles()) <= 1:
        return sorted_df.withColumn("rang", position)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    cumulative_sizes = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    # As JSON the offsets are one literal; as a list they would be one expression per partition.
    offsets = F.from_json(F.lit(json.dumps(list(cumulative_sizes))), "array<long>")
    return sorted_df.withColumn("rang", offsets[partition_id] + position)


def get_top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in ``rang``. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rang", F.row_number().over(Window.orderBy(*order_by)))

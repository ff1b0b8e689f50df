"""Running totals within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivier.llm.documents import unique_column_name
from vivier.scratch import stage


def assign_range_buckets(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into roughly equal buckets and set ``output_col`` to the bucket ID.

    The result is materialized because the bounds are sampled and must be the same for every reader.
    """
    return stage(
        df.repartitionByRange(*order_by).withColumn(output_col, F.spark_partition_id()),
        "ranges",
    )


def with_preceding_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_col: str,
    bucket_col: str,
    order_by: Sequence[Column | str],
    bucket_sums: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, the exclusive running total of ``amount`` within each group.

    Rows are ordered by ``bucket_col``, then ``order_by``. Buckets are summed in parallel, and only
    their totals are combined across the group. ``group_col`` and ``bucket_col`` must be non-null.
    ``df`` is shuffled once, and read twice unless ``bucket_sums`` has each (group, bucket, sum).
    """
    offset_col = unique_column_name(df.withColumn(output_col, amount), "base")

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    if bucket_sums is None:
        bucket_sums = df.groupBy(group_col, bucket_col).agg(F.sum(amount))
    offsets = bucket_sums.toDF(group_col, bucket_col, offset_col).withColumn(
        offset_col,
        sum_preceding(
            F.col(offset_col), Window.partitionBy(group_col).orderBy(bucket_col)
        ),
    )
    local_total = sum_preceding(
        amount, Window.partitionBy(group_col, bucket_col).orderBy(*order_by)
    )
    totals = df.withColumn(output_col, local_total).join(
        offsets, [group_col, bucket_col], "left"
    )
    return totals.withColumn(output_col, F.col(output_col) + F.col(offset_col)).drop(
        offset_col
    )

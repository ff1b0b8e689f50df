"""Exact percentiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivier.scratch import stage

# Adjacent bins differ by about 0.4 %, and 364,000 bins cover the full range of doubles.
_BINS_PER_LOG_UNIT = 256


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute ``nb_rows``, ``nb_values`` (non-null) and each named interpolated percentile per group.

    Spark's built-in exact percentile holds all of a group's values in one task's memory. This
    counts equal values first, then sorts them in parallel within narrow log-scale bins; a value's
    position is its position within its bin plus the sizes of the lower bins.
    """
    value = F.col(value_col)
    bin_index = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    counts_df = df.groupBy(F.struct(*keys).alias("group"), value_col).agg(
        F.count("*").alias("nb_rows"), F.count(value_col).alias("nb")
    )
    counts_df = stage(
        counts_df.withColumn("band", F.coalesce(bin_index, F.lit(0))), "histogram"
    )

    group_window = Window.partitionBy("group")
    bins_df = counts_df.groupBy("group", "band").agg(F.sum("nb").alias("size"))
    bins_df = bins_df.select(
        "group",
        "band",
        (F.sum("size").over(group_window.orderBy("band")) - F.col("size")).alias(
            "below"
        ),
        F.sum("size").over(group_window).alias("nb_values"),
    )
    cumulative_count = F.col("below") + F.sum("nb").over(
        Window.partitionBy("group", "band").orderBy(value_col)
    )
    cumulative_df = counts_df.join(bins_df, ["group", "band"]).withColumn(
        "end", cumulative_count
    )

    def get_value_at(position: Column) -> Column:
        return F.max(
            F.when(
                position.between(F.col("end") - F.col("nb"), F.col("end") - 1), value
            )
        )

    def compute_percentile(fraction: float) -> Column:
        position = (F.col("nb_values") - 1) * fraction
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        interpolated = lower + (upper - lower) * (position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(interpolated)

    result_df = cumulative_df.groupBy("group", "nb_values").agg(
        F.sum("nb_rows").alias("nb_rows"),
        *[
            compute_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        ],
    )
    return result_df.select("group.*", "nb_rows", "nb_values", *fractions)

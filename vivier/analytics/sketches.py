"""Approximate aggregations using sketches whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.functions.dates import day_of, month_of, seconds_between
from vivier.functions.text import is_provided, is_usable_id, null_if_not_provided
from vivier.scratch import stage

# 2 ** 14 HyperLogLog registers take 16 kB and have a standard error of 0.8 %.
LOG_REGISTERS = 14

# A frequent-items sketch of this size has a count error of at most 0.05 % of its input rows.
# The same bound applies to the count of any name outside its top-k entries.
TRACKED_NAMES, TOP_NAMES = 10_000, 2_000

# Merge the per-task sketches across this many reducers instead of one.
_MERGE_PARTITIONS = 64

# The rank error of a percentile is at most 1 / PERCENTILE_ACCURACY of the group's rows.
PERCENTILE_ACCURACY = 2_000


def daily_summaries(observations: DataFrame) -> DataFrame:
    """Compute row counts and mergeable HLL sketches of offers and employers per source and day."""
    offer_id = F.when(is_usable_id("id"), F.col("id"))
    return observations.groupBy("source", day_of("run_ts").alias("jour")).agg(
        F.count("*").alias("nb_rows"),
        F.hll_sketch_agg(offer_id, LOG_REGISTERS).alias("offres"),
        F.hll_sketch_agg(null_if_not_provided("entreprise_nom"), LOG_REGISTERS).alias(
            "entreprises"
        ),
    )


def distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts from daily sketches by source and month, by source, and overall."""
    aggregations = [
        F.coalesce(F.sum("nb_rows"), F.lit(0)).alias("nb_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("offres")).alias("approx_offres"),
        F.hll_sketch_estimate(F.hll_union_agg("entreprises")).alias(
            "approx_entreprises"
        ),
    ]
    monthly = summaries.withColumn("mois", month_of("jour"))
    by_source = monthly.groupingSets([["source", "mois"], ["source"]], "source", "mois")
    return by_source.agg(*aggregations).unionByName(
        summaries.agg(*aggregations), allowMissingColumns=True
    )


def estimate_frequent_employers(
    observations: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Estimate which employers have at least ``min_share`` of the rows, shuffling only sketches."""
    with_employer = observations.filter(is_provided("entreprise_nom"))
    top_k = F.expr(f"approx_top_k(entreprise_nom, {TOP_NAMES}, {TRACKED_NAMES})")
    merge_groups = with_employer.groupBy(
        (F.spark_partition_id() % _MERGE_PARTITIONS).alias("merger")
    )
    summaries = stage(
        merge_groups.agg(F.count("*").alias("nb_rows"), top_k.alias("top")), "top-names"
    )
    estimates = (
        summaries.select(F.inline("top"))
        .groupBy(F.col("item").alias("entreprise_nom"))
        .agg(F.sum("count").alias("approx_rows"))
    )
    total_rows = summaries.agg(F.sum("nb_rows")).scalar()
    return estimates.filter(F.col("approx_rows") >= total_rows * min_share)


def detection_lag(staged_offers: DataFrame) -> DataFrame:
    """Compute percentiles of the hours from publication to first load, per zone and load month."""
    percentiles = (50, 90, 99)
    lag_hours = (
        seconds_between("date_publication", "date_insertion").cast("double") / 3600
    )
    lags = staged_offers.select(
        "zone_geographique",
        month_of("date_insertion").alias("mois"),
        lag_hours.alias("hours"),
    )
    lag_stats = lags.groupBy("zone_geographique", "mois").agg(
        F.count("hours").alias("nb_offres"),
        F.percentile_approx(
            "hours", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
        ).alias("lag"),
    )
    percentile_cols = {
        f"p{p}_hours": F.col("lag")[i] for i, p in enumerate(percentiles)
    }
    return (
        lag_stats.filter(F.col("nb_offres") > 0)
        .withColumns(percentile_cols)
        .drop("lag")
    )

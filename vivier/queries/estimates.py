"""Approximate metrics computed from sketches, with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vivier.analytics import sketches
from vivier.operators.marts import stg_offres
from vivier.sources.tables import read_table
from vivier.sources.warehouse import Warehouse


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct offers and employers per source and month from persisted daily sketches.

    Source subtotals have a null month, and the grand total also has a null source. Sketches merge
    without double counting, so rollups need not rescan the observations. The error is about 1%.
    """
    summaries = sketches.daily_summaries(read_table(spark, data_dir, "unified_offers"))
    stored_summaries = (
        Warehouse.scratch(spark).report("daily_summaries").write(summaries)
    )
    return sketches.distinct_counts(stored_summaries)


def approx_heavy_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employers that account for roughly 0.5% or more of all observations.

    These heavy hitters can skew any metric based on row counts. Counts come from a sketch, with an
    error of at most 0.1% of the total row count.
    """
    return sketches.estimate_frequent_employers(
        read_table(spark, data_dir, "unified_offers")
    )


def approx_detection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in hours from an offer's publication to its first load, per zone and month.

    This measures alert latency as approximate 50th, 90th and 99th percentiles. Offers without a
    parseable publication date are excluded.
    """
    return sketches.detection_lag(
        stg_offres(read_table(spark, data_dir, "silver_offres"))
    )

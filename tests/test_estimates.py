"""Test that sketch estimates match exact results within their error bounds."""

import math

from pyspark.sql import functions as F

from tests.support import sorted_rows, run_sql
from vivier.analytics.sketches import estimate_frequent_employers
from vivier.queries import estimates, estimates_sql


def test_distinct_counts(spark, data_dir):
    estimated = sorted_rows(estimates.approx_distinct_counts(spark, data_dir))
    exact = sorted_rows(run_sql(estimates_sql.EXACT_DISTINCT_COUNTS, data_dir))
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:3] == exact_row[:3]
        for estimate, count in zip(estimated_row[3:], exact_row[3:], strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def assert_heavy_hitters(
    estimated_counts: dict[str, int], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimated_counts)
    for name, estimate in estimated_counts.items():
        assert exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= max(1, 0.001 * total)


def test_frequent_employers(spark, data_dir):
    estimated_counts = dict(estimates.approx_heavy_employers(spark, data_dir).collect())
    assert_heavy_hitters(
        estimated_counts,
        dict(sorted_rows(run_sql(estimates_sql.EXACT_EMPLOYER_ROWS, data_dir))),
    )


def test_frequent_employers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id, bucket = F.col("id"), F.col("id") % 1000
    name = (
        F.when(bucket < 333, "a third")
        .when(bucket < 338, "just heavy")
        .when(bucket < 341, "too light")
        .when(row_id < 5000, "one burst")
        .otherwise(row_id.cast("string"))
    )
    employers_df = spark.range(0, 400_000, numPartitions=3).select(
        name.alias("entreprise_nom")
    )
    exact_counts = dict(sorted_rows(employers_df.groupBy("entreprise_nom").count()))
    assert_heavy_hitters(
        dict(estimate_frequent_employers(employers_df).collect()), exact_counts
    )


def test_detection_lag(spark, data_dir):
    estimated = sorted_rows(estimates.approx_detection_lag(spark, data_dir))
    exact = sorted_rows(run_sql(estimates_sql.SORTED_DETECTION_LAGS, data_dir))
    for (*group, count, p50, p90, p99), (*expected_group, lags) in zip(
        estimated, exact, strict=True
    ):
        assert (group, count) == (expected_group, len(lags))
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            lower_bound = lags[max(1, math.floor((quantile - 0.005) * count)) - 1]
            upper_bound = lags[min(count, math.ceil((quantile + 0.005) * count)) - 1]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6

"""Data quality checks for key columns. Violations are reported and never fail the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.relational.rows import union_sources


def key_counts(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Count rows (``nb_rows``) per ``key`` value in each group, including null keys."""
    return df.groupBy(*within, key).agg(F.count("*").alias("nb_rows"))


def key_violations(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per duplicate key (``unique``) and per group with null keys (``not_null``)."""
    failed_test = F.when(F.col(key).isNull(), "not_null").when(
        F.col("nb_rows") > 1, "unique"
    )
    results = key_counts(df, key, within).select(
        *within, failed_test.alias("test"), key, "nb_rows"
    )
    return results.dropna(subset="test")


def key_report(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Report the row count, null or duplicate key count, and pass status per group and test."""
    nb_rows = F.col("nb_rows")
    is_null_key = F.col(key).isNull()
    totals = key_counts(df, key, within).groupBy(*within)
    totals = totals.agg(
        F.coalesce(F.sum(nb_rows), F.lit(0)).alias("nb_rows"),
        F.coalesce(F.sum(F.when(is_null_key, nb_rows)), F.lit(0)).alias("not_null"),
        F.count_if(~is_null_key & (nb_rows > 1)).alias("unique"),
    )
    results = totals.unpivot(
        [*within, "nb_rows"], ["not_null", "unique"], "test", "failures"
    )
    passed = (F.col("failures") == 0).alias("passed")
    return results.select(*within, "test", "nb_rows", "failures", passed)


def quality_report(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str]
) -> DataFrame:
    """Run both key checks on each table in ``keys``, naming them ``<test>_<table>_<key>``."""
    return union_sources(
        *[
            key_report(tables[name], key).withColumn(
                "test", F.concat("test", F.lit(f"_{name}_{key}"))
            )
            for name, key in keys.items()
        ]
    )

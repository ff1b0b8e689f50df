"""Row-level DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vivier.functions.variants import END_SENTINEL
from vivier.session import get_shuffle_partitions

# To detect skew, rows are counted in this many hash buckets per shuffle partition.
BUCKETS_PER_PARTITION = 8


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, however often they are referenced.

    The optimizer inlines an ordinary column's expression into each filter that references it. A
    generator prevents this while still allowing predicate pushdown on other columns.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def with_parsed_json(rows: DataFrame, text: Column, **types: str) -> DataFrame:
    """Parse ``text`` once, adding ``is_json`` and a column per ``types`` entry (null if the cast fails).

    Spark's parser stops after the first value and would accept ``404 Not Found``, so the text is
    wrapped in an array whose next element must be a sentinel.
    """
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{END_SENTINEL}"]'))
    )
    is_valid = F.try_variant_get("_framed", "$[1]", "string").eqNullSafe(END_SENTINEL)
    values = {
        name: F.when(is_valid, F.try_variant_get("_framed", "$[0]", data_type))
        for name, data_type in types.items()
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(rows, _framed=wrapped_json),
        is_json=is_valid,
        **values,
    ).drop("_framed")


def spread_out(rows: DataFrame, key: Column | str) -> DataFrame:
    """Repartition ``rows`` by ``key`` across all shuffle partitions before a fan-out step.

    By default, Spark sizes tasks by their input, not their output.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), key)


def get_top_k_per_group(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rang``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so even a heavily
    skewed group shuffles at most ``k`` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rang", row_number).filter(F.col("rang") <= k)


def dedup_first(
    rows: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Nulls sort lowest."""
    return get_top_k_per_group(rows, keys, order_by, 1).drop("rang")


def dedup_last(
    rows: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Nulls sort lowest."""
    return get_top_k_per_group(rows, keys, [F.desc(name) for name in order_by], 1).drop(
        "rang"
    )


def dedup_last_within(
    rows: DataFrame, group_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply :func:`dedup_last` on ``group_col`` and ``keys``, in a shuffle that group windows can reuse.

    Only skewed groups are deduplicated first, in a separate shuffle. Detecting them takes an extra
    scan of ``group_col``, and reading them, if there are any, takes an extra scan of all columns.
    """
    keys = [group_col, *keys]
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    rows = rows.withColumn("_bucket", F.pmod(F.hash(group_col), F.lit(num_buckets)))
    skewed_buckets_df = F.broadcast(_find_skewed_buckets(rows, num_buckets))
    # Rows in a group tend to repeat the same text, so sorting them improves compression.
    unskewed_df = (
        rows.join(skewed_buckets_df, "_bucket", "left_anti")
        .drop("_bucket")
        .sortWithinPartitions(keys)
    )
    deduped_skewed_df = dedup_last(
        rows.join(skewed_buckets_df, "_bucket", "left_semi").drop("_bucket"),
        keys,
        order_by,
    )
    return dedup_last(
        spread_out(union_sources(unskewed_df, deduped_skewed_df), group_col),
        keys,
        order_by,
    )


def _find_skewed_buckets(rows: DataFrame, num_buckets: int) -> DataFrame:
    """Return the buckets with over twice the mean row count (always fewer than half of all buckets)."""
    mean_count = F.sum("count").over(Window.partitionBy()) / num_buckets
    counts_df = rows.groupBy("_bucket").count().withColumn("share", mean_count)
    return counts_df.filter(F.col("count") > 2 * F.col("share")).select("_bucket")


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def conform_schema(
    rows: DataFrame, schema: StructType, **defaults: Column
) -> DataFrame:
    """Select exactly the columns of ``schema``, filling missing ones with their default or null."""
    existing_columns = set(rows.columns)
    missing_columns = {
        field.name: defaults.get(field.name, F.lit(None)).cast(field.dataType)
        for field in schema
        if field.name not in existing_columns
    }
    return rows.withColumns(missing_columns).select(*schema.names)


def row_count(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery that other DataFrames' expressions can use."""
    return rows.agg(F.count("*")).scalar()

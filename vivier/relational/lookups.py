"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.filesystem import stored_bytes
from vivier.session import get_broadcast_threshold, get_shuffle_partitions

# Maximum number of salts per hot key, which also bounds the number of hot keys.
MAX_SALTS = 2048

# Use an IN filter instead of a join for up to this many keys.
MAX_IN_LIST_KEYS = 200


def fits_broadcast(table: DataFrame, limit: int | None = None) -> bool:
    """Check whether a table's files fit in ``limit`` bytes (default: the session's broadcast threshold)."""
    size_bytes = stored_bytes(table)
    limit = get_broadcast_threshold(table.sparkSession) if limit is None else limit
    return size_bytes is not None and size_bytes <= limit


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    limit: int | None = None,
    census: DataFrame | str | None = None,
) -> DataFrame:
    """Inner- or left-join ``rows`` to a materialized lookup ``table`` that has few rows per key.

    The table is broadcast if its files fit in ``limit`` (default: the session's broadcast threshold).
    Otherwise only hot keys, those with more than one task's share of ``rows``, are salted: their rows
    are distributed by ``spread_by``, and only their lookup entries are replicated. The salt is a
    hash, not a random number, so a retried task sends each row to the same partition.

    To avoid computing ``rows`` just to count its keys, ``census`` can name a column of ``table``
    holding each key's row count, or be a cheaper DataFrame with a similar key distribution.
    """
    if fits_broadcast(table, limit):
        return rows.join(F.broadcast(table), list(keys), how)

    num_salts = min(get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    key_hash = F.xxhash64(*keys)
    if isinstance(census, str):
        counts_df = table.select(key_hash, census)
    else:
        counts_df = (rows if census is None else census).groupBy(key_hash).count()
    is_hot = key_hash.isin(
        _find_frequent_values(counts_df.toDF("value", "count"), one_in=num_salts)
    )
    salt = F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(num_salts))).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    replicated_df = table.withColumn("_salt", F.explode(salts)).hint("merge")
    return (
        rows.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def build_key_filter(keys: DataFrame, key_col: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to rows whose ``key_col`` is in the materialized ``keys``.

    Small key sets use an IN filter, which lets the scan skip buckets and pages. Larger sets use a
    semi join, broadcast if their measured size fits; only otherwise is the large table shuffled.
    """
    keys = keys.select(key_col)
    if len(key_rows := keys.take(MAX_IN_LIST_KEYS + 1)) <= MAX_IN_LIST_KEYS:
        predicate = F.col(key_col).isin([value for (value,) in key_rows])
        return lambda table: table.filter(predicate)
    join_keys_df = F.broadcast(keys) if fits_broadcast(keys) else keys
    return lambda table: table.join(join_keys_df, key_col, "left_semi")


def _find_frequent_values(counts_df: DataFrame, one_in: int) -> list:
    """Return the values with a frequency above ``1 / one_in``; there are fewer than ``one_in``."""
    frequent_df = counts_df.filter(
        F.col("count") * one_in > counts_df.agg(F.sum("count")).scalar()
    )
    return [row.value for row in frequent_df.collect()]

"""Shared helpers for corpus operators: word matching, document keys, skew and replication."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivier.session import get_shuffle_partitions

# In JVM regexes, whitespace is only the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"

# Keys with up to this many rows stay in one task, since splitting them costs more than it saves.
HOT_KEY_ROWS = 10_000


def body() -> Column:
    """Return the ``text`` column, with null replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def to_char_class(characters: Iterable[str]) -> str:
    """Escape ASCII characters for use inside a regex character class.

    The JVM matches listed characters with a lookup table, which is several times as fast as ranges.
    """
    return "".join(rf"\x{ord(character):02x}" for character in sorted(set(characters)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used in an array lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no lowercased column name of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key(*extra_cols: str) -> Column:
    """Return a struct of two integers, ``id`` and ``version``, as a compact document key.

    Rows with equal ``doc_id``, ``text`` and ``extra_cols`` share a key. Its fields are never null
    and depend only on content, so they are stable across task retries.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(doc_id, "text", *extra_cols).alias("version"),
    )


def origin() -> Column:
    """Return the input partition ID, used as a salt to spread duplicate rows across tasks.

    Unlike a row's position within its partition, it is stable across task retries.
    """
    return F.spark_partition_id()


def find_hot_keys(key_counts: DataFrame) -> list:
    """Given (key, row count) pairs, return keys above both ``HOT_KEY_ROWS`` and one task's share.

    There are always fewer hot keys than shuffle partitions.
    """
    key_counts, size = key_counts.toDF("key", "size"), F.col("size")
    rows_per_task = key_counts.agg(F.sum(size)).scalar() / get_shuffle_partitions(
        key_counts.sparkSession
    )
    return [
        row.key
        for row in key_counts.filter(
            (size > HOT_KEY_ROWS) & (size > rows_per_task)
        ).collect()
    ]


def replicate_documents(
    docs: DataFrame, copy_counts: DataFrame, doc_key: Column
) -> DataFrame:
    """Replicate each document according to the (``doc``, ``copies``) rows of ``copy_counts``.

    ``doc_key`` is the :func:`document_key` used to build ``copy_counts``. Rows are deduplicated on
    it, both before and after the shuffle. Texts are shuffled once, and documents with very many
    copies are then spread across all tasks. ``copy_counts`` is read twice.
    """
    *keys, temp_col = (
        unique_column_name(docs, name) for name in ("id", "version", "number")
    )
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    deduped = docs.withColumns(
        dict(zip([*keys, temp_col], [doc_key["id"], doc_key["version"], tiebreaker]))
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(temp_col))
    deduped = (
        deduped.withColumn(temp_col, row_number)
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )
    copy_counts = (
        copy_counts.filter(F.col("copies") > 0)
        .select("doc.*", "copies")
        .toDF(*keys, temp_col)
    )
    joined = deduped.join(copy_counts, keys)
    is_hot_key = F.col(temp_col) > HOT_KEY_ROWS
    if not copy_counts.filter(is_hot_key).isEmpty():
        joined = joined.filter(~is_hot_key).union(
            _distribute_counts(joined.filter(is_hot_key), temp_col)
        )
    return joined.withColumn(temp_col, F.explode(F.sequence(F.lit(1), temp_col))).drop(
        *keys, temp_col
    )


def _distribute_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Split each row's ``count_col`` evenly across tasks, in chunks of at most ``HOT_KEY_ROWS``."""
    num_tasks = get_shuffle_partitions(df.sparkSession)
    task_col = unique_column_name(df, "task")
    total, task_id = F.col(count_col), F.col(task_col)
    df = df.withColumn(task_col, F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1))))
    df = df.filter(task_id < total).repartitionById(num_tasks, task_col)
    df = df.withColumn(count_col, F.ceil((total - task_id) / num_tasks)).drop(task_col)
    remaining_counts = F.sequence(total, F.lit(1), F.lit(-HOT_KEY_ROWS))
    chunk_sizes = F.transform(
        remaining_counts, lambda remaining: F.least(remaining, F.lit(HOT_KEY_ROWS))
    )
    return df.withColumn(count_col, F.explode(chunk_sizes))

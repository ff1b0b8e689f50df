"""Parquet directories bucketed by a key, so that joins on that key do not shuffle them.

Spark only tracks bucketing for catalog tables. Each directory is therefore temporarily registered
as an external table; dropping that table does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"vivier_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    rows: DataFrame, path: str, key: str, nb_buckets: int, **options: str
) -> None:
    """Write ``rows`` to a new directory. Each task writes one sorted file per bucket it holds."""
    with _temporary_catalog_table(rows.sparkSession) as table_name:
        writer = rows.write.bucketBy(nb_buckets, key).sortBy(key)
        writer.saveAsTable(table_name, "parquet", path=path, **options)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, nb_buckets: int
) -> DataFrame:
    """Read the output of :func:`write_bucketed`. The key and bucket count must match the write."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(f"""
            CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS (ignoreCorruptFiles false)
            CLUSTERED BY ({key}) INTO {nb_buckets} BUCKETS LOCATION '{location}'""")
        return spark.table(table_name)

"""Input tables, each stored as one Parquet file or directory under a shared data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vivier import schemas
from vivier.filesystem import exists


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. A missing ``optional`` table reads as empty."""
    schema = schemas.INPUT_TABLES[name]
    path = get_table_path(data_dir, name)
    if optional and not exists(spark, path):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger of announced IDs: a Parquet table, or a ``.json`` file with an array of IDs.

    A missing ledger reads as empty. A corrupt one raises an error, even in a session that ignores
    corrupt files, because treating it as empty would announce every offer again.
    """
    if not exists(spark, path):
        return create_empty_table(spark, schemas.LEDGER)
    reader = spark.read.option("ignoreCorruptFiles", "false")
    if not path.endswith(".json"):
        return reader.parquet(path).select("id_offre")
    ids = F.from_json("value", "array<string>", {"mode": "FAILFAST"})
    id_arrays_df = reader.text(path, wholetext=True).select(ids.alias("ids")).dropna()
    if id_arrays_df.isEmpty():
        raise ValueError(f"the ledger {path} holds no JSON array")
    return id_arrays_df.select(F.explode("ids").alias("id_offre")).dropna().distinct()

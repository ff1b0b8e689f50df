"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import math
import os
import time
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vivier.schemas import INPUT_TABLES


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from the rows, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict]
) -> DataFrame:
    """Build a DataFrame from the rows, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def backdate(*files: Path) -> None:
    """Set each file's access and modification times to one year ago."""
    assert files
    for file in files:
        os.utime(file, (time.time() - 365 * 86_400,) * 2)


def evaluate(spark: SparkSession, expression, texts: list[str | None]) -> list:
    """Evaluate an expression over the ``text`` column and return one value per input text."""
    df = make_df(spark, "text string", [{"text": text} for text in texts])
    return [row[0] for row in df.select(expression).collect()]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as a sorted list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table

    def to_sort_key(value) -> tuple:
        return (
            ()
            if value is None
            else (round(value, 6) if isinstance(value, float) else value,)
        )

    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [to_sort_key(value) for value in row])


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, within a float tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows, set(sorted_rows(actual)) ^ set(
        sorted_rows(expected)
    )
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the plan that ran."""
    return df._jdf.queryExecution().executedPlan().toString()

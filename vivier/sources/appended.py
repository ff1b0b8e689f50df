"""Append-only tables with support for idempotent writes."""

from __future__ import annotations

import secrets
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from vivier.filesystem import exists, make_folder
from vivier.sources.tables import create_empty_table

# Spark's default JSON timestamp format would truncate to milliseconds.
JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

# By default a stream silently skips any file that is a week older than the newest it has seen.
READ_ALL_FILES_OPTIONS = {"maxFileAge": "1000000d", "ignoreCorruptFiles": "false"}


@dataclass(frozen=True)
class AppendOnlyTable:
    """A plain directory of Parquet or JSON Lines files, whose rows are identified by ``keys``."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...] = ()
    partitions: tuple[str, ...] = ()
    file_format: str = "parquet"

    @property
    def write_options(self) -> dict[str, str]:
        """The writer options for the table's file format."""
        return JSON_WRITE_OPTIONS if self.file_format == "json" else {}

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        if not exists(self.spark, self.path):
            return create_empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "ignoreCorruptFiles", "false"
        )
        return (
            reader.format(self.file_format).load(self.path).select(*self.schema.names)
        )

    def read_stream(self) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(self.schema).options(
            **READ_ALL_FILES_OPTIONS
        )
        return reader.format(self.file_format).load(self.path)

    def missing(self, df: DataFrame, scope: Column | None = None) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table yet.

        ``scope`` is a predicate that all existing copies of the rows must satisfy. On a partition
        column it enables partition pruning.
        """
        if not exists(self.spark, self.path):
            return df
        existing_df = self.read() if scope is None else self.read().filter(scope)
        join_conditions = [df[key].eqNullSafe(existing_df[key]) for key in self.keys]
        return df.join(existing_df, join_conditions, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append all rows of ``df``.

        Each append uses its own attempt ID. With the default ID, Hadoop would also commit the
        output of completed tasks left behind by a killed job, which would duplicate their rows.
        """
        writer = df.select(*self.schema.names).write.options(**self.write_options)
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.save(
            self.path, self.file_format, "append", list(self.partitions) or None
        )

    def append_missing(self, df: DataFrame, scope: Column | None = None) -> None:
        """Append only rows with new keys, which also completes an interrupted append."""
        self.append(self.missing(df, scope))

"""Silver snapshots: one directory per run, in Parquet or, for data exchange, in CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vivier import schemas
from vivier.filesystem import glob_paths
from vivier.functions.dates import from_stamp, to_stamp
from vivier.sources.tables import create_empty_table
from vivier.sources.versioned import (
    SUCCESS_MARKER_OPTIONS,
    list_committed_versions,
    get_next_version_path,
)

# RFC 4180 CSV. Spark's defaults would trim values and treat a backslash as an escape.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable, so each must be small enough for a single task.
    "maxRecordsPerFile": "500000",
}


def read_csv_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV snapshot written by another tool, as string columns named by the header."""
    options = {name: value for name, value in CSV_OPTIONS.items() if name != "lineSep"}
    return spark.read.options(**options).csv(path)


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshots stored under ``path`` as ``v<number>/run=<yyyyMMdd_HHmmss>``.

    Older snapshots are retained. Rewriting a run supersedes its earlier snapshot, and uncommitted
    writes are never read.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    @property
    def _options(self) -> dict[str, str]:
        return CSV_OPTIONS if self.file_format == "csv" else {}

    def write(self, df: DataFrame) -> None:
        """Write one snapshot per ``run_ts`` in a single pass; empty input creates no snapshot."""
        writer = df.withColumn("run", to_stamp("run_ts")).drop("run_ts").write
        writer.options(**self._options, **SUCCESS_MARKER_OPTIONS).save(
            get_next_version_path(self.spark, self.path),
            self.file_format,
            partitionBy="run",
        )

    def read_latest(self, schema: StructType | None = None) -> DataFrame:
        """Read the snapshot with the latest ``run_ts``, found by path without scanning the others.

        ``schema`` lists the stored columns. Without it they are taken from the files, and CSV
        values are read as strings to preserve leading zeros in IDs.
        """
        committed_versions = set(list_committed_versions(self.spark, self.path))
        version_runs = (
            name.split("/run=")
            for name in glob_paths(self.spark, self.path, "v[0-9]*/run=*")
        )
        snapshots = [
            (run, version)
            for version, run in version_runs
            if version in committed_versions
        ]
        if not snapshots:
            run_schema = schemas.columns(run_ts=schemas.TIME)
            return create_empty_table(
                self.spark, schemas.columns(run_schema, schema or schemas.SILVER)
            )
        run, version = max(snapshots)
        snapshot_df = self.spark.read.options(**self._options).load(
            f"{self.path}/{version}/run={run}", self.file_format, schema
        )
        if "line_no" in snapshot_df.columns:
            snapshot_df = snapshot_df.withColumn(
                "line_no", F.col("line_no").cast("long")
            )
        return snapshot_df.select(from_stamp(F.lit(run)).alias("run_ts"), "*")

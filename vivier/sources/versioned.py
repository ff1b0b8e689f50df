"""Versioned Parquet tables that support full replacement and upserts without overwriting files.

Each write goes to a new numbered directory and is committed once Spark writes its ``_SUCCESS``
marker. An interrupted job therefore leaves the table unchanged, and a job may read the table that
it is replacing. Concurrent writers are not supported.

    v000000001              the full table
    v000000002-patch        rows to upsert by key
    v000000003-buckets64    the full table, bucketed by its key
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vivier.filesystem import glob_paths, qualify_path, stored_bytes
from vivier.relational.rows import conform_schema, dedup_last, union_sources
from vivier.sources.bucketed import read_bucketed, write_bucketed
from vivier.sources.tables import create_empty_table

_PATCH, _BUCKETS = "-patch", "-buckets"

MIN_BUCKETS = 4

# Some clusters disable the _SUCCESS marker, so every version write enables it explicitly.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def list_committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the directory names of the committed versions, oldest first."""
    return [
        marker.split("/")[0] for marker in glob_paths(spark, path, "v[0-9]*/_SUCCESS")
    ]


def get_next_version_path(spark: SparkSession, path: str) -> str:
    """Return the next version's qualified path, numbered after all others, committed or not."""
    version_numbers = [
        int(name[1:].partition("-")[0]) for name in glob_paths(spark, path, "v[0-9]*")
    ]
    return qualify_path(spark, f"{path}/v{max(version_numbers, default=0) + 1:09d}")


def _parse_bucket_count(version: str | None) -> int | None:
    _, separator, bucket_count = (version or "").partition(_BUCKETS)
    return int(bucket_count) if separator else None


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table made up of its latest full version and the patches written since.

    ``initial`` is the content before the first write; it is read in place, not copied.
    Without ``schema`` the columns are inferred from the files. Patches and buckets need ``schema``
    and ``key``. Once bucketed, a table keeps its bucket count until a writer requests another;
    with ``bucket_bytes``, the count doubles whenever the buckets would exceed that size.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    key: str | None = None
    initial: DataFrame | None = None
    max_patches: int = 16
    nb_buckets: int | None = None
    bucket_bytes: int | None = None

    def read(self) -> DataFrame:
        """Read the current rows. Schema columns that were never written are null."""
        base_version, patches = self._current()
        base_df = (
            self._read_full(base_version)
            if base_version
            else self._before_first_write()
        )
        if not patches:
            return base_df
        patches_df = self._scan(*patches).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        latest_df = dedup_last(
            self._dealt_like(base_version, patches_df), [self.key], ["_file"]
        ).drop("_file")
        return self._without(base_df, patches_df).unionByName(latest_df)

    def write(self, df: DataFrame) -> DataFrame:
        """Replace the table's content and return the newly written version."""
        nb_buckets = self._wanted_buckets(df)
        partitioned_df = df.repartition(nb_buckets, self.key) if nb_buckets else df
        self._write_full(partitioned_df, nb_buckets)
        return replace(self, schema=self.schema or df.schema).read()

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` by key and write a new full version.

        The existing rows are shuffled once if the bucket count changes, and otherwise not at all.
        """
        (base_version, _), current_df = self._current(), self.read()
        combined_df = union_sources(
            current_df, updates_df.withColumn("_is_new", F.lit(True))
        )
        if (nb_buckets := self._wanted_buckets(combined_df)) == _parse_bucket_count(
            base_version
        ):
            merged_df = self._without(current_df, updates_df).unionByName(
                self._dealt_like(base_version, updates_df)
            )
        else:
            merged_df = dedup_last(
                combined_df.repartition(nb_buckets, self.key), [self.key], ["_is_new"]
            )
        self._write_full(merged_df.drop("_is_new"), nb_buckets)

    def patch(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` by key, at a cost proportional to its size, not the table's.

        After ``max_patches`` patches the table is compacted, which keeps reads cheap.
        """
        if len(self._current()[1]) < self.max_patches:
            updates_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                get_next_version_path(self.spark, self.path) + _PATCH
            )
        else:
            self.merge(updates_df)

    def join_sides(self, other_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the current rows and ``other_df``, co-partitioned for a join if bucketed."""
        base_version, _ = self._current()
        current_df = (
            self.read().hint("merge")
            if _parse_bucket_count(base_version)
            else self.read()
        )
        return current_df, self._dealt_like(base_version, other_df)

    def is_unwritten(self) -> bool:
        """Return whether the table has no full version yet, and so still depends on ``initial``."""
        return self._current()[0] is None

    def superseded(self) -> list[str]:
        """List the directories that new readers do not need. Expiry is up to the table's owner."""
        base_version, _ = self._current()
        versions = glob_paths(self.spark, self.path, "v[0-9]*")
        return [
            f"{self.path}/{version}"
            for version in versions
            if base_version and version < base_version
        ]

    def _current(self) -> tuple[str | None, list[str]]:
        """Return the latest full version and the patches committed after it."""
        versions = list_committed_versions(self.spark, self.path)
        base_version = max(
            (version for version in versions if not version.endswith(_PATCH)),
            default=None,
        )
        return base_version, [
            version
            for version in versions
            if not base_version or version > base_version
        ]

    def _wanted_buckets(self, df: DataFrame) -> int | None:
        current_buckets = _parse_bucket_count(self._current()[0])
        if self.nb_buckets or not self.bucket_bytes:
            return self.nb_buckets or current_buckets
        required_buckets = (
            1 << ((stored_bytes(df) or 0) // self.bucket_bytes).bit_length()
        )
        return max(required_buckets, current_buckets or MIN_BUCKETS)

    def _dealt_like(self, version: str | None, df: DataFrame) -> DataFrame:
        nb_buckets = _parse_bucket_count(version)
        return df.repartition(nb_buckets, self.key) if nb_buckets else df

    def _write_full(self, partitioned_df: DataFrame, nb_buckets: int | None) -> None:
        version_path = get_next_version_path(self.spark, self.path)
        if nb_buckets:
            version_path += f"{_BUCKETS}{nb_buckets}"
            write_bucketed(
                partitioned_df,
                version_path,
                self.key,
                nb_buckets,
                **SUCCESS_MARKER_OPTIONS,
            )
        else:
            partitioned_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(version_path)

    def _read_full(self, version: str) -> DataFrame:
        if nb_buckets := _parse_bucket_count(version):
            version_path = qualify_path(self.spark, f"{self.path}/{version}")
            return read_bucketed(
                self.spark, version_path, self.schema, self.key, nb_buckets
            )
        return self._scan(version)

    def _scan(self, *versions: str) -> DataFrame:
        reader = self.spark.read.option("ignoreCorruptFiles", "false")
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*[f"{self.path}/{version}" for version in versions])

    def _before_first_write(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"{self.path} has not been written yet")
        if self.initial is None:
            return create_empty_table(self.spark, self.schema)
        return conform_schema(self.initial, self.schema)

    def _without(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return df.join(updates_df.select(self.key), self.key, "left_anti")

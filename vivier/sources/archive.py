"""The Bronze file archive: a directory tree of JSON files, one per board and run."""

from __future__ import annotations

import re
from urllib.parse import urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vivier import schemas
from vivier.filesystem import exists, full_uri
from vivier.sources.tables import create_empty_table


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _percent_encode_path(path: Column) -> Column:
    """Percent-encode a path to prevent path traversal and names that Spark treats as hidden."""
    encoded_path = F.url_encode(path)
    for pattern, replacement in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"(?<!\A|%2F)%2F(?!\z)", "/"),
        (r"(?<=\A|/)\.|\.(?=_COPYING_)", "%2E"),
        (r"(?<=\A|/)_", "%5F"),
    ):
        encoded_path = F.regexp_replace(encoded_path, pattern, replacement)
    return encoded_path


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per archive file, with its percent-decoded relative path and full text.

    Spark packs small files into tasks, and does not list zero-byte files.
    """
    if not exists(spark, archive_dir):
        return create_empty_table(spark, schemas.ARCHIVE_FILES)
    depth = urlsplit(full_uri(spark, archive_dir)).path.rstrip("/").count("/")
    prefix_pattern = rf"\A[^:]+:(?://[^/]*)?+(?:/[^/]*){{{depth}}}/"
    relative_path = _percent_decode(
        F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    )
    files_df = spark.read.load(archive_dir, "binaryFile", recursiveFileLookup=True)
    return files_df.select(relative_path.alias("name"), "content").select(
        _percent_decode(F.col("name")).alias("file_path"),
        F.col("content").cast("string"),
    )


def restore_archive(files_df: DataFrame, archive_dir: str) -> None:
    """Extract an archive stored as a (file_path, content) table into ``archive_dir``.

    Each task writes its own rows, and task retries are idempotent. An empty file is written as a
    blank line, so that it is listed and reported as unreadable.
    """
    # Arrow uses the "s3" scheme where Hadoop uses "s3a".
    uri = re.sub(r"\As3a:", "s3:", full_uri(files_df.sparkSession, archive_dir))

    def write_files(batches):
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{name}" for name in batch["name"].to_pylist()]
            for parent in {path.rpartition("/")[0] for path in paths}:
                fs.create_dir(parent)
            for path, content in zip(paths, batch["content"], strict=True):
                with fs.open_output_stream(path, compression=None) as file:
                    file.write(content.as_buffer())
        yield from ()

    content = F.when(F.col("content") != "", F.col("content")).otherwise("\n")
    encoded_df = files_df.filter(F.col("file_path") != "").select(
        _percent_encode_path(F.col("file_path")).alias("name"), content.alias("content")
    )
    encoded_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()

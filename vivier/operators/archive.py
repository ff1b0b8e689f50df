"""Parse Bronze archive files, given as (file_path, content) rows, into records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.functions.dates import from_stamp
from vivier.functions.variants import is_object
from vivier.relational.rows import with_parsed_json

# Archive file name prefix for each job board.
FILE_PREFIXES = {
    "francetravail": "offres_idf_lille_data_",
    "linkedin": "linkedin_offres_",
    "adzuna": "adzuna_offres_",
}

AUDIT_COLUMNS = ("file_path", "source", "run_ts", "state", "nb_records", "nb_skipped")


def _parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into the audit columns and an ``items`` array holding its offer list."""
    path = F.col("file_path")
    items = F.coalesce("bare_array", "envelope.resultats")
    file_name = F.substring_index(path, "/", -1)
    sources = [
        F.when(file_name.startswith(prefix), board)
        for board, prefix in FILE_PREFIXES.items()
    ]
    state = (
        F.when(~path.endswith(".json"), "ignored")
        .when(~F.col("is_json"), "unreadable")
        .when(items.isNull(), "bad_shape")
        .when(F.size(items) == 0, "empty")
        .otherwise("ok")
    )
    parsed = with_parsed_json(
        files,
        F.when(path.endswith(".json"), F.col("content")),
        bare_array="array<variant>",
        envelope="struct<resultats: array<variant>>",
    )
    return parsed.withColumn(
        "nb_records", _array_size_or_zero(F.filter(items, is_object))
    ).select(
        path,
        F.coalesce(*sources).alias("source"),
        from_stamp(F.regexp_extract(path, r"(\d{8}_\d{6})\.json\z", 1)).alias("run_ts"),
        state.alias("state"),
        "nb_records",
        (_array_size_or_zero(items) - F.col("nb_records")).alias("nb_skipped"),
        items.alias("items"),
    )


def _array_size_or_zero(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0)).cast("long")


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's source, run timestamp, ``state``, and record and skipped item counts."""
    return _parse_files(files).select(*AUDIT_COLUMNS)


def unpack_files(files: DataFrame) -> DataFrame:
    """Explode each file's items alongside its audit columns; a file with no items keeps one row."""
    exploded_items = F.posexplode_outer("items").alias("item_index", "item")
    return _parse_files(files).select(*AUDIT_COLUMNS, exploded_items)


def archive_records(files: DataFrame) -> DataFrame:
    """Return one row per record in each readable file, with its index in the file."""
    records = unpack_files(files).filter(is_object(F.col("item")))
    return records.select("file_path", "source", "run_ts", "item_index", "item")

"""Bronze layer queries: ingest, audit and harmonize raw job board data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivier.analytics import profiling
from vivier.functions.variants import key_count
from vivier.operators import archive, harmonize, responses
from vivier.plans.bronze import (
    compact_archive,
    land_responses,
    read_landed_records,
    quarantine_failures,
    read_quarantined_responses,
)
from vivier.sources.tables import read_table
from vivier.sources.warehouse import Warehouse

EXCERPT_LENGTH = 200


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one raw record per key, source and run into Bronze and return the written records.

    Overlapping searches produce duplicates within a run; the last occurrence is kept, and records
    without a key are dropped. Full records are stored as JSON so that future rules can read
    currently unused fields. Failed responses are quarantined without blocking the rest.
    """
    warehouse = Warehouse.scratch(spark)
    land_responses(warehouse, read_table(spark, data_dir, "api_responses"))
    return read_landed_records(warehouse.bronze).withColumn("item", F.to_json("item"))


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed responses in full and return each with its reason and a body excerpt.

    For triage, the reason is the first that applies of ``unknown_source``, ``no_answer``,
    ``http_error``, ``bad_json`` and ``bad_shape``. An empty search result is not a failure.
    """
    warehouse = Warehouse.scratch(spark)
    quarantine_failures(warehouse, read_table(spark, data_dir, "api_responses"))
    excerpt = F.substring("body", 1, EXCERPT_LENGTH)
    return (
        read_quarantined_responses(warehouse.bronze)
        .withColumn("body_start", excerpt)
        .drop("body")
    )


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures, records and first-seen offers per source and day.

    A source can be stale even when every request succeeds: it returns records but no new offers.
    Duplicate captures of a response are counted once.
    """
    return responses.source_health(read_table(spark, data_dir, "api_responses"))


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source, parse status and record count of each archive file.

    Source and run are parsed from the file name. ``state`` is ``ok``, or the reason the file yields
    no records: ``ignored`` (not a .json file), ``unreadable``, ``bad_shape`` or ``empty``.
    """
    return archive.audit_files(read_table(spark, data_dir, "bronze_files"))


def bronze_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into JSON Lines partitioned by source and day, and return the result.

    Small multiline JSON files are slow to open and not splittable. Each record keeps all its
    fields, plus its file path and index in that file, which also makes compaction idempotent.
    """
    warehouse = Warehouse.scratch(spark)
    compact_archive(warehouse, read_table(spark, data_dir, "bronze_files"))
    return warehouse.compacted_archive.read().select(
        "file_path",
        "item_index",
        "source",
        "run_date",
        key_count(F.col("item")).alias("nb_keys"),
        F.to_json("item").alias("item"),
    )


def bronze_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's fields and types over time to detect schema drift.

    One row per source, top-level key and JSON type, with its share of the source's records.
    A late ``first_run`` indicates a new field; two types for one key indicate a type change.
    """
    return profiling.field_profile(read_table(spark, data_dir, "bronze_records"))


def harmonize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the parseable records from all sources into a common offer schema.

    LinkedIn and Adzuna use several names for the same field, so the alternatives are coalesced.
    They have no apprenticeship flag, so it is inferred from the text. Records are not cleaned or
    deduplicated at this stage.
    """
    return harmonize.harmonize_records(read_table(spark, data_dir, "bronze_records"))

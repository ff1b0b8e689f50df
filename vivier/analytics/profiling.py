"""Schema and completeness profiling for job board data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier import schemas
from vivier.functions.text import PLACEHOLDERS
from vivier.functions.variants import json_type
from vivier.relational.rows import with_parsed_json
from vivier.scratch import stage

TEXT_FIELDS = tuple(
    field.name for field in schemas.FLAT_OFFER if field.dataType == schemas.TEXT
)


def field_profile(records: DataFrame) -> DataFrame:
    """Return the record count and first and last run per job board, top-level key and JSON type.

    Each record is reduced to its schema before any shuffle, and identical schemas are aggregated
    before being exploded into fields.
    """

    def to_typed_field(entry: Column) -> Column:
        return F.struct(
            entry["key"].alias("field"), json_type(entry["value"]).alias("json_type")
        )

    parsed = with_parsed_json(records, F.col("item"), fields="map<string,variant>")
    record_schema = F.transform(F.map_entries("fields"), to_typed_field).alias("shape")
    schema_counts = (
        parsed.filter(F.col("fields").isNotNull())
        .select(*schemas.OBSERVATION.names, record_schema)
        .distinct()
        .groupBy("source", "shape")
        .agg(
            F.count("*").alias("nb"),
            F.min("run_ts").alias("first"),
            F.max("run_ts").alias("last"),
        )
    )
    schema_counts = stage(schema_counts, "shapes")
    totals = schema_counts.groupBy("source").agg(F.sum("nb").alias("total"))
    profile = (
        schema_counts.select("*", F.inline("shape"))
        .groupBy("source", "field", "json_type")
        .agg(
            F.sum("nb").alias("nb_records"),
            F.min("first").alias("first_run"),
            F.max("last").alias("last_run"),
        )
    )
    share = (F.col("nb_records") / F.col("total")).alias("share")
    return profile.join(totals, "source").select(
        "source", "field", "json_type", "nb_records", share, "first_run", "last_run"
    )


def column_completeness(
    offers: DataFrame, columns: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Count null, empty, placeholder and populated values per job board and text column.

    All columns are profiled in a single aggregation, and only its result is unpivoted.
    """

    def build_metrics(name: str) -> Column:
        value = F.col(name)
        is_present = ~value.isin("", *PLACEHOLDERS)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(value.isNull()).alias("nb_null"),
            F.count_if(value == "").alias("nb_empty"),
            F.count_if(is_present).alias("nb_present"),
            F.max(F.when(is_present, F.length(value))).alias("max_length"),
        )

    metrics = offers.groupBy("source").agg(
        F.count("*").alias("total"),
        F.array(*map(build_metrics, columns)).alias("measures"),
    )
    total = F.col("total")
    present_count = F.col("nb_present")
    return metrics.select("source", total, F.inline("measures")).select(
        "source",
        "column_name",
        "nb_null",
        "nb_empty",
        (total - F.col("nb_null") - F.col("nb_empty") - present_count).alias(
            "nb_placeholder"
        ),
        present_count,
        (present_count / total).alias("fill_rate"),
        "max_length",
    )

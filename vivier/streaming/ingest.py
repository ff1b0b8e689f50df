"""Streaming ingestion of responses into Bronze and Silver, processing each record exactly once."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vivier import schemas
from vivier.operators.responses import unpack_responses
from vivier.operators.silver import build_silver_with_flags
from vivier.plans.bronze import select_records, with_partition_columns
from vivier.relational.rows import conform_schema
from vivier.rules import DEFAULT_RULES, Rules
from vivier.sources.appended import AppendOnlyTable
from vivier.sources.stream_sinks import start_append_sink
from vivier.sources.warehouse import Warehouse
from vivier.streaming.repeats import deduplicate_stream

OFFERS, UNREADABLE = "offers", "unreadable"


def get_streaming_bronze_table(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the sink table of :func:`start_landing`, with the same layout as batch Bronze."""
    return replace(warehouse.bronze, path=f"{warehouse.root}/streamed/bronze")


def start_landing(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate responses, append their records to Bronze and quarantine failures.

    The deduplication state stores only request numbers.
    """
    unpacked_df = unpack_responses(deduplicate_stream(responses, ["request_no"]))
    bronze_df = unpacked_df.filter(
        F.col("item").isNotNull() | F.col("reason").isNotNull()
    )
    table = get_streaming_bronze_table(warehouse)
    checkpoint = warehouse.checkpoint("landing")
    return start_append_sink(
        with_partition_columns(bronze_df), table, checkpoint, interval
    )


def read_bronze_stream(warehouse: Warehouse) -> DataFrame:
    """Stream the records written by :func:`start_landing` as input for :func:`start_refining`."""
    return select_records(get_streaming_bronze_table(warehouse).read_stream())


def _get_streaming_silver_table(warehouse: Warehouse) -> AppendOnlyTable:
    position_schema = schemas.columns(request_no=schemas.LONG, item_index=schemas.INT)
    schema = schemas.columns(
        schemas.BRONZE_RECORDS, position_schema, schemas.SILVER, area=schemas.TEXT
    )
    path = f"{warehouse.root}/streamed/silver"
    return AppendOnlyTable(warehouse.spark, path, schema, partitions=("area",))


def start_refining(
    warehouse: Warehouse,
    records: DataFrame,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Append records that pass screening to Silver and quarantine malformed items.

    Both outputs share one write, so each record is parsed once. The query is stateless and needs
    no shuffle. Records are indexed by ``pos``, or by their position within a response if they come
    from :func:`start_landing`.
    """
    is_malformed = ~F.col("readable")
    filtered_df = build_silver_with_flags(records, rules).filter(
        is_malformed | F.col("passed")
    )
    silver_df = filtered_df.withColumns(
        {
            "area": F.when(is_malformed, UNREADABLE).otherwise(OFFERS),
            "item": F.when(is_malformed, F.col("item").cast("string")),
        }
    )
    table = _get_streaming_silver_table(warehouse)
    checkpoint = warehouse.checkpoint("refining")
    return start_append_sink(
        conform_schema(silver_df, table.schema), table, checkpoint, interval
    )


def read_silver_stream(warehouse: Warehouse) -> DataFrame:
    """Stream the Silver rows written by :func:`start_refining` for downstream loading."""
    return (
        _get_streaming_silver_table(warehouse)
        .read_stream()
        .filter(F.col("area") == OFFERS)
        .drop("item")
    )


def read_silver_rows(warehouse: Warehouse) -> DataFrame:
    """Read the Silver rows written by :func:`start_refining` as a batch DataFrame."""
    offers_df = (
        _get_streaming_silver_table(warehouse).read().filter(F.col("area") == OFFERS)
    )
    return offers_df.select(*schemas.OBSERVATION.names, *schemas.SILVER.names)


def read_malformed_records(warehouse: Warehouse) -> DataFrame:
    """Read the raw records that :func:`start_refining` could not parse."""
    malformed_df = (
        _get_streaming_silver_table(warehouse)
        .read()
        .filter(F.col("area") == UNREADABLE)
    )
    return malformed_df.select(*schemas.BRONZE_RECORDS.names)

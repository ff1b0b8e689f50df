"""Bronze layer: ingest raw job board data in full."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier import schemas
from vivier.filesystem import exists
from vivier.functions.dates import day_of, time_literal, to_stamp
from vivier.operators.archive import archive_records, audit_files
from vivier.operators.responses import (
    BOARDS,
    failed_responses,
    extract_records_and_failures,
)
from vivier.relational.rows import conform_schema
from vivier.scratch import staged
from vivier.session import run_concurrently
from vivier.sources.appended import AppendOnlyTable
from vivier.sources.warehouse import Warehouse
from vivier.sources.web import DEFAULT_CLIENT_CONFIG, Client, Headers, fetch_responses

# Bronze is append-only. An override row marks a key that reappears later in the same run.
RECORDS = "records"
QUARANTINE = "quarantine"
OVERRIDES = "overrides"

_RECORD_KEY = ["source", "run_ts", "offer_key"]


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Add the partition columns, so that a single write lands both records and failures."""
    source = F.col("source")
    return df.withColumns(
        {
            "area": F.when(F.col("reason").isNull(), RECORDS).otherwise(QUARANTINE),
            "board": F.when(source.isin(*BOARDS), source).otherwise("unknown"),
            "run": to_stamp("run_ts"),
        }
    )


def collect_offers(
    warehouse: Warehouse,
    requests: DataFrame,
    now: datetime,
    headers: Mapping[str, Headers],
    client_config: Client = DEFAULT_CLIENT_CONFIG,
) -> None:
    """Send the search requests to the job boards and land the responses as run ``now``.

    A retry of the run sends only the requests that have no records in Bronze yet.
    """
    landed = warehouse.bronze.read().filter(F.col("run") == to_stamp(time_literal(now)))
    pending = requests.join(select_records(landed), "request_no", "left_anti")
    with staged(
        fetch_responses(pending, now, headers, client_config), "responses"
    ) as responses:
        land_responses(warehouse, responses)


def land_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Append the responses' records to Bronze, and quarantine the responses that failed.

    A run may be landed in batches, in any order and repeatedly; the last record per key wins.
    """
    _append_to_bronze(warehouse, extract_records_and_failures(responses), responses)


def quarantine_failures(warehouse: Warehouse, responses: DataFrame) -> None:
    """Quarantine the responses that failed, without landing any record."""
    _append_to_bronze(
        warehouse,
        conform_schema(failed_responses(responses), schemas.LANDING),
        responses,
    )


def _record_position() -> Column:
    return F.struct("request_no", "item_index")


def _append_to_bronze(
    warehouse: Warehouse, rows: DataFrame, responses: DataFrame
) -> None:
    """Append rows idempotently, checking Bronze only from the oldest response's run onward."""
    bronze = warehouse.bronze
    rows = with_partition_columns(rows)
    if exists(warehouse.spark, bronze.path):
        oldest_run = responses.agg(to_stamp(F.min("run_ts"))).scalar()
        rows = _find_pending_writes(
            rows, bronze.read().filter(F.col("run") >= oldest_run)
        )
    bronze.append(rows)


def _find_pending_writes(incoming: DataFrame, landed: DataFrame) -> DataFrame:
    """Return rows positioned after all landed rows with the same key, plus any required overrides.

    Rows and overrides are checked independently, so a retry completes a partial append.
    """
    area, position = F.col("area"), _record_position()
    dedup_key = F.struct(
        *_RECORD_KEY, F.when(area == QUARANTINE, F.col("request_no")).alias("failure")
    )
    landed_positions = landed.groupBy(dedup_key.alias("slot")).agg(
        F.min(position).alias("first"),
        F.max(F.when(area != OVERRIDES, position)).alias("last"),
        F.max(F.when(area == OVERRIDES, position)).alias("overriding"),
    )

    def is_after(position_col: str) -> Column:
        return F.isnull(position_col) | (position > F.col(position_col))

    needs_override = (position > F.col("first")) & is_after("overriding")
    areas = F.array(F.when(is_after("last"), area), F.when(needs_override, OVERRIDES))
    pending = incoming.withColumn("slot", dedup_key).join(
        landed_positions, "slot", "left"
    )
    pending = pending.withColumn("area", F.explode(areas)).dropna(subset="area")
    return pending.withColumn("item", F.when(area == RECORDS, F.col("item")))


def drop_overridden_records(records: DataFrame, bronze: AppendOnlyTable) -> DataFrame:
    """Drop rows whose source record was superseded by a later one with the same key and run."""
    if not exists(bronze.spark, f"{bronze.path}/area={OVERRIDES}"):
        return records
    overrides = bronze.read().filter(F.col("area") == OVERRIDES)
    overrides = overrides.groupBy(_RECORD_KEY).agg(
        F.max(_record_position()).alias("overriding")
    )
    is_current = F.isnull("overriding") | (_record_position() >= F.col("overriding"))
    return (
        records.join(overrides, _RECORD_KEY, "left")
        .filter(is_current)
        .select(*records.columns)
    )


def select_records(bronze_df: DataFrame) -> DataFrame:
    """Select the records partition of Bronze, with ``item`` as a variant."""
    records = bronze_df.filter(F.col("area") == RECORDS)
    return records.select(
        "source", "run_ts", "offer_key", "request_no", "item_index", "item"
    )


def read_landed_records(bronze: AppendOnlyTable) -> DataFrame:
    """Read all Bronze records, excluding those overridden later in the same run."""
    return drop_overridden_records(select_records(bronze.read()), bronze)


def read_quarantined_responses(bronze: AppendOnlyTable) -> DataFrame:
    """Read all failed responses, with their full bodies and failure reasons."""
    failures = bronze.read().filter(F.col("area") == QUARANTINE)
    return failures.select(*schemas.RESPONSES.names, "reason")


def compact_archive(warehouse: Warehouse, files: DataFrame) -> None:
    """Compact small, unsplittable archive files into JSON Lines partitioned by board and day.

    Rebalancing produces few files for low-volume days and splits high-volume days across tasks.
    Files that yield no records are listed in the ``files_left_out`` report.
    """
    table = warehouse.compacted_archive
    records = archive_records(files).withColumn("run_date", day_of("run_ts"))
    skipped_files = audit_files(files).filter(F.col("nb_records") == 0)
    run_concurrently(
        warehouse.spark,
        lambda: table.append(
            table.missing(records).hint("rebalance", *table.partitions)
        ),
        lambda: warehouse.report("files_left_out").write(skipped_files),
    )

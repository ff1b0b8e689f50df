"""Entry points for inspecting Silver snapshots and loading them into the offer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vivier.operators import quality, snapshots, upsert
from vivier.plans.gold import load_snapshot, replay_snapshots
from vivier.queries.inputs import RUN_TS, ledger, create_scratch_warehouse
from vivier.sources.tables import read_table, get_table_path
from vivier.sources.warehouse import Warehouse


def _read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.get_latest_snapshot(
        read_table(spark, data_dir, "silver_snapshots")
    )


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot into the offer table and return the updated table.

    New IDs are inserted with the run timestamp. Existing rows are updated, except for contract
    type, contract nature and both dates. No rows are deleted. The load also records new offers for
    alerting, logs row counts and publishes the views.

    The snapshot is read without a fixed schema because it may include its own zone column.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    pending_snapshots = spark.read.parquet(get_table_path(data_dir, "silver_snapshots"))
    load_snapshot(warehouse, snapshots.get_latest_snapshot(pending_snapshots), RUN_TS)
    return warehouse.offers.read()


def snapshot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all pending snapshots in one load and return the updated offer table.

    After an outage, this matches loading them sequentially at the cost of a single load. A new
    offer takes its dates from its earliest snapshot and its updatable columns from its latest.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_snapshots(warehouse, read_table(spark, data_dir, "silver_snapshots"), RUN_TS)
    return warehouse.offers.read()


def new_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers in the latest snapshot that are not yet stored, with a notification flag.

    The first row per ID is kept. ``to_notify`` is false for offers already in the notification
    ledger, which can happen after the offer table is rebuilt.
    """
    existing_offers = read_table(spark, data_dir, "silver_offres")
    return snapshots.new_offers(
        _read_latest_snapshot(spark, data_dir), existing_offers, ledger(spark, data_dir)
    )


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that loading the latest snapshot would insert, update and drop.

    Returns a single-row dry-run summary to catch a bad snapshot before loading. A row is dropped
    if its ID is blank or is duplicated later in the snapshot.
    """
    return upsert.load_stats(
        read_table(spark, data_dir, "silver_offres"),
        _read_latest_snapshot(spark, data_dir),
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers added, removed or edited between consecutive snapshots.

    The offer table does not track edits or removals. For edits, ``changed_columns`` lists the
    columns that differ. An offer that reappears after a gap counts as added again.
    """
    return snapshots.snapshot_changes(read_table(spark, data_dir, "silver_snapshots"))


def snapshot_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot's key, write a pass/fail report and return the violations.

    Loading silently drops null IDs and keeps only the last row per duplicate ID; this reports how
    many rows are affected. Failed checks do not raise an error.
    """
    snapshot_rows = read_table(spark, data_dir, "silver_snapshots")
    check_results = quality.key_report(snapshot_rows, "id_offre", within=["run_ts"])
    Warehouse.scratch(spark).report("snapshot_key_checks").write(check_results)
    return quality.key_violations(snapshot_rows, "id_offre", within=["run_ts"])

"""Shared entry point inputs: the run timestamp and a warehouse seeded from the input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vivier.sources.tables import read_ledger, read_table, get_table_path
from vivier.sources.warehouse import Warehouse

# A fixed timestamp keeps entry points deterministic. Jobs in vivier.plans take it as an argument.
RUN_TS = datetime(2026, 7, 13, 8)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the notification ledger, or return an empty DataFrame if ``data_dir`` has none."""
    return read_ledger(spark, get_table_path(data_dir, "notified_ids"))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, with_ledger: bool = False
) -> Warehouse:
    """Create a scratch warehouse seeded with the offers stored in ``data_dir``."""
    return Warehouse.scratch(
        spark,
        initial_offers=read_table(spark, data_dir, "silver_offres", optional=True),
        initial_ledger=ledger(spark, data_dir) if with_ledger else None,
    )

"""End-to-end queries for the daily job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivier.analytics.lineage import trace_records
from vivier.functions.dates import time_literal
from vivier.operators.alerts import with_alert_counts
from vivier.plans.bronze import land_responses
from vivier.plans.daily import load_latest_snapshot, run_daily, update_gold
from vivier.plans.silver import build_snapshot_from_bronze
from vivier.queries.inputs import RUN_TS, ledger, create_scratch_warehouse
from vivier.scratch import create_scratch_dir
from vivier.sources.tables import read_table

EARLIER_RUN_TS = datetime(2026, 7, 10)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on the captured responses and return the updated offer table.

    Responses are ingested into Bronze, screened into a Silver snapshot and upserted. Alerts are
    queued for new offers, and the views, star schema and key checks are refreshed. A failed source
    does not block the others, and the job is idempotent.
    """
    warehouse = run_daily(
        read_table(spark, data_dir, "api_responses"),
        create_scratch_dir(spark, "warehouse"),
        RUN_TS,
        initial_offers=read_table(spark, data_dir, "silver_offres", optional=True),
        initial_ledger=ledger(spark, data_dir),
    )
    return warehouse.offers.read()


def scheduled_runs_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate two runs, where the second fails before queueing alerts and is retried.

    This is the worst-case failure point, since the retry no longer sees the loaded offers as new.
    Returns the final offer table with each offer's queued alert count, which must match that of
    two uninterrupted runs.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, with_ledger=True)
    responses = read_table(spark, data_dir, "api_responses")
    in_first_run = F.col("run_ts") < time_literal(EARLIER_RUN_TS)

    land_responses(warehouse, responses.filter(in_first_run))
    build_snapshot_from_bronze(warehouse, EARLIER_RUN_TS)
    update_gold(warehouse, EARLIER_RUN_TS)

    land_responses(warehouse, responses.filter(~in_first_run))
    build_snapshot_from_bronze(warehouse, RUN_TS)
    # Simulate the Gold task failing right after its upsert, then retry it from the start.
    load_latest_snapshot(warehouse, RUN_TS)
    update_gold(warehouse, RUN_TS)

    return with_alert_counts(warehouse.offers.read(), warehouse.outbox.read())


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each source record to its outcome in the daily job.

    This explains why an offer was not announced, without running the job. ``fate`` is the record's
    final outcome, and ``failed_test`` is the first screening check it fails.
    """
    responses = read_table(spark, data_dir, "api_responses")
    stored_offers = read_table(spark, data_dir, "silver_offres", optional=True)
    return trace_records(responses, stored_offers, ledger(spark, data_dir))

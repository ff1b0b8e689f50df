"""Queries that replay each streaming job over its full input, restarting after every increment."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivier.functions.variants import key_count
from vivier.operators.alerts import with_alert_counts
from vivier.plans.bronze import read_landed_records
from vivier.queries.inputs import create_scratch_warehouse
from vivier.sources.tables import read_table
from vivier.sources.warehouse import Warehouse
from vivier.streaming import ingest, loading, monitors
from vivier.streaming.arrivals import replay
from vivier.streaming.chain import start_chain


def stream_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline as chained streams and return the final offers with queued alert counts.

    Responses are ingested into Bronze and transformed into Silver, which is upserted into the offers
    table and triggers alerts. A new offer is timestamped with the earliest run in which it passed
    screening. Arrival order and restarts do not affect the result.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, with_ledger=True)
    replay(
        partial(start_chain, warehouse), read_table(spark, data_dir, "api_responses")
    )
    return with_alert_counts(warehouse.offers.read(), warehouse.outbox.read())


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming response into Bronze exactly once and return the landed records.

    Unlike the daily job, this keeps every record, including duplicates and those without a key,
    because a run is never known to be complete. Failed responses are quarantined.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(ingest.start_landing, warehouse),
        read_table(spark, data_dir, "api_responses"),
    )
    return read_landed_records(ingest.get_streaming_bronze_table(warehouse)).select(
        "request_no",
        "item_index",
        "source",
        "run_ts",
        key_count(F.col("item")).alias("nb_keys"),
        F.to_json("item").alias("item"),
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each incoming Bronze record exactly once and return the Silver output.

    The output matches that of the ``silver_rows`` batch query for the same records. Malformed
    items are quarantined in the same write.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(ingest.start_refining, warehouse),
        read_table(spark, data_dir, "bronze_records"),
    )
    return ingest.read_silver_rows(warehouse)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming Silver rows into the offers table and return the final table.

    The result matches ``snapshot_replay``, even with out-of-order or duplicate rows.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    snapshots_df = read_table(spark, data_dir, "silver_snapshots")
    replay(partial(loading.start_upserts, warehouse), snapshots_df)
    return warehouse.offers.read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue one alert per channel for each new offer as it arrives and return the final outbox.

    The message is built from the first row received for the offer. Offers that were stored or
    notified before the stream started are skipped.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, with_ledger=True)
    snapshots_df = read_table(spark, data_dir, "silver_snapshots")
    replay(partial(loading.start_alerts, warehouse), snapshots_df)
    return warehouse.outbox.read().drop("payload")


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly skill demand as observations arrive and return the final counts.

    An offer that passes screening counts once per skill and week, however often it is observed.
    Weeks start on Monday, and a late-arriving observation updates the week it belongs to.
    """
    warehouse = Warehouse.scratch(spark)
    observations_df = read_table(spark, data_dir, "unified_offers")
    replay(partial(monitors.start_skill_demand, warehouse), observations_df)
    return monitors.weekly_demand(warehouse).read()


def stream_offer_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each offer's state as observations arrive, and flag offers that are no longer listed.

    Sources do not report removals, so an offer is marked ``expired`` after a week without an
    observation. Age is measured against the latest run, so an outage expires nothing.
    """
    warehouse = Warehouse.scratch(spark)
    observations_df = read_table(spark, data_dir, "unified_offers")
    titles_df = observations_df.select("source", "run_ts", "pos", "id", "intitule")
    replay(partial(monitors.start_offer_tracking, warehouse), titles_df)
    return monitors.offer_states(warehouse)


def stream_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the offer and receipt streams to measure alert delivery latency.

    Returns one row per delivery and snapshot containing the offer in the preceding 24 hours.
    Either side of the join may arrive first.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(monitors.start_delivery_latency, warehouse),
        read_table(spark, data_dir, "silver_snapshots").select("run_ts", "id_offre"),
        read_table(spark, data_dir, "delivery_receipts"),
    )
    return monitors.get_delivery_latencies_table(warehouse).read()

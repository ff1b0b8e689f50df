"""Queries for new-offer alerts and their delivery status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vivier.analytics import deliveries
from vivier.functions.messages import DEFAULT_CHANNELS, Channels
from vivier.operators import alerts
from vivier.operators.search import search_hits
from vivier.operators.snapshots import get_latest_snapshot
from vivier.operators.upsert import exclude_existing_offers, prepare_batch
from vivier.plans.alerting import queue_alerts, record_deliveries
from vivier.queries.inputs import RUN_TS, ledger, create_scratch_warehouse
from vivier.sources.tables import read_table
from vivier.sources.warehouse import Warehouse


def _read_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_receipts")


def render_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the Markdown alert for each stored offer.

    Missing values are filled with defaults so that no line is blank. Values are not escaped;
    ``broken_alerts`` finds those that produce invalid Markdown.
    """
    return alerts.render_alerts(read_table(spark, data_dir, "silver_offres"))


def alert_outbox(
    spark: SparkSession, data_dir: str, channels: Channels = DEFAULT_CHANNELS
) -> DataFrame:
    """Queue alerts for new offers in the latest snapshot and return the outbox table.

    An offer absent from both the offer table and the ledger gets one row per channel, including
    the request payload. Queueing is idempotent and does not send any alerts.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, with_ledger=True)
    snapshot = get_latest_snapshot(read_table(spark, data_dir, "silver_snapshots"))
    queue_alerts(
        warehouse,
        alerts.first_line_per_offer(snapshot),
        channels,
        known=warehouse.offers.read(),
    )
    return warehouse.outbox.read()


def pending_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undelivered outbox rows with their attempt counts.

    An alert stays pending until delivered, with no expiry or retry limit. If an offer was queued
    twice, the first message is kept. The ledger only confirms Telegram deliveries, and a missing
    receipts table or ledger is treated as empty. No alerts are sent.
    """
    queued = alerts.deduplicate_outbox(read_table(spark, data_dir, "queued_alerts"))
    receipts = read_table(spark, data_dir, "delivery_receipts", optional=True)
    return alerts.pending_alerts(queued, receipts, ledger(spark, data_dir))


def ledger_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every offer delivered on Telegram and return the updated ledger.

    An offer in the ledger is never announced again, so only confirmed deliveries are recorded.
    The ledger is append-only; ``added`` flags newly inserted IDs.
    """
    warehouse = Warehouse.scratch(spark, initial_ledger=ledger(spark, data_dir))
    record_deliveries(warehouse, _read_receipts(spark, data_dir))
    return warehouse.ledger.read()


def alert_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that were attempted but never delivered.

    One row per offer and channel. ``last_status`` helps distinguish transient failures from
    permanent rejections; it is null after a timeout.
    """
    return alerts.retry_queue(_read_receipts(spark, data_dir), ledger(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the offer table, ledger and Telegram receipts and return the discrepancies.

    Each offer should be announced exactly once. For each discrepancy, ``issue`` is
    ``never_announced``, ``not_recorded``, ``announced_twice`` or ``unknown_offer``.
    """
    stored_offers = read_table(spark, data_dir, "silver_offres")
    return deliveries.reconcile_ledger(
        stored_offers, ledger(spark, data_dir), _read_receipts(spark, data_dir)
    )


def delivery_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, deliveries, timeouts and duplicate deliveries per channel and day.

    Outages show up in ``success_rate``, and unnecessary retries in ``nb_duplicates``.
    """
    return deliveries.delivery_daily_stats(_read_receipts(spark, data_dir))


def broken_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored offers whose alert is invalid Markdown, with their rejection counts.

    An unmatched asterisk or underscore in a title or link invalidates the message. ``mark`` is
    the first unclosed delimiter.
    """
    stored_offers = read_table(spark, data_dir, "silver_offres")
    return deliveries.find_malformed_alerts(
        stored_offers, _read_receipts(spark, data_dir)
    )


def repeated_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find announced offers that duplicate an earlier announcement under another ID.

    The ledger deduplicates by ID only, so a repost or a second job board triggers another alert.
    Each row gives the first offer with the same title, employer and location, and the gap in days.
    """
    stored_offers = read_table(spark, data_dir, "silver_offres")
    return deliveries.find_duplicate_announcements(
        stored_offers, ledger(spark, data_dir)
    )


def saved_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the offers that the next load will insert against each saved dashboard search.

    The result can be used to notify each user of new offers that match their filters.
    """
    snapshot = get_latest_snapshot(read_table(spark, data_dir, "silver_snapshots"))
    new_offers = exclude_existing_offers(
        prepare_batch(snapshot, RUN_TS), read_table(spark, data_dir, "silver_offres")
    )
    output_columns = ["id_offre", "titre_poste", "nom_entreprise", "url_offre"]
    return search_hits(
        new_offers, read_table(spark, data_dir, "dashboard_searches"), output_columns
    )

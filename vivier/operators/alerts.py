"""Build alerts and track their status using delivery receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.functions.messages import (
    DEFAULT_CHANNELS,
    DISCORD,
    TELEGRAM,
    Channels,
    alert_message,
    channel_alerts,
    is_delivered,
)
from vivier.functions.text import is_usable_id
from vivier.operators.silver import resolve_urls
from vivier.operators.upsert import line_position
from vivier.relational.rows import dedup_first

_ALERT_KEY = ["id_offre", "channel"]


def render_alerts(offers: DataFrame) -> DataFrame:
    """Render the Markdown ``message`` for each offer."""
    return offers.select("id_offre", alert_message().alias("message"))


def build_outbox_rows(
    offers: DataFrame, channels: Channels = DEFAULT_CHANNELS
) -> DataFrame:
    """Build one row per offer and channel, with the message and the JSON payload to post."""
    alerts = F.inline(channel_alerts(F.col("message"), channels))
    return render_alerts(offers).select("id_offre", alerts)


def first_line_per_offer(lines: DataFrame) -> DataFrame:
    """Return the first Silver row for each offer, with its URL resolved."""
    deduped = dedup_first(
        lines.filter(is_usable_id("id_offre")), ["id_offre"], [line_position(lines)]
    )
    return resolve_urls(deduped, "id_offre")


def deduplicate_outbox(outbox: DataFrame) -> DataFrame:
    """Keep the first alert per valid ID and known channel in an outbox written by another job."""
    valid_alerts = outbox.filter(
        is_usable_id("id_offre") & F.col("channel").isin(TELEGRAM, DISCORD)
    )
    return dedup_first(valid_alerts, _ALERT_KEY, ["alert_no"])


def with_alert_counts(offers: DataFrame, outbox: DataFrame) -> DataFrame:
    """Add ``nb_alertes``, the number of outbox rows for each offer."""
    counts = outbox.groupBy("id_offre").agg(F.count("*").alias("nb_alertes"))
    return offers.join(counts, "id_offre", "left").fillna(0, "nb_alertes")


def filter_delivered_receipts(receipts: DataFrame, channel: str) -> DataFrame:
    """Return the receipts for successful deliveries on ``channel``."""
    return receipts.filter((F.col("channel") == channel) & is_delivered())


def update_ledger(
    ledger: DataFrame, receipts: DataFrame, channel: str = TELEGRAM
) -> DataFrame:
    """Merge the offers delivered on ``channel`` into the ledger; ``added`` flags new IDs."""
    existing = ledger.select("id_offre", F.lit(False).alias("added"))
    delivered = filter_delivered_receipts(receipts, channel).select(
        "id_offre", F.lit(True).alias("added")
    )
    return (
        existing.union(delivered)
        .groupBy("id_offre")
        .agg(F.bool_and("added").alias("added"))
    )


def pending_alerts(
    outbox: DataFrame, receipts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return undelivered outbox rows with ``nb_attempts`` and ``last_attempt``, if any."""
    attempts = _attempts_per_alert(receipts).drop("first_attempt", "last_status")
    alerts = outbox.join(attempts, _ALERT_KEY, "left").fillna(
        {"nb_attempts": 0, "delivered": False}
    )
    return _filter_undelivered(alerts, ledger)


def retry_queue(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return attempted but undelivered alerts, with their first and last attempt times."""
    is_known_channel = F.col("channel").isin(TELEGRAM, DISCORD)
    return _filter_undelivered(
        _attempts_per_alert(receipts.filter(is_known_channel)), ledger
    )


def _attempts_per_alert(receipts: DataFrame) -> DataFrame:
    receipts_by_alert = receipts.distinct().groupBy(_ALERT_KEY)
    return receipts_by_alert.agg(
        F.count("*").alias("nb_attempts"),
        F.min("sent_at").alias("first_attempt"),
        F.max("sent_at").alias("last_attempt"),
        F.max_by("status", F.struct("sent_at", "receipt_id")).alias("last_status"),
        F.bool_or(is_delivered()).alias("delivered"),
    )


def _filter_undelivered(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop alerts marked as delivered by a receipt or, for Telegram only, by the ledger."""
    ledger_keys = ledger.select("id_offre", F.lit(TELEGRAM).alias("channel"))
    return (
        alerts.filter(~F.col("delivered"))
        .drop("delivered")
        .join(ledger_keys, _ALERT_KEY, "left_anti")
    )

"""Alert delivery audits: check that each alert was delivered exactly once and diagnose failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.analytics.entities import normalize_employer_name
from vivier.functions.dates import day_of
from vivier.functions.messages import TELEGRAM, is_delivered, unclosed_markup
from vivier.functions.text import digest, null_if_not_provided, trim_spaces
from vivier.operators.alerts import filter_delivered_receipts, render_alerts
from vivier.relational.lookups import look_up
from vivier.relational.rows import union_sources, with_columns_evaluated_once
from vivier.scratch import stage


def reconcile_ledger(
    stored: DataFrame, ledger: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Reconcile stored offers, the ledger and Telegram receipts into one row per offer and issue.

    The inputs are unioned and counted per ID, which takes one aggregation instead of two outer joins.
    """
    deliveries = (
        filter_delivered_receipts(receipts, TELEGRAM)
        .select("id_offre", "receipt_id")
        .distinct()
    )
    combined = union_sources(
        stored.select("id_offre", F.lit(True).alias("stored")),
        ledger.select("id_offre", F.lit(True).alias("recorded")),
        deliveries,
    )
    offers = combined.groupBy("id_offre").agg(
        (F.count("stored") > 0).alias("stored"),
        (F.count("recorded") > 0).alias("recorded"),
        F.count("receipt_id").alias("nb_deliveries"),
    )
    is_stored = F.col("stored")
    is_recorded = F.col("recorded")
    delivery_count = F.col("nb_deliveries")
    issues = F.array(
        F.when(is_stored & ~is_recorded & (delivery_count == 0), "never_announced"),
        F.when(~is_recorded & (delivery_count > 0), "not_recorded"),
        F.when(delivery_count > 1, "announced_twice"),
        F.when(~is_stored, "unknown_offer"),
    )
    return offers.select(
        "id_offre", F.explode(issues).alias("issue"), delivery_count
    ).dropna(subset="issue")


def delivery_daily_stats(receipts: DataFrame) -> DataFrame:
    """Count attempts, deliveries, timeouts and duplicate deliveries per channel and day.

    Duplicates are computed as a day's deliveries minus the alerts first delivered that day, which
    avoids sorting each alert's attempts.
    """
    attempts = receipts.distinct().withColumn("jour", day_of("sent_at"))
    daily_counts = attempts.groupBy("channel", "jour").agg(
        F.count("*").alias("nb_attempts"),
        F.count_if(is_delivered()).alias("nb_delivered"),
        F.count_if(F.col("status").isNull()).alias("nb_timeouts"),
    )
    first_deliveries = (
        receipts.filter(is_delivered())
        .groupBy("channel", "id_offre")
        .agg(F.min(day_of("sent_at")).alias("jour"))
        .groupBy("channel", "jour")
        .agg(F.count("*").alias("nb_first"))
    )
    delivery_count = F.col("nb_delivered")
    return daily_counts.join(first_deliveries, ["channel", "jour"], "left").select(
        *daily_counts.columns,
        (delivery_count - F.coalesce("nb_first", F.lit(0))).alias("nb_duplicates"),
        (delivery_count / F.col("nb_attempts")).alias("success_rate"),
    )


def find_malformed_alerts(offers: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return offers whose values break the alert's Markdown, with their Telegram rejection count.

    Retrying these alerts cannot succeed until the values are escaped or corrected.
    """
    alerts = with_columns_evaluated_once(
        render_alerts(offers), mark=unclosed_markup(F.col("message"))
    )
    rejections = receipts.filter(
        (F.col("channel") == TELEGRAM) & (F.col("status") == 400)
    )
    rejections = rejections.groupBy("id_offre").agg(
        F.count_distinct("receipt_id").alias("nb_refused")
    )
    malformed = alerts.select("id_offre", "mark").dropna()
    return malformed.join(rejections, "id_offre", "left").fillna(0)


def find_duplicate_announcements(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return announced offers whose title, employer and location were already announced under another ID.

    Matching ignores case, padding and the employer's legal form. Offers missing any of the three
    fields are excluded. ``first_id`` is the offer that was stored first, ``days_later`` days
    earlier.
    """
    title, location = (
        F.lower(trim_spaces(null_if_not_provided(c)))
        for c in ("titre_poste", "localisation")
    )
    key_parts = F.array(
        title, normalize_employer_name(null_if_not_provided("nom_entreprise")), location
    )
    complete_offers = with_columns_evaluated_once(stored, parts=key_parts).filter(
        F.forall("parts", lambda part: part != "")
    )
    dedup_key = digest(F.to_json("parts")).alias("advert")
    adverts = complete_offers.select("id_offre", "date_insertion", dedup_key)
    adverts = stage(adverts.join(ledger, "id_offre", "left_semi"), "adverts")
    first_adverts = adverts.groupBy("advert").agg(
        F.min(F.struct("date_insertion", "id_offre")).alias("first"),
        F.count("*").alias("nb"),
    )
    first_adverts = stage(first_adverts.filter(F.col("nb") > 1), "first-adverts")
    duplicates = look_up(adverts, first_adverts, ["advert"], "id_offre", census="nb")
    days_later = F.datediff(day_of("date_insertion"), day_of("first.date_insertion"))
    return duplicates.filter(F.col("id_offre") != F.col("first.id_offre")).select(
        "id_offre",
        F.col("first.id_offre").alias("first_id"),
        days_later.alias("days_later"),
    )

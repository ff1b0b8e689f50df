"""Offer change history and listing lifecycle, derived from the sightings of all runs.

Sightings are first deduplicated to one row per offer and run, or per offer and day. Per-offer
window partitions are therefore bounded by the date range, however often job boards repeat an offer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vivier.functions.dates import day_of
from vivier.functions.text import is_usable_id
from vivier.relational.rows import dedup_last_within

# A change in any of these starts a new version of an offer.
VERSIONED_COLUMNS = (
    "intitule",
    "entreprise_nom",
    "lieu_libelle",
    "type_contrat_libelle",
    "salaire_libelle",
)


def offer_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each offer version and its validity period."""
    valid_sightings = sightings.filter(is_usable_id("id"))
    offer_runs = dedup_last_within(valid_sightings, "id", ["run_ts"], ["source", "pos"])
    offer_window = Window.partitionBy("id")
    run_window = offer_window.orderBy("run_ts")
    tracked_values = F.struct(*VERSIONED_COLUMNS)
    version_starts = offer_runs.withColumns(
        {
            "run_no": F.row_number().over(run_window),
            "nb_all_runs": F.count("*").over(offer_window),
            "unchanged": tracked_values.eqNullSafe(
                F.lag(tracked_values).over(run_window)
            ),
        }
    ).filter(~F.col("unchanged"))
    next_start = F.coalesce(F.lead("run_no").over(run_window), F.col("nb_all_runs") + 1)
    return version_starts.select(
        "id",
        F.row_number().over(run_window).alias("version_no"),
        *VERSIONED_COLUMNS,
        F.col("run_ts").alias("valid_from"),
        F.lead("run_ts").over(run_window).alias("valid_to"),
        (next_start - F.col("run_no")).alias("nb_runs"),
    )


def _days_seen(sightings: DataFrame, *keys: str) -> DataFrame:
    valid_sightings = sightings.filter(is_usable_id("id"))
    return valid_sightings.select(*keys, day_of("run_ts").alias("jour")).distinct()


def listing_spells(sightings: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Sessionize each offer's sightings into listing periods, split at gaps over ``max_gap_days``."""
    day_window = Window.partitionBy("id").orderBy("jour")
    gap_days = F.datediff("jour", F.lag("jour").over(day_window))
    return (
        _days_seen(sightings, "id")
        .withColumn("pause", F.when(gap_days > max_gap_days, gap_days))
        .withColumn("spell_no", (F.count("pause").over(day_window) + 1).cast("int"))
        .groupBy("id", "spell_no")
        .agg(
            F.min("jour").alias("first_day"),
            F.max("jour").alias("last_day"),
            F.count("*").cast("int").alias("nb_days_seen"),
            F.max("pause").alias("pause_days"),
        )
    )


def daily_offer_flow(sightings: DataFrame) -> DataFrame:
    """Count seen, new, last-seen and open offers per job board and calendar day.

    Open offers are a running sum of new minus last-seen offers, which avoids exploding each offer
    into one row per day listed.
    """
    day = F.col("jour")
    offer_window = Window.partitionBy("source", "id")
    day_window = Window.partitionBy("source").orderBy("jour")
    boundary_flags = {
        "is_new": day == F.min(day).over(offer_window),
        "is_last": day == F.max(day).over(offer_window),
    }
    daily_counts = (
        _days_seen(sightings, "source", "id")
        .withColumns(boundary_flags)
        .groupBy("source", "jour")
        .agg(
            F.count("*").alias("nb_seen"),
            F.count_if("is_new").alias("nb_new"),
            F.count_if("is_last").alias("nb_last"),
        )
    )
    idle_days = F.coalesce(F.datediff(F.lead(day).over(day_window), day) - 1, F.lit(0))
    gap_filled = (
        daily_counts.withColumn("idle_days", idle_days)
        .withColumn("shift", F.explode(F.sequence(F.lit(0), "idle_days")))
        .select(
            "source",
            F.date_add(day, "shift").alias("jour"),
            *[
                F.when(F.col("shift") == 0, F.col(name)).otherwise(0).alias(name)
                for name in ("nb_seen", "nb_new", "nb_last")
            ],
        )
    )
    still_open = F.sum(F.col("nb_new") - F.col("nb_last")).over(day_window)
    return gap_filled.withColumns(
        {
            "nb_open": still_open + F.col("nb_last"),
            "nb_new_7_days": F.sum("nb_new").over(day_window.rowsBetween(-6, 0)),
        }
    )


def collection_anomalies(sightings: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Return the days on which a job board's offer count was zero or far from its baseline.

    The baseline is the median of the previous seven days, so it is robust to a single outlier.
    """
    seen_count = F.col("nb_seen")
    baseline = F.col("nb_usual")
    trailing_window = Window.partitionBy("source").orderBy("jour").rowsBetween(-7, -1)
    anomaly = (
        F.when(seen_count == 0, "no_offers")
        .when(seen_count * tolerance < baseline, "drop")
        .when(seen_count > baseline * tolerance, "surge")
    )
    return (
        daily_offer_flow(sightings)
        .select(
            "source",
            "jour",
            seen_count,
            F.percentile(seen_count, 0.5).over(trailing_window).alias("nb_usual"),
        )
        .withColumn("anomaly", anomaly)
        .dropna(subset="anomaly")
    )


def listing_survival(sightings: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Estimate the share of offers that stay listed beyond each age in days, per job board.

    Uses the Kaplan-Meier estimator. An offer seen within ``max_gap_days`` of the board's last day
    may still be open, so it is right-censored: at risk up to its age but not counted as closed.
    """
    day = day_of("run_ts")
    offers = sightings.filter(is_usable_id("id")).groupBy("source", "id")
    lifetimes = offers.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    source_window = Window.partitionBy("source")
    is_closed = F.datediff(F.max("last").over(source_window), "last") > max_gap_days
    counts_by_age = (
        lifetimes.groupBy("source", "first", "last")
        .count()
        .withColumn("closed", F.when(is_closed, F.col("count")).otherwise(0))
        .groupBy("source", (F.datediff("last", "first") + 1).alias("nb_days"))
        .agg(F.sum("count").alias("nb_offres"), F.sum("closed").alias("nb_closed"))
    )
    survival_rate = 1 - F.col("nb_closed") / F.col("nb_at_risk")
    return (
        counts_by_age.withColumn(
            "nb_at_risk",
            F.sum("nb_offres").over(source_window.orderBy(F.desc("nb_days"))),
        )
        .withColumn(
            "still_listed",
            F.product(survival_rate).over(source_window.orderBy("nb_days")),
        )
        .select("source", "nb_days", "nb_at_risk", "nb_closed", "still_listed")
    )

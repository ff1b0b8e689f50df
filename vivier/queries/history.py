"""Queries for offer history and for entity resolution of vacancies and employers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vivier.analytics import catalog, entities, history
from vivier.operators.harmonize import get_latest_versions
from vivier.sources.tables import read_table


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unified_offers")


def latest_offer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each offer.

    The whole row comes from the latest observation, so a field cleared by the source stays empty.
    IDs are compared as strings across all sources; blank IDs are ignored.
    """
    return get_latest_versions(_read_observations(spark, data_dir))


def offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each offer with its validity interval (SCD Type 2).

    A version starts when title, employer, location, contract label or salary changes, and lasts
    until the next one starts; the current version has a null ``valid_to``. Unlike the offer table,
    this supports point-in-time queries.
    """
    return history.offer_history(_read_observations(spark, data_dir))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each offer's observations into continuous listing periods.

    One row per offer and period. A gap of up to three days is attributed to missed runs; a longer
    gap starts a new period and is reported as ``pause_days``.
    """
    return history.listing_spells(_read_observations(spark, data_dir))


def daily_offer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, open and last-seen offers per source and day.

    An offer is open from its first observation to its last, even if it was not seen in between.
    Days without a run are included so that the series can be charted without gap filling.
    """
    return history.daily_offer_flow(_read_observations(spark, data_dir))


def vacancy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group offer IDs that refer to the same vacancy across sources and reposts.

    IDs that ever shared a long description or an application URL are grouped transitively.
    ``group_id`` is the smallest ID in the group; use it to count each vacancy once.
    """
    return entities.vacancy_groups(_read_observations(spark, data_dir))


def vacancy_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the postings of each vacancy in ``vacancy_groups`` into one golden record.

    Only one source provides salary and date, and the others truncate descriptions, so each field
    comes from the latest posting that has it. Skills are combined from all postings, and the link
    comes from the latest. ``is_target`` is true if any posting passes screening.
    """
    return catalog.vacancy_catalog(_read_observations(spark, data_dir))


def board_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vacancies per combination of job boards, and which board listed them first.

    A board that is rarely the only or the first source of a vacancy adds little for its cost.
    """
    return entities.board_overlap(_read_observations(spark, data_dir))


def employer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all spelling variants of an employer to one canonical name.

    Case, punctuation and legal form are ignored, and long names may differ by one character. The
    most frequent spelling is the canonical name, so rankings can count each employer once.
    """
    return entities.employer_name_groups(_read_observations(spark, data_dir))


def employer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employers by vacancy count, deduplicated across spellings, sources and reposts.

    Counting IDs favours frequent reposters; compare ``nb_ids`` with ``nb_vacancies`` for the bias.
    """
    return entities.employer_ranking(_read_observations(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a survival curve per source: the share of offers still listed after N days.

    It indicates how quickly a candidate should apply. Offers that are still open are right-censored
    at their observed duration, so recent offers do not bias the estimate downward.
    """
    return history.listing_survival(_read_observations(spark, data_dir))


def collection_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a source's offer count was zero, or under half or over twice its baseline.

    The baseline is the median of the previous seven days. Check the collector before interpreting
    these anomalies as a trend.
    """
    return history.collection_anomalies(_read_observations(spark, data_dir))

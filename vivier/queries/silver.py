"""Queries that filter offers, transform them into Silver and audit the filter rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vivier import schemas
from vivier.analytics import profiling, rule_audits
from vivier.operators import screening, silver
from vivier.plans.silver import build_snapshot_from_archive
from vivier.queries.inputs import RUN_TS
from vivier.rules import DEFAULT_RULES, Rules
from vivier.scratch import create_scratch_dir
from vivier.sources.archive import restore_archive
from vivier.sources.tables import read_table
from vivier.sources.warehouse import Warehouse

# Proposed rule change: include French titles and Lyon, and remove three overly broad terms.
PROPOSED_RULES = DEFAULT_RULES.amended(
    add={"titles": ["données"], "locations": ["lyon"], "school_employers": ["academy"]},
    remove={"locations": ["nord"], "school_employers": ["ece", "studi"]},
)

_OBSERVATION_COLUMNS = (*schemas.OBSERVATION.names, "id")


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unified_offers")


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the file archive, build a Silver CSV snapshot from it, and read the snapshot back.

    The snapshot has one row per offer: the latest version that passes screening, even if a later
    one fails. Unreadable files are reported and skipped, and the row counts before and after
    screening are logged.
    """
    archive_dir = create_scratch_dir(spark, "archive")
    restore_archive(read_table(spark, data_dir, "bronze_files"), archive_dir)
    warehouse = Warehouse.scratch(spark, snapshot_format="csv")
    build_snapshot_from_archive(warehouse, archive_dir, RUN_TS)
    return warehouse.silver.read_latest(schemas.SILVER).drop("run_ts")


def silver_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots as CSV and read the latest one back.

    CSV is for consumers without Spark. Leading zeros, padding, quotes and line breaks are
    preserved; the only loss is that empty strings are read back as null.
    """
    store = Warehouse.scratch(spark, snapshot_format="csv").silver
    snapshots_df = read_table(spark, data_dir, "silver_snapshots")
    store.write(snapshots_df)
    return store.read_latest(snapshots_df.drop("run_ts").schema)


def silver_rows(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a Silver row for each observation that passes all seven screening checks.

    Tags skills, resolves URLs, renames columns and fills missing values other than the ID with a
    placeholder. The transform is stateless and keeps duplicates, so batch and streaming output match.
    """
    return silver.build_silver_from_offers(_read_observations(spark, data_dir), rules)


def keep_two_year_apprenticeships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to 24-month apprenticeships that are not titled as permanent jobs.

    The source's apprenticeship flag takes precedence, with the contract nature as a fallback. The
    duration may appear in the contract label, title or description, and must be written in digits.
    """
    checks = ["apprenticeship", "permanent", "duration"]
    filtered_df = screening.screen_offers(
        _read_observations(spark, data_dir), tests=checks
    )
    output_columns = [
        "intitule",
        "alternance",
        "type_contrat_libelle",
        "nature_contrat",
    ]
    return filtered_df.select(*_OBSERVATION_COLUMNS, *output_columns)


def keep_target_roles_and_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to data roles around Paris or Lille.

    Terms match as case-insensitive substrings, which favours recall: a title containing
    "Database" passes. Rows with a missing title or location are dropped.
    """
    filtered_df = screening.screen_offers(
        _read_observations(spark, data_dir), tests=["title", "location"]
    )
    return filtered_df.select(*_OBSERVATION_COLUMNS, "intitule", "lieu_libelle")


def drop_school_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out observations from schools and recruitment agencies.

    Schools advertise courses as if they were jobs. They are detected by employer name or by
    boilerplate phrases in the description; an offer that lacks both is kept.
    """
    filtered_df = screening.screen_offers(
        _read_observations(spark, data_dir), tests=["employer", "description"]
    )
    return filtered_df.select(*_OBSERVATION_COLUMNS, "entreprise_nom")


def tag_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the technical skills mentioned in each observation's title and description.

    Skills match whole words only, so "Java" does not match "JavaScript". Each is listed once, in
    the order defined by the rules; the result is an empty string if none match.
    """
    return silver.tag_skills(_read_observations(spark, data_dir)).select(
        *_OBSERVATION_COLUMNS, "competences_tech"
    )


def resolve_offer_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a direct application URL for each observation.

    An alert is of little use without one. The source's URL is kept if present; missing URLs and
    all France Travail URLs are built from the offer ID.
    """
    return silver.resolve_urls(_read_observations(spark, data_dir)).select(
        *_OBSERVATION_COLUMNS, "url_offre"
    )


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each screening check, per source.

    A sharp drop at one check suggests a source change or an overly broad term. Rows are not
    deduplicated, and the last column is the number that reach Silver.
    """
    return rule_audits.filter_funnel(_read_observations(spark, data_dir))


def rejected_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected offer with the checks it fails.

    Use this to find out why an offer raised no alert. Each offer's latest version is evaluated,
    and all failed checks are listed, not only the first.
    """
    return rule_audits.rejected_offers(_read_observations(spark, data_dir))


def school_term_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers each school term excludes, and those it matches only inside a longer word.

    Short terms cause false positives. A high ``nb_inside_word`` indicates a term to tighten, and
    ``nb_only_term`` counts the offers that only this term excludes. Unmatched terms are included.
    """
    return rule_audits.school_term_impact(_read_observations(spark, data_dir))


def rule_change_backfill(
    spark: SparkSession,
    data_dir: str,
    old: Rules = DEFAULT_RULES,
    new: Rules = PROPOSED_RULES,
) -> DataFrame:
    """Return the offers that a rule change would add or remove.

    Run this before adopting new rules. Each offer's latest version is screened under both rule
    sets, and only those whose outcome differs are returned. Nothing is written.
    """
    return rule_audits.rule_change_impact(_read_observations(spark, data_dir), old, new)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per source and column.

    Nulls, empty strings and placeholders such as "nan" are counted separately, because each comes
    from a different upstream step. ``max_length`` shows where a source truncates its text.
    """
    return profiling.column_completeness(_read_observations(spark, data_dir))

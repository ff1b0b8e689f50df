"""Build the star schema. Surrogate keys are MD5 hashes of the values, which avoids lookup joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.functions.dates import month_of, parse_publication_date
from vivier.functions.links import france_travail_link
from vivier.functions.text import NOT_PROVIDED, null_if_not_provided, trim_spaces
from vivier.operators.reports import explode_skills
from vivier.operators.upsert import zone_for_location
from vivier.relational.lookups import look_up
from vivier.rules import DEFAULT_RULES, PARIS_ZONE, Rules

_PASSTHROUGH_COLUMNS = (
    "type_contrat",
    "duree_contrat",
    "nature_contrat",
    "salaire",
    "competences_tech",
)


def stg_offres(offers: DataFrame) -> DataFrame:
    """Stage the stored offers for modelling: trim names, fill nulls and parse the date."""
    return offers.select(
        "id_offre",
        trim_spaces("titre_poste").alias("titre_poste"),
        F.coalesce(trim_spaces("nom_entreprise"), F.lit(NOT_PROVIDED)).alias(
            "nom_entreprise"
        ),
        trim_spaces("localisation").alias("localisation"),
        F.coalesce(trim_spaces("zone_geographique"), F.lit(PARIS_ZONE)).alias(
            "zone_geographique"
        ),
        *_PASSTHROUGH_COLUMNS,
        F.coalesce("url_offre", france_travail_link("id_offre")).alias("url_offre"),
        parse_publication_date("date_publication").alias("date_publication"),
        "date_insertion",
    )


def fact_offres(staged: DataFrame) -> DataFrame:
    """Build the fact table: one row per offer, with foreign keys for company and location."""
    return staged.select(
        "id_offre",
        F.md5("nom_entreprise").alias("id_entreprise"),
        F.md5("localisation").alias("id_localisation"),
        "titre_poste",
        *_PASSTHROUGH_COLUMNS,
        "url_offre",
        "date_publication",
        "date_insertion",
    )


def _build_dimension(
    df: DataFrame, surrogate_key: str, natural_key: str, *attributes: str
) -> DataFrame:
    return (
        df.select(natural_key, *attributes)
        .distinct()
        .select(F.md5(natural_key).alias(surrogate_key), "*")
    )


def dim_entreprises(staged: DataFrame) -> DataFrame:
    """Build the company dimension, including "not provided" so every fact row has a match."""
    return _build_dimension(staged, "id_entreprise", "nom_entreprise")


def dim_localisations(staged: DataFrame) -> DataFrame:
    """Build the location dimension from distinct (location, zone) pairs, keyed by location only."""
    return _build_dimension(
        staged, "id_localisation", "localisation", "zone_geographique"
    )


def dim_competences(staged: DataFrame) -> DataFrame:
    """Build the skill dimension from the distinct entries in the stored skill lists."""
    mentions = explode_skills(staged).withColumnRenamed(
        "competence_tech", "nom_competence"
    )
    return _build_dimension(mentions, "id_competence", "nom_competence")


def offer_skill_bridge(offers: DataFrame) -> DataFrame:
    """Return one row per offer and skill key, deduplicating within each row to avoid a shuffle."""
    skills = F.transform(
        F.split(null_if_not_provided("competences_tech"), ","), trim_spaces
    )
    offer_skills = offers.select(
        "id_offre", F.explode(F.array_distinct(skills)).alias("skill")
    )
    return offer_skills.select("id_offre", F.md5("skill").alias("id_competence"))


def star_join(fact: DataFrame, companies: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join the fact table to its dimensions to add company, location and zone to each offer.

    The dimensions must be materialized tables; see :func:`look_up` for how skew is handled when
    one employer or city accounts for many of the offers.
    """
    joined = look_up(fact, companies, ["id_entreprise"], "id_offre", "left")
    return look_up(
        joined, locations, ["id_localisation"], "id_offre", "left", census=fact
    ).select(
        "id_offre",
        "titre_poste",
        "nom_entreprise",
        "localisation",
        "zone_geographique",
        "date_publication",
    )


def offer_cube(staged: DataFrame) -> DataFrame:
    """Count offers and hiring companies by zone, contract nature and month, with all subtotals.

    Offers are pre-aggregated per cell and company, so the cube expands only those counts.
    """
    dimensions = ["zone_geographique", "nature_contrat", "mois"]
    cell_counts = (
        staged.withColumn("mois", month_of("date_publication"))
        .groupBy(*dimensions, null_if_not_provided("nom_entreprise").alias("company"))
        .count()
    )
    cube = cell_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("nb_offres"),
        F.count_distinct("company").alias("nb_entreprises"),
    )
    return cube.select("rolled_up", *dimensions, "nb_offres", "nb_entreprises")


def zone_conflicts(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find locations mapped to multiple zones, which cause their offers to fan out in a star join.

    Each (location, zone) row has its offer count, the majority zone and the rule-based zone.
    """
    counts = staged.dropna(subset="localisation").groupBy(
        "localisation", "zone_geographique"
    )
    counts = counts.agg(F.count("*").alias("nb_offres"))
    majority_zone = F.min(F.struct(-F.col("nb_offres"), "zone_geographique"))[
        "zone_geographique"
    ]
    location_stats = counts.groupBy("localisation").agg(
        F.count("*").alias("nb_zones"), majority_zone.alias("majority_zone")
    )
    conflicts = counts.join(
        location_stats.filter(F.col("nb_zones") > 1).drop("nb_zones"), "localisation"
    )
    return conflicts.withColumn(
        "rule_zone", zone_for_location(F.col("localisation"), rules)
    )

"""Aggregations and listings for the Gold views and the dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.functions.text import (
    NOT_PROVIDED,
    is_provided,
    null_if_not_provided,
    trim_spaces,
)
from vivier.relational.ranking import add_global_row_number
from vivier.relational.rows import get_top_k_per_group

LISTED_COLUMNS = (
    "id_offre",
    "titre_poste",
    "nom_entreprise",
    "localisation",
    "duree_contrat",
    "competences_tech",
    "url_offre",
    "date_publication",
)


def count_desc_order(label_col: str, count_col: str) -> list[Column]:
    """Return the sort order for all rankings: count descending, with ties broken by label."""
    return [F.desc(count_col), F.asc_nulls_last(label_col)]


def publication_desc_order() -> list[Column]:
    """Return the offer sort order: publication date string descending, missing last, then ID."""
    return [
        null_if_not_provided("date_publication").desc_nulls_last(),
        F.asc("id_offre"),
    ]


def with_rank(counts: DataFrame) -> DataFrame:
    """Add the rank column ``rang`` to a DataFrame of (label, count)."""
    return add_global_row_number(counts, count_desc_order(*counts.columns))


def explode_skills(offers: DataFrame) -> DataFrame:
    """Explode each skill list into ``competence_tech``, keeping duplicate and empty entries."""
    skill = F.explode(F.split("competences_tech", ","))
    mentions = offers.filter(is_provided("competences_tech")).withColumn(
        "competence_tech", skill
    )
    return mentions.withColumn("competence_tech", trim_spaces("competence_tech"))


def offers_by_zone(offers: DataFrame) -> DataFrame:
    """Count offers per zone."""
    return offers.groupBy("zone_geographique").agg(F.count("*").alias("nb_offres"))


def offers_by_company(offers: DataFrame) -> DataFrame:
    """Count offers per company name as stored, excluding missing names."""
    with_company = offers.filter(F.col("nom_entreprise") != NOT_PROVIDED)
    return with_company.groupBy("nom_entreprise").agg(F.count("*").alias("nb_offres"))


def mentions_by_skill(offers: DataFrame) -> DataFrame:
    """Count mentions per skill."""
    return (
        explode_skills(offers)
        .groupBy("competence_tech")
        .agg(F.count("*").alias("nb_demandes"))
    )


def zone_share(offers: DataFrame) -> DataFrame:
    """Return each zone's offer count, share of all offers and rank."""
    zones = with_rank(offers_by_zone(offers))
    share = F.col("nb_offres") / zones.agg(F.sum("nb_offres")).scalar()
    return zones.select("zone_geographique", "nb_offres", share.alias("share"), "rang")


def top_skills(offers: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most mentioned skills overall (scope ``all``) and per zone, in one scan."""
    zone = "zone_geographique"
    skill = "competence_tech"
    counts = explode_skills(offers).groupingSets([[skill], [zone, skill]], zone, skill)
    counts = counts.agg(
        F.when(F.grouping(zone) == 1, "all").otherwise("zone").alias("scope"),
        F.count("*").alias("nb_demandes"),
    )
    top_k = get_top_k_per_group(
        counts, ["scope", zone], count_desc_order(skill, "nb_demandes"), k
    )
    return top_k.select("scope", zone, "rang", skill, "nb_demandes")


def headline_figures(
    offers: DataFrame, zone_counts: DataFrame, skill_counts: DataFrame
) -> DataFrame:
    """Return one row of KPIs: the number of offers, companies and zones, and the top skill."""
    company_count = offers.agg(F.count_distinct(null_if_not_provided("nom_entreprise")))
    most_mentioned = F.min(F.struct(-F.col("nb_demandes"), "competence_tech"))[
        "competence_tech"
    ]
    top_skill = skill_counts.agg(F.coalesce(F.upper(most_mentioned), F.lit("N/A")))
    totals = zone_counts.agg(
        F.coalesce(F.sum("nb_offres"), F.lit(0)).alias("nb_offres"),
        F.count(null_if_not_provided("zone_geographique")).alias("nb_zones"),
    )
    return totals.select(
        "nb_offres",
        company_count.scalar().alias("nb_entreprises"),
        "nb_zones",
        top_skill.scalar().alias("top_skill"),
    )


def facet_values(offers: DataFrame) -> DataFrame:
    """Return the distinct zone and company filter options as (facet, value) rows."""
    facets = [
        F.col("zone_geographique").alias("zone"),
        F.col("nom_entreprise").alias("entreprise"),
    ]
    return offers.unpivot([], facets, "facet", "value").dropna().distinct()


def list_offers(
    offers: DataFrame, columns: Sequence[str] = LISTED_COLUMNS
) -> DataFrame:
    """Return all offers for the dashboard listing, numbered from newest to oldest."""
    return add_global_row_number(
        offers.select(*columns), publication_desc_order()
    ).select("rang", *columns)

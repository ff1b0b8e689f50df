"""Queries that serve the stored offers to the dashboard and SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivier.operators import reports, search
from vivier.plans.gold import GOLD_VIEWS, publish_views
from vivier.plans.reporting import refresh_dashboard
from vivier.queries.inputs import create_scratch_warehouse
from vivier.relational.rows import union_sources
from vivier.sources.tables import read_table


def _read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_offres")


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_searches")


def gold_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Gold and staging views, then read the three Gold views by name and union them.

    The views count offers per zone, offers per company and mentions per skill. They are
    session-scoped, and publishing again replaces them.
    """
    publish_views(_read_offers(spark, data_dir))
    views = [spark.table(name).select(F.lit(name), "*") for name in GOLD_VIEWS]
    return union_sources(*[view.toDF("view_name", "label", "nb") for view in views])


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the dashboard's offer list and counts, and return its four KPIs.

    The KPIs are the offer, company and zone counts and the top skill, over the unfiltered table.
    The page then reads precomputed tables instead of scanning the offers for each visitor.
    """
    return refresh_dashboard(create_scratch_warehouse(spark, data_dir))


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all skills by their number of mentions in the stored offers.

    Skill list entries are not normalized, so two spellings of one tool are ranked separately.
    Ties are broken by name.
    """
    return reports.with_rank(reports.mentions_by_skill(_read_offers(spark, data_dir)))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested skills, overall and per zone.

    This feeds the dashboard's bar chart. ``scope`` distinguishes the overall ranking from the
    ranking for offers with a null zone.
    """
    return reports.top_skills(_read_offers(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by offer count.

    Company names are not normalized, and offers without one are excluded. ``employer_ranking``
    merges spelling variants and deduplicates reposts.
    """
    return reports.with_rank(reports.offers_by_company(_read_offers(spark, data_dir)))


def zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of offers per zone.

    This feeds the dashboard's pie chart. Offers without a zone have a row too, so the shares add up
    to 1.
    """
    return reports.zone_share(_read_offers(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct zones and companies for the dashboard's filters.

    Values are returned exactly as stored, because the filters use exact matching.
    """
    return reports.facet_values(_read_offers(spark, data_dir))


def list_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offers, numbered from newest to oldest.

    Publication dates are sorted as strings, with missing dates last and ties broken by ID.
    ``rang`` has no gaps, so it supports range-based pagination.
    """
    return reports.list_offers(_read_offers(spark, data_dir))


def search_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching offers for each dashboard search.

    A search can filter by zone, company and keyword. The keyword is matched as a case-insensitive
    literal substring of the title, skills or company. An empty zone list matches nothing, whereas
    an empty company list matches all companies.
    """
    output_columns = ["id_offre", "titre_poste", "nom_entreprise"]
    return search.search_hits(
        _read_offers(spark, data_dir), _read_searches(spark, data_dir), output_columns
    )


def search_first_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty newest hits and the total hit count for each search.

    This is all the dashboard needs to open a saved search. A search with no hits still gets a row,
    with ``rang`` 0.
    """
    return search.first_pages(
        _read_offers(spark, data_dir), _read_searches(spark, data_dir)
    )

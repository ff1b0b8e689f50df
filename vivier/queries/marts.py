"""Entry points for building and querying the offer star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vivier.functions.text import NOT_PROVIDED, SPACES
from vivier.operators import marts
from vivier.plans.reporting import build_star_schema, publish_star_schema, run_statement
from vivier.queries.inputs import create_scratch_warehouse
from vivier.scratch import stage
from vivier.session import run_concurrently, clone_session
from vivier.sources.tables import read_table
from vivier.sources.warehouse import Warehouse

DEMAND_BY_COMPANY_AND_ZONE = f"""
WITH asked AS (
    SELECT id_entreprise, id_localisation, date_publication,
        explode(array_distinct(
            transform(split(competences_tech, ','), piece -> md5(btrim(piece, '{SPACES}')))
        )) AS id_competence
    FROM fact_offres WHERE competences_tech NOT IN ('', '{NOT_PROVIDED}')
), counted AS (
    SELECT id_entreprise, id_localisation, id_competence,
        count(*) AS nb_offres, max(date_publication) AS last_publication
    FROM asked GROUP BY ALL
)
SELECT nom_entreprise, zone_geographique, nom_competence,
    sum(nb_offres) AS nb_offres, max(last_publication) AS last_publication
FROM counted
JOIN dim_entreprises USING (id_entreprise)
JOIN dim_competences USING (id_competence)
LEFT JOIN dim_localisations USING (id_localisation)
GROUP BY ALL
"""


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and three dimensions, and return the six key check results.

    Three keys are each checked for uniqueness and nulls. Failed checks are reported with a failure
    count and do not abort the build, so that reports stay available.
    """
    return build_star_schema(create_scratch_warehouse(spark, data_dir))


def star_schema_sql(
    spark: SparkSession, data_dir: str, statement: str = DEMAND_BY_COMPANY_AND_ZONE
) -> DataFrame:
    """Publish the star schema and query it from a separate session using only the warehouse path.

    The default statement returns the offer count and latest publication date per company, zone and
    skill. A location mapped to two zones counts in both.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    publish_star_schema(warehouse)
    reopened_warehouse = Warehouse(clone_session(spark), warehouse.root)
    reopened_warehouse.report("answer").write(
        run_statement(reopened_warehouse, statement)
    )
    return warehouse.report("answer").read()


def stg_offres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offer staging view: trim names, fill nulls and parse the publication date.

    All star schema tables derive from this view. Partial, invalid or non-ISO dates become null.
    UTC offsets are dropped without converting the time.
    """
    return marts.stg_offres(read_table(spark, data_dir, "silver_offres"))


def fact_offres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per offer, with company and location surrogate keys.

    Each key is the MD5 of the trimmed value, so it is stable across rebuilds and needs no lookup.
    """
    return marts.fact_offres(stg_offres(spark, data_dir))


def dim_entreprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension.

    One row per trimmed name. Offers without a company map to the "not provided" row, so that
    inner joins do not drop them.
    """
    return marts.dim_entreprises(stg_offres(spark, data_dir))


def dim_localisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with one row per location and zone.

    The key is derived from the location only, so a location mapped to two zones has two rows with
    the same key. ``zone_conflicts`` lists these locations.
    """
    return marts.dim_localisations(stg_offres(spark, data_dir))


def dim_competences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the skill dimension.

    One row per distinct entry in the stored skill lists, whether or not the rules define it.
    Entries are trimmed but not otherwise normalized, so spelling variants get their own rows.
    """
    return marts.dim_competences(stg_offres(spark, data_dir))


def offer_skill_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between offers and the skill dimension.

    The fact table stores skills as a delimited string, which cannot serve as a join key. The bridge
    has one row per offer and distinct skill.
    """
    return marts.offer_skill_bridge(read_table(spark, data_dir, "silver_offres"))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to its dimensions to resolve company, location and zone.

    This is the denormalized view used by BI tools. All offers are retained, but an offer whose
    location maps to two zones appears twice.
    """
    staged_offers = stg_offres(spark, data_dir)
    companies, locations = run_concurrently(
        spark,
        lambda: stage(marts.dim_entreprises(staged_offers), "companies"),
        lambda: stage(marts.dim_localisations(staged_offers), "locations"),
    )
    return marts.star_join(marts.fact_offres(staged_offers), companies, locations)


def offer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers and distinct companies by zone, contract nature and month, with all subtotals.

    Distinct counts are non-additive, so each subtotal is computed separately. ``rolled_up`` is a
    bitmask of the aggregated dimensions (zone 4, nature 2, month 1), which distinguishes subtotals
    from null values.
    """
    return marts.offer_cube(stg_offres(spark, data_dir))


def zone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations mapped to multiple zones, along with their expected zone.

    Conflicts arise when manual zone corrections cover only some rows. Each conflict duplicates the
    location's offers in ``star_join`` until it is resolved.
    """
    return marts.zone_conflicts(stg_offres(spark, data_dir))

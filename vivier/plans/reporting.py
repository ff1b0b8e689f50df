"""Build the star schema and dashboard tables from the stored offers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from vivier.operators import marts, reports
from vivier.operators.quality import quality_report
from vivier.plans.gold import publish_views
from vivier.session import run_concurrently
from vivier.sources.warehouse import Warehouse

MARTS = {
    "fact_offres": marts.fact_offres,
    "dim_entreprises": marts.dim_entreprises,
    "dim_localisations": marts.dim_localisations,
    "dim_competences": marts.dim_competences,
}

# Keys that must be unique and non-null. Locations are exempt: one may have two zones or be null.
CHECKED_KEYS = {
    "fact_offres": "id_offre",
    "dim_entreprises": "id_entreprise",
    "dim_competences": "id_competence",
}


def build_star_schema(warehouse: Warehouse) -> DataFrame:
    """Rebuild the fact and dimension tables, validate their keys, and return the quality report."""
    cleaned = marts.stg_offres(warehouse.offers.read())
    cleaned.createOrReplaceTempView("stg_offres")
    write_tasks = [
        partial(warehouse.mart(name).write, build(cleaned))
        for name, build in MARTS.items()
    ]
    tables = dict(
        zip(MARTS, run_concurrently(warehouse.spark, *write_tasks), strict=True)
    )
    return warehouse.report("key_checks").write(quality_report(tables, CHECKED_KEYS))


def publish_star_schema(warehouse: Warehouse) -> None:
    """Rebuild the star schema, and ensure the output folder is self-contained for SQL queries."""
    offers = warehouse.tracked_offers
    bootstrap_tasks = (
        [lambda: offers.write(offers.read())] if offers.is_unwritten() else []
    )
    run_concurrently(
        warehouse.spark, lambda: build_star_schema(warehouse), *bootstrap_tasks
    )


def run_statement(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL statement against the offers, their views and, once built, the star schema.

    Works from any session given the output folder; nothing is rebuilt. Each call re-registers the
    temporary views on the latest table versions, and they remain available to ``spark.sql``.
    """
    publish_views(warehouse.offers.read())
    for name in MARTS:
        if not warehouse.mart(name).is_unwritten():
            warehouse.mart(name).read().createOrReplaceTempView(name)
    return warehouse.spark.sql(statement)


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Write the dashboard's offer list, skill counts and zone counts; return its KPI row."""
    offers = warehouse.offers.read()
    output_cols = [*reports.LISTED_COLUMNS, "zone_geographique"]
    zones, skills, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.report("offers_by_zone").write(
            reports.offers_by_zone(offers)
        ),
        lambda: warehouse.report("mentions_by_skill").write(
            reports.mentions_by_skill(offers)
        ),
        lambda: warehouse.report("offer_list").write(
            reports.list_offers(offers, output_cols)
        ),
    )
    kpis = reports.headline_figures(offers, zones, skills)
    return warehouse.report("headline_figures").write(kpis)

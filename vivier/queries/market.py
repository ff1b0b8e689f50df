"""Entry points for skill demand and salary analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vivier.analytics import demand, pay, similarity
from vivier.operators.harmonize import harmonize_records
from vivier.sources.tables import read_table


def _read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_offres")


def skill_demand_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by demand in 24-month data apprenticeships, directly from raw records.

    Useful for exploring a new extract, since the offer table is not required. Each offer is counted
    once, using its latest version that passes screening. ``share`` is relative to all such offers,
    including those without skills.
    """
    records = read_table(spark, data_dir, "bronze_records")
    return demand.screened_skill_demand(harmonize_records(records))


def top_companies_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by offer count for each skill and zone.

    Shows candidates with a given skill where to apply. ``share`` is the company's fraction of the
    demand for that skill and zone.
    """
    return demand.top_companies_per_skill(_read_offers(spark, data_dir))


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's offer and location counts, hiring period and top three skills.

    Names are trimmed so that whitespace variants are grouped together. ``main_skills`` is null if
    none of the company's offers lists a skill.
    """
    return demand.company_profiles(_read_offers(spark, data_dir))


def skill_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's monthly share of newly inserted offers.

    Unlike counts, shares are independent of seasonal hiring volume. Every skill has a row for every
    month with offers, zero-filled when the skill does not appear.
    """
    return demand.skill_trend_monthly(_read_offers(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for skill pairs.

    A ``lift`` above 1 indicates a positive association; a high count alone may only mean that both
    skills are common.
    """
    return demand.skill_pairs(_read_offers(spark, data_dir))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent skill itemsets with at least 1% support.

    These identify tool stacks worth learning together. Each itemset has two or more skills, and
    counts are exact.
    """
    return demand.skill_bundles(_read_offers(spark, data_dir))


def unlisted_skill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 candidate skills: frequent words that co-occur with known skills.

    Intended for manual review, since the skill list goes stale. Words are ranked by the share of
    their offers that mention four or more known skills.
    """
    return demand.unlisted_skill_candidates(
        read_table(spark, data_dir, "unified_offers")
    )


def similar_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's five nearest neighbours within its zone.

    Uses the Jaccard similarity of the skill sets and is intended for a "similar offers" panel.
    Offers that share no skill with another offer in their zone are omitted.
    """
    return similarity.similar_offers(_read_offers(spark, data_dir))


def monthly_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer's salary and normalize it to monthly amounts.

    Job boards give hourly, monthly or annual pay as free text. Amounts are not checked for
    plausibility, and are null when the text contains none.
    """
    salaries = pay.with_monthly_pay(_read_offers(spark, data_dir))
    return salaries.select(
        "id_offre", "periode", "mensuel_min", "mensuel_max", "mensuel"
    )


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles per skill and zone.

    Most offers have no salary, so check ``nb_with_pay`` for the sample size.
    """
    return pay.salary_by_skill(_read_offers(spark, data_dir))


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-employer pay premium for each skill.

    ``salary_by_skill`` is confounded by employer: a skill looks well paid if high-paying employers
    require it. Comparing within employers controls for this. A ``pay_ratio`` of 1.05 means 5% more.
    """
    return pay.skill_pay_premium(_read_offers(spark, data_dir))


def pay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers with an implausible salary, such as annual pay entered as monthly.

    An outlier is above four times, or below a quarter of, the median for its contract nature.
    """
    return pay.pay_outliers(_read_offers(spark, data_dir))

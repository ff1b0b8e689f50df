"""Entry points for classification, regression and clustering models trained on the offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vivier.learning import roles, text_scores, themes
from vivier.learning.pay_estimates import estimate_pay
from vivier.learning.segments import segment_offers
from vivier.learning.skill_suggestions import suggest_skills
from vivier.operators.harmonize import get_latest_versions
from vivier.sources.tables import read_table
from vivier.sources.warehouse import Warehouse


def school_offer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each offer is to be a school advert, to detect unlisted schools.

    The model is trained on title and description, with ``label`` derived from the school list. A
    negative example with a high ``score`` is a candidate for the list. Employers marked
    ``held_out`` are excluded from training and used for evaluation.
    """
    examples = text_scores.school_examples(
        read_table(spark, data_dir, "unified_offers")
    )
    return text_scores.score_texts(Warehouse.scratch(spark), "school_scores", examples)


def apprenticeship_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each offer is to be an apprenticeship, from its title and description.

    The model is trained on the only job board that provides this flag. For other boards the flag is
    a three-keyword heuristic, so their offers are scored but have no ``label``.
    """
    examples = text_scores.apprenticeship_examples(
        read_table(spark, data_dir, "unified_offers")
    )
    return text_scores.score_texts(
        Warehouse.scratch(spark), "apprenticeship_scores", examples
    )


def salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly salary of each stored offer.

    Most offers have no salary. The model is trained on those that do, using title, company,
    location, contract and skills as features. ``held_out`` offers are reserved for evaluation.
    """
    return estimate_pay(
        Warehouse.scratch(spark), read_table(spark, data_dir, "silver_offres")
    )


def skill_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three skills for stored offers without skills and for held-out offers.

    Early offers predate skill tagging and their descriptions were not retained, so title and
    company are the only features. Held-out offers have known skills and are used for evaluation.
    """
    return suggest_skills(
        Warehouse.scratch(spark), read_table(spark, data_dir, "silver_offres")
    )


def offer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored offers into six segments by their skills.

    Offers with the same skills share a segment. A small ``distance`` means the offer is typical of
    its segment. The ``segment_profiles`` report describes each segment's skills.
    """
    return segment_offers(
        Warehouse.scratch(spark), read_table(spark, data_dir, "silver_offres")
    )


def title_role_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct job title to a named role and count its offers.

    Roles are learned from titles after removing contract, gender, seniority and department terms.
    Titles with no identifiable role are assigned "Autre". Join on ``intitule`` to report by role.
    """
    return roles.assign_title_roles(
        get_latest_versions(read_table(spark, data_dir, "unified_offers"))
    )


def role_demand_and_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offer count and monthly salary quartiles per role.

    Offers are deduplicated to their latest version. Roles match those of ``title_role_groups``.
    """
    return roles.role_market_stats(read_table(spark, data_dir, "unified_offers"))


def description_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic distribution of each offer's description.

    Themes describe the type of work, whereas skills describe the tools. Returns one row per offer
    and theme, labelled with the theme's top terms. Weights sum to 1 for each offer.
    """
    observations = read_table(spark, data_dir, "unified_offers")
    return themes.description_themes(Warehouse.scratch(spark), observations)

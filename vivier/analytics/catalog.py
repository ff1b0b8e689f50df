"""Build one consolidated record per vacancy from its postings across all job boards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.analytics.entities import vacancy_links
from vivier.functions.skills import SEPARATOR, extract_skills
from vivier.functions.text import PLACEHOLDERS
from vivier.operators.harmonize import get_latest_versions
from vivier.operators.screening import passes
from vivier.operators.silver import resolve_urls
from vivier.relational.components import group_nodes_by_link
from vivier.relational.rows import with_columns_evaluated_once
from vivier.rules import DEFAULT_RULES, Rules
from vivier.schemas import OBSERVATION_ORDER

# Each field comes from the latest posting where it is not null, empty or a placeholder.
MERGED_FIELDS = (
    "intitule",
    "entreprise_nom",
    "lieu_libelle",
    "nature_contrat",
    "salaire_libelle",
    "date_creation",
)


def vacancy_catalog(observations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each vacancy's merged fields, combined skills, latest URL and screening result.

    A posting is the latest version of one of the vacancy's IDs. Every column is a fixed-size
    aggregate with partial aggregation before the shuffle, so this scales to any number of
    postings per vacancy.
    """
    postings = resolve_urls(get_latest_versions(observations))
    postings = with_columns_evaluated_once(
        postings, skills=extract_skills(rules), passed=passes(rules)
    )
    components = group_nodes_by_link(vacancy_links(observations)).toDF(
        "id", "component"
    )
    recency = F.struct(*OBSERVATION_ORDER)

    def get_latest_valid_value(name: str) -> Column:
        return F.max_by(
            name, F.when(~F.col(name).isin("", *PLACEHOLDERS), recency)
        ).alias(name)

    skills = dict.fromkeys(skill.lower() for skill in rules.skills)
    skill_aggs = [
        F.when(F.bool_or(F.array_contains("skills", skill)), skill) for skill in skills
    ]
    vacancy_key = F.coalesce("component", "id").alias("vacancy")
    return (
        postings.join(components, "id", "left")
        .groupBy(vacancy_key)
        .agg(
            F.min("id").alias("group_id"),
            F.count("*").alias("nb_ids"),
            F.max_by("id", recency).alias("latest_id"),
            *map(get_latest_valid_value, MERGED_FIELDS),
            F.concat_ws(SEPARATOR, *skill_aggs).alias("competences_tech"),
            F.max_by("url_offre", recency).alias("url_offre"),
            F.bool_or("passed").alias("is_target"),
        )
        .drop("vacancy")
    )

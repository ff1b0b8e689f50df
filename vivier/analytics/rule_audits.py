"""Screening rule audits: rejection reasons and the impact of rule changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.functions.text import contains_any, concat_lower, whole_word_pattern
from vivier.operators.harmonize import get_latest_versions
from vivier.operators.screening import SCREENING_CHECKS, get_changed_checks, passes
from vivier.relational.rows import with_columns_evaluated_once
from vivier.rules import DEFAULT_RULES, Rules


def filter_funnel(offers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the rows remaining after each check per job board, stopping at a row's first failure."""
    failures = [
        F.when(~check(rules), index)
        for index, check in enumerate(SCREENING_CHECKS.values())
    ]
    checked = offers.select(
        "source", F.coalesce(*failures, F.lit(len(SCREENING_CHECKS))).alias("nb_passed")
    )
    return checked.groupBy("source").agg(
        F.count("*").alias("nb_input"),
        *[
            F.count_if(F.col("nb_passed") > index).alias(f"after_{name}")
            for index, name in enumerate(SCREENING_CHECKS)
        ],
    )


def rejected_offers(sightings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each offer whose latest version is rejected, with all of its failed checks.

    Deduplication runs first because searching a description costs more than shuffling it.
    """
    failed_checks = F.concat_ws(
        ",", *[F.when(~check(rules), name) for name, check in SCREENING_CHECKS.items()]
    )
    checked = with_columns_evaluated_once(
        get_latest_versions(sightings), reasons=failed_checks
    )
    return checked.filter(F.col("reasons") != "").select(
        "id", "source", "reasons", F.size(F.split("reasons", ",")).alias("nb_reasons")
    )


def rule_change_impact(
    sightings: DataFrame, old_rules: Rules, new_rules: Rules
) -> DataFrame:
    """Return offers whose latest version would be newly accepted or rejected under ``new_rules``.

    Checks shared by both rule sets run once, and only on rows where the changed checks disagree.
    """
    changed_checks = get_changed_checks(old_rules, new_rules)
    shared_checks = [name for name in SCREENING_CHECKS if name not in changed_checks]
    passes_old = passes(old_rules, changed_checks)
    passes_new = passes(new_rules, changed_checks)
    change = F.when(passes_new, "gained").otherwise("lost")
    return (
        get_latest_versions(sightings)
        .filter((passes_old != passes_new) & passes(old_rules, shared_checks))
        .select(
            "id", change.alias("change"), "intitule", "entreprise_nom", "lieu_libelle"
        )
    )


def school_term_impact(sightings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the offers and employers blocked by each school term.

    Also counts offers where the term matches only inside a word, and where no other term matches.
    Terms are matched once per distinct employer rather than per offer.
    """
    terms = list(dict.fromkeys(term.lower() for term in rules.school_employers))
    term_array = F.lit(terms).cast("array<string>")
    word_patterns = F.map_from_arrays(
        term_array, F.lit([whole_word_pattern(term) for term in terms])
    )
    name, offer_count = F.col("name"), F.col("count")

    employers = get_latest_versions(sightings).groupBy("entreprise_nom").count()
    matches = (
        employers.withColumn("name", concat_lower("entreprise_nom"))
        .filter(contains_any(name, terms))
        .withColumn("terms", F.filter(term_array, lambda term: name.contains(term)))
        .withColumn("term", F.explode("terms"))
        .select(
            "term",
            offer_count,
            F.when(
                ~F.regexp_like(name, word_patterns[F.col("term")]), offer_count
            ).alias("inside_word"),
            F.when(F.size("terms") == 1, offer_count).alias("only_term"),
        )
    )
    all_terms = sightings.sparkSession.range(1).select(
        F.explode(term_array).alias("term")
    )
    return (
        matches.unionByName(all_terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.sum(offer_count).alias("nb_offres"),
            F.count(offer_count).alias("nb_entreprises"),
            F.sum("inside_word").alias("nb_inside_word"),
            F.sum("only_term").alias("nb_only_term"),
        )
        .fillna(0)
    )

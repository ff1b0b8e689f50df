"""Skill demand analytics: rankings, company breakdowns, trends and co-occurrence."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivier.functions.dates import month_of
from vivier.functions.skills import SEPARATOR, extract_skills, parse_skill_set
from vivier.functions.text import (
    is_provided,
    is_usable_id,
    concat_lower,
    null_if_not_provided,
    trim_spaces,
    words,
)
from vivier.operators.harmonize import get_latest_versions
from vivier.operators.reports import count_desc_order
from vivier.operators.screening import screen_offers
from vivier.relational.ranking import add_global_row_number, get_top_k
from vivier.relational.rows import (
    row_count,
    get_top_k_per_group,
    with_columns_evaluated_once,
)
from vivier.rules import DEFAULT_RULES, Rules
from vivier.scratch import stage


def explode_offer_skills(offers: DataFrame) -> DataFrame:
    """Explode stored offers into one row per offer and distinct skill (``competence_tech``)."""
    return offers.withColumn("competence_tech", F.explode(parse_skill_set()))


def skill_set_counts(offers: DataFrame) -> DataFrame:
    """Return each distinct non-empty ``skills`` set with its offer count, ``nb``."""
    raw_counts = offers.groupBy("competences_tech").count()
    skill_sets = raw_counts.select(parse_skill_set().alias("skills"), "count").filter(
        F.size("skills") > 0
    )
    return skill_sets.groupBy("skills").agg(F.sum("count").alias("nb"))


def _meets_min_share(count_col: str, min_share: Fraction, total: Column) -> Column:
    """Check that ``count_col`` is at least ``min_share`` of ``total``, using integer arithmetic."""
    return F.col(count_col) * min_share.denominator >= total * min_share.numerator


def screened_skill_demand(
    sightings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank skills by the number of distinct offers that mention them and pass screening.

    Unpartitioned windows run only on the aggregated counts, which have one row per known skill.
    """
    offers = get_latest_versions(
        screen_offers(sightings, rules).withColumn("skills", extract_skills(rules))
    )
    mentions = offers.select(
        F.posexplode_outer("skills").alias("place", "competence_tech")
    )
    # Count each offer once towards the total: under its first skill, or under null if it has none.
    counts = mentions.groupBy("competence_tech").agg(
        F.count("*").alias("nb_demandes"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("nb_offres"),
    )
    share = F.col("nb_demandes") / F.sum("nb_offres").over(Window.partitionBy())
    shares = counts.select(
        "competence_tech", "nb_demandes", share.alias("share")
    ).dropna()
    rank = F.row_number().over(
        Window.orderBy(*count_desc_order("competence_tech", "nb_demandes"))
    )
    return shares.withColumn("rang", rank.cast("long"))


def top_companies_per_skill(offers: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` companies by offer count per skill and zone, with their share."""
    group_cols = ["competence_tech", "zone_geographique"]
    valid_offers = offers.filter(
        is_provided("nom_entreprise") & is_provided("zone_geographique")
    )
    counts = explode_offer_skills(valid_offers).groupBy(*group_cols, "nom_entreprise")
    counts = counts.agg(F.count("*").alias("nb_offres"))
    totals = counts.groupBy(*group_cols).agg(F.sum("nb_offres").alias("total"))
    top_companies = get_top_k_per_group(
        counts, group_cols, count_desc_order("nom_entreprise", "nb_offres"), k
    )
    share = (F.col("nb_offres") / F.col("total")).alias("share")
    return top_companies.join(totals, group_cols).select(
        *group_cols, "rang", "nom_entreprise", "nb_offres", share
    )


def company_profiles(offers: DataFrame, num_skills: int = 3) -> DataFrame:
    """Summarize each company's offer count, location count, hiring period and top skills."""
    company_col = "nom_entreprise"
    company_offers = offers.withColumn(company_col, trim_spaces(company_col)).filter(
        is_provided(company_col)
    )
    activity = company_offers.groupBy(company_col).agg(
        F.count("*").alias("nb_offres"),
        F.count_distinct(null_if_not_provided(trim_spaces("localisation"))).alias(
            "nb_localisations"
        ),
        F.min("date_insertion").alias("first_insertion"),
        F.max("date_insertion").alias("last_insertion"),
    )
    counts = (
        explode_offer_skills(company_offers)
        .groupBy(company_col, "competence_tech")
        .count()
    )
    top_skills = get_top_k_per_group(
        counts, [company_col], count_desc_order("competence_tech", "count"), num_skills
    )
    sorted_skills = F.sort_array(F.collect_list(F.struct("rang", "competence_tech")))[
        "competence_tech"
    ]
    skills = top_skills.groupBy(company_col).agg(
        F.array_join(sorted_skills, SEPARATOR).alias("main_skills")
    )
    return activity.join(skills, company_col, "left")


def skill_trend_monthly(offers: DataFrame) -> DataFrame:
    """Compute each skill's share of the offers stored per month, with the previous month's share.

    Skill counts and monthly totals are maps keyed by month, so the date range bounds their size.
    Ranking runs on the aggregated counts, which have one row per skill and month.
    """
    month, count = F.col("mois"), F.col("count")
    counts_by_month = F.map_from_entries(F.collect_list(F.struct(month, count)))
    dated_offers = offers.withColumn("mois", month_of("date_insertion"))
    totals = dated_offers.groupBy(month).count().agg(counts_by_month).scalar()
    counts = (
        explode_offer_skills(dated_offers).groupBy("competence_tech", month).count()
    )
    skills = counts.groupBy("competence_tech").agg(counts_by_month.alias("counts"))

    def get_offer_count(target_month: Column) -> Column:
        return F.coalesce(F.try_element_at("counts", target_month), F.lit(0))

    def get_share(target_month: Column) -> Column:
        return get_offer_count(target_month) / F.try_element_at("totals", target_month)

    skill_months = skills.withColumn("totals", totals).withColumn(
        "mois", F.explode(F.map_keys("totals"))
    )
    trend = skill_months.select(
        "competence_tech",
        month,
        get_offer_count(month).alias("nb_offres"),
        get_share(month).alias("share"),
        get_share(F.add_months(month, -1)).alias("previous_share"),
    )
    # Every month has a row for every skill, so the monthly rank follows from the global row number.
    ranked = add_global_row_number(
        trend, [month, *count_desc_order("competence_tech", "nb_offres")]
    )
    num_skills = ranked.agg(F.count_distinct("competence_tech")).scalar()
    return ranked.withColumn("rang", ((F.col("rang") - 1) % num_skills + 1).cast("int"))


def skill_pairs(offers: DataFrame) -> DataFrame:
    """Return pairs of skills that co-occur in offers, with their lift.

    Pairs are generated per distinct skill set, weighted by offer count, rather than per offer.
    """
    skill_sets = stage(skill_set_counts(offers), "skill-sets")
    exploded = skill_sets.select("*", F.posexplode("skills").alias("place", "skill_a"))
    skill_counts = exploded.groupBy("skill_a").agg(F.sum("nb").alias("nb_a"))
    remaining_skills = F.slice("skills", F.col("place") + 2, F.size("skills"))
    pairs = exploded.withColumn("skill_b", F.explode(remaining_skills)).groupBy(
        "skill_a", "skill_b"
    )
    pairs = pairs.agg(F.sum("nb").alias("nb_offres"))
    count_product = F.col("nb_a").cast("double") * F.col("nb_b")
    lift = (
        F.col("nb_offres").cast("double")
        * skill_sets.agg(F.sum("nb")).scalar()
        / count_product
    )
    return (
        pairs.join(skill_counts, "skill_a")
        .join(skill_counts.toDF("skill_b", "nb_b"), "skill_b")
        .select("skill_a", "skill_b", "nb_offres", "nb_a", "nb_b", lift.alias("lift"))
    )


def skill_bundles(
    offers: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return all itemsets of two or more skills that reach ``min_support`` among offers with skills.

    FP-growth mines the itemsets in parallel. Its threshold is a float, so it is set slightly lower
    and the exact threshold is then applied to the counts.
    """
    baskets = offers.select(parse_skill_set().alias("items")).filter(
        F.size("items") > 0
    )
    baskets = stage(baskets, "baskets")
    total = row_count(baskets)
    itemsets = (
        FPGrowth(minSupport=float(min_support) * (1 - 1e-9)).fit(baskets).freqItemsets
    )
    return itemsets.filter(
        (F.size("items") > 1) & _meets_min_share("freq", min_support, total)
    ).select(
        F.array_join(F.sort_array("items"), SEPARATOR).alias("bundle"),
        F.size("items").alias("nb_skills"),
        F.col("freq").alias("nb_offres"),
        (F.col("freq") / total).alias("support"),
    )


def unlisted_skill_candidates(
    sightings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_known_skills: int = 4,
    min_share: Fraction = Fraction(1, 200),
    k: int = 50,
) -> DataFrame:
    """Return the ``k`` frequent unlisted words most concentrated in offers with many known skills."""
    word = F.col("word")
    offers = with_columns_evaluated_once(
        get_latest_versions(sightings),
        rich=F.size(extract_skills(rules)) >= min_known_skills,
    )
    mentions = offers.withColumn(
        "word", F.explode(F.array_distinct(words(concat_lower("description"))))
    )
    counts = mentions.groupBy(word).agg(
        F.count("*").alias("nb_offres"), F.count_if("rich").alias("nb_rich")
    )
    total = row_count(sightings.filter(is_usable_id("id")).select("id").distinct())
    is_unlisted = (F.length(word) > 1) & ~word.isin(
        [skill.lower() for skill in rules.skills]
    )
    candidates = counts.filter(
        is_unlisted & _meets_min_share("nb_offres", min_share, total)
    )
    candidates = candidates.withColumn(
        "rich_share", F.col("nb_rich") / F.col("nb_offres")
    )
    return get_top_k(candidates, [F.desc("rich_share"), F.desc("nb_offres"), word], k)

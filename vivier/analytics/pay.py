"""Pay analytics based on monthly amounts parsed from the free text of stored offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.analytics.demand import explode_offer_skills
from vivier.functions.pay import parse_pay_amounts, parse_pay_period, to_monthly_amount
from vivier.functions.text import is_provided, fill_not_provided
from vivier.relational.lookups import look_up
from vivier.relational.percentiles import exact_percentiles
from vivier.scratch import stage

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}

# Pay beyond this factor of the median is a data entry error, such as yearly pay entered as monthly.
PLAUSIBLE_RATIO = 4


def with_monthly_pay(offers: DataFrame, salary_col: str = "salaire") -> DataFrame:
    """Add ``periode``, ``mensuel_min``, ``mensuel_max`` and their mean, ``mensuel``.

    All four are null when ``salary_col`` contains no amount. Implausible amounts are left unchanged.
    """
    amounts = F.col("_amounts")
    period = F.col("periode")
    parsed = offers.withColumns(
        {
            "periode": parse_pay_period(salary_col),
            "_amounts": F.array(*parse_pay_amounts(salary_col)),
        }
    )
    monthly = parsed.withColumns(
        {
            "mensuel_min": to_monthly_amount(F.array_min(amounts), period),
            "mensuel_max": to_monthly_amount(F.array_max(amounts), period),
        }
    )
    mean = (F.col("mensuel_min") + F.col("mensuel_max")) / 2
    return monthly.withColumn("mensuel", mean).drop("_amounts")


def salary_by_skill(offers: DataFrame) -> DataFrame:
    """Compute offer counts (total and with pay) and exact pay quartiles per skill and zone."""
    offers_with_zone = with_monthly_pay(offers.dropna(subset="zone_geographique"))
    group_cols = ["competence_tech", "zone_geographique"]
    quartiles = exact_percentiles(
        explode_offer_skills(offers_with_zone), group_cols, "mensuel", QUARTILES
    )
    return quartiles.withColumnsRenamed(
        {"nb_rows": "nb_offres", "nb_values": "nb_with_pay"}
    )


def pay_outliers(offers: DataFrame) -> DataFrame:
    """Return offers whose pay is implausible relative to the median for their contract type.

    ``corrected`` is the pay divided by 12 when that amount is plausible.
    """
    pay, median = F.col("mensuel"), F.col("median")
    offer_pay = with_monthly_pay(offers).select(
        "id_offre",
        fill_not_provided("nature_contrat").alias("nature_contrat"),
        "salaire",
        pay,
    )
    offer_pay = stage(offer_pay.filter(parse_pay_period("salaire").isNotNull()), "pay")
    medians = exact_percentiles(
        offer_pay, ["nature_contrat"], "mensuel", {"median": 0.5}
    )
    with_median = look_up(
        offer_pay, stage(medians, "medians"), ["nature_contrat"], "id_offre"
    )

    def is_plausible(amount: Column) -> Column:
        return amount.between(median / PLAUSIBLE_RATIO, median * PLAUSIBLE_RATIO)

    corrected = F.when(is_plausible(pay / 12), pay / 12).alias("corrected")
    return with_median.filter(~is_plausible(pay)).select(
        *offer_pay.columns, median, corrected
    )


def skill_pay_premium(offers: DataFrame) -> DataFrame:
    """Estimate the within-employer ``pay_ratio`` of offers with each skill to offers without it.

    Regresses log pay on the skill with employer fixed effects, solved from aggregates per employer
    and skill. Only employers with offers both with and without the skill contribute; the counts
    cover those employers and their offers with the skill. Offers flagged by :func:`pay_outliers`
    are excluded.
    """
    offer_pay = with_monthly_pay(offers.filter(is_provided("nom_entreprise"))).filter(
        F.col("mensuel") > 0
    )
    offer_pay = offer_pay.join(pay_outliers(offers), "id_offre", "left_anti")
    offer_pay = offer_pay.select(
        "nom_entreprise", "competences_tech", F.log("mensuel").alias("pay")
    )
    offer_pay = stage(offer_pay, "pay")
    offer_count = F.col("nb")
    total_count = F.col("nb_all")
    employer_stats = offer_pay.groupBy("nom_entreprise").agg(
        F.count("*").alias("nb_all"), F.avg("pay").alias("level")
    )
    skill_stats = explode_offer_skills(offer_pay).groupBy(
        "nom_entreprise", "competence_tech"
    )
    skill_stats = skill_stats.agg(F.count("*").alias("nb"), F.avg("pay").alias("pay"))
    coefficient = F.sum(offer_count * (F.col("pay") - F.col("level"))) / F.sum(
        offer_count * (1 - offer_count / total_count)
    )
    eligible_stats = skill_stats.join(employer_stats, "nom_entreprise").filter(
        offer_count < total_count
    )
    return eligible_stats.groupBy("competence_tech").agg(
        F.count("*").alias("nb_entreprises"),
        F.sum(offer_count).alias("nb_offres"),
        F.exp(coefficient).alias("pay_ratio"),
    )

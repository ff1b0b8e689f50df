"""Suggest skills for offers that list none, based on their title and company.

A skill's score is its share of all offers, plus an adjustment for each of the offer's title words
and for its company. The model is a table of (token, skill) rows, so it supports any number of
tokens and skills, and scoring takes a single join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivier.functions.skills import parse_skill_set
from vivier.functions.text import digest
from vivier.learning.common import is_held_out, title_tokens, value_tokens
from vivier.operators.reports import count_desc_order
from vivier.relational.lookups import look_up
from vivier.relational.rows import row_count, get_top_k_per_group
from vivier.scratch import stage, staged
from vivier.sources.warehouse import Warehouse

# Smoothing pseudo-count of average offers added to each token, so rare tokens have little effect.
PRIOR_OFFERS = 20

# Zero-weight token added to every offer so that the most common skills are always candidates.
_ALL_OFFERS_TOKEN = ""


def suggest_skills(warehouse: Warehouse, offers: DataFrame, k: int = 3) -> DataFrame:
    """Predict the top ``k`` skills for each offer without skills and for each held-out offer.

    Suggestions are written to the ``skill_suggestions`` report. ``skill_suggestions_quality``
    compares their held-out precision with a baseline that always suggests the most common skills.
    """
    needs_prediction = F.col("held_out") | (F.size("skills") == 0)
    with staged(_build_examples(offers), "titles") as examples:
        training = examples.filter(~needs_prediction)
        shares = _skill_shares(training)
        baseline_skills = [
            row.skill
            for row in shares.orderBy(*count_desc_order("skill", "share")).take(k)
        ]
        model = _fit_token_model(training, shares, baseline_skills)
        predictions = _predict_top_skills(examples.filter(needs_prediction), model, k)
        suggestions = warehouse.report("skill_suggestions").write(predictions)

    metrics = suggestions.filter("held_out").agg(
        F.count("*").alias("nb_held_out"),
        _precision(F.col("suggested")).alias("precision"),
        _precision(F.lit(baseline_skills).cast("array<string>")).alias(
            "baseline_precision"
        ),
    )
    warehouse.report("skill_suggestions_quality").write(metrics)
    exploded = suggestions.select(
        "*", F.posexplode("suggested").alias("place", "competence_tech")
    )
    rank = (F.col("place") + 1).alias("rang")
    return exploded.select("id_offre", rank, "held_out", "competence_tech")


def _build_examples(offers: DataFrame) -> DataFrame:
    tokens = F.concat(title_tokens("titre_poste"), value_tokens("nom_entreprise"))
    examples = offers.select(
        "id_offre", parse_skill_set().alias("skills"), tokens.alias("tokens")
    )
    return examples.withColumn(
        "held_out", (F.size("skills") > 0) & is_held_out("id_offre")
    )


def _skill_shares(training: DataFrame) -> DataFrame:
    counts = (
        training.select(F.explode("skills").alias("skill")).groupBy("skill").count()
    )
    share = (F.col("count") / row_count(training)).alias("share")
    return stage(counts.select("skill", share), "shares")


def _fit_token_model(
    training: DataFrame, shares: DataFrame, baseline_skills: list[str]
) -> DataFrame:
    """Return the model as a staged table of (token, skill, share, weight).

    ``weight`` is the smoothed share of the token's offers that have the skill. The null-skill row
    covers all the token's offers, and its weight is how much the token discounts the global shares.
    """
    skills = F.explode(F.array_append("skills", F.lit(None).cast("string"))).alias(
        "skill"
    )
    pairs = training.select("tokens", skills).select(
        F.explode("tokens").alias("token"), "skill"
    )
    num_offers = F.max("count").over(Window.partitionBy("token"))
    weight = (F.col("count") / (num_offers + PRIOR_OFFERS)).alias("weight")
    weights = pairs.groupBy("token", "skill").count().select("token", "skill", weight)
    fallback = shares.filter(F.col("skill").isin(baseline_skills))
    fallback = fallback.withColumns(
        {"token": F.lit(_ALL_OFFERS_TOKEN), "weight": F.lit(0.0)}
    )
    weights = look_up(weights, shares, ["skill"], "token", "left")
    return stage(weights.unionByName(fallback), "model")


def _predict_top_skills(examples: DataFrame, model: DataFrame, k: int) -> DataFrame:
    """Return each offer's top ``k`` skills in ``suggested``, scoring identical token lists once."""
    examples = examples.withColumn("wording", digest(F.to_json("tokens")))
    token = F.explode(F.array_append("tokens", _ALL_OFFERS_TOKEN)).alias("token")
    tokens = examples.select("wording", "tokens").distinct().select("wording", token)
    weight_sums = look_up(tokens, model, ["token"], "wording").groupBy(
        "wording", "skill", "share"
    )
    weight_sums = weight_sums.agg(F.sum("weight").alias("weight"))

    prior_discount = F.sum(F.when(F.isnull("skill"), F.col("weight")).otherwise(0))
    score = F.col("weight") + F.col("share") * (
        1 - prior_discount.over(Window.partitionBy("wording"))
    )
    scored = weight_sums.withColumn("score", F.round(score, 12)).dropna(subset="skill")
    top_skills = get_top_k_per_group(
        scored, ["wording"], count_desc_order("skill", "score"), k
    ).groupBy("wording")
    ranked_skills = F.sort_array(F.collect_list(F.struct("rang", "skill")))["skill"]
    skill_lists = top_skills.agg(ranked_skills.alias("suggested"))
    predictions = look_up(
        examples, stage(skill_lists, "suggestions"), ["wording"], "id_offre"
    )
    return predictions.select("id_offre", "held_out", "skills", "suggested")


def _precision(suggested: Column) -> Column:
    true_positives = F.size(F.array_intersect(suggested, "skills"))
    return F.try_divide(F.sum(true_positives), F.sum(F.size(suggested)))

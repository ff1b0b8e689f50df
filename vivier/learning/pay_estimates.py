"""Estimate pay for the many offers that do not specify it."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.analytics.pay import with_monthly_pay
from vivier.functions.skills import parse_skill_set
from vivier.learning.common import (
    fit_on_tokens,
    is_held_out,
    title_tokens,
    value_tokens,
)
from vivier.scratch import staged
from vivier.sources.warehouse import Warehouse

# Log-pay residual at which an offer's weight is halved; larger residuals get even less weight.
HALF_WEIGHT_RESIDUAL = 0.5

# Regularization strength: shrink each coefficient as if this many typical offers also had its token.
PRIOR_OFFERS = 1.0

NB_REWEIGHTINGS, MAX_STEPS = 2, 20

CATEGORICAL_COLUMNS = (
    "nom_entreprise",
    "localisation",
    "zone_geographique",
    "type_contrat",
    "duree_contrat",
    "nature_contrat",
)


def estimate_pay(warehouse: Warehouse, offers: DataFrame) -> DataFrame:
    """Compute a monthly pay ``estimate`` in euros for each offer by robust regression on log pay.

    Training does not subsample pay values or prune tokens. Iteratively reweighted least squares
    approximates the Cauchy loss, so outliers such as annual pay entered as monthly have little
    influence.

    Estimates are written to the ``pay_estimates`` report. ``pay_estimates_quality`` compares their
    median absolute error on the holdout set with a baseline that always predicts the median pay.
    """
    pay = F.col("mensuel")
    with staged(_build_examples(offers), "pay-examples") as examples:
        train_df = examples.filter(
            ~F.col("held_out") & (pay > 0) & (pay < float("inf"))
        )
        aggregations = F.percentile_approx(pay, 0.5), F.min(pay) < F.max(pay)
        median_pay, has_variance = train_df.agg(*aggregations).first()
        median_pay = median_pay or 0.0
        if has_variance:
            predictions = _fit_and_predict(examples, train_df, median_pay)
        else:
            predictions = examples.withColumn("estimate", F.lit(median_pay))
        predictions = predictions.select("id_offre", pay, "held_out", "estimate")
        estimates = warehouse.report("pay_estimates").write(predictions)

    metrics = estimates.filter("held_out").agg(
        F.count("*").alias("nb_held_out"),
        F.percentile_approx(F.abs(F.col("estimate") - pay), 0.5).alias("median_error"),
        F.percentile_approx(F.abs(pay - median_pay), 0.5).alias(
            "baseline_median_error"
        ),
    )
    warehouse.report("pay_estimates_quality").write(metrics)
    return estimates


def _build_examples(offers: DataFrame) -> DataFrame:
    tokens = F.concat(
        title_tokens("titre_poste"),
        value_tokens(*CATEGORICAL_COLUMNS),
        parse_skill_set(),
    )
    held_out = F.col("mensuel").isNotNull() & is_held_out("id_offre")
    return with_monthly_pay(offers).select(
        "id_offre", "mensuel", held_out.alias("held_out"), tokens.alias("tokens")
    )


def _build_ridge_regression(weighted_df: DataFrame) -> LinearRegression:
    """Build a ridge estimator with ``regParam`` adjusted to cancel Spark's internal scaling.

    Spark divides the penalty by the label standard deviation and the loss by the total weight.
    """
    weight, label = F.col("weight"), F.col("label")
    total_weight, sum_squares = weighted_df.agg(
        F.sum(weight), F.sum(weight * label**2)
    ).first()
    return LinearRegression(
        solver="l-bfgs",
        maxIter=MAX_STEPS,
        weightCol="weight",
        regParam=PRIOR_OFFERS * (sum_squares / total_weight) ** 0.5 / total_weight,
        standardization=False,
    )


def _fit_and_predict(
    examples: DataFrame, train_df: DataFrame, median_pay: float
) -> DataFrame:
    scaled_residual = (F.col("label") - F.col("prediction")) / HALF_WEIGHT_RESIDUAL
    train_df = train_df.select(
        "tokens", F.log(F.col("mensuel") / median_pay).alias("label")
    )
    predictions = train_df.withColumn("prediction", F.lit(0.0))
    for _ in range(NB_REWEIGHTINGS):
        weighted_df = predictions.select(
            "tokens", "label", (1 / (1 + scaled_residual**2)).alias("weight")
        )
        model = fit_on_tokens(weighted_df, _build_ridge_regression(weighted_df))
        predictions = model.transform(train_df)
    return model.transform(examples).withColumn(
        "estimate", median_pay * F.exp("prediction")
    )

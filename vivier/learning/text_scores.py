"""Classify offer text to detect school adverts and apprenticeships.

The classifier is bag-of-words naive Bayes. It is fitted from counts, without iterating over the
data, and on these texts it ranks as well as logistic regression.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vivier.functions.text import is_provided, concat_lower, words
from vivier.learning.common import fit_on_tokens, is_held_out, title_tokens
from vivier.operators.harmonize import get_latest_versions
from vivier.operators.screening import has_direct_employer
from vivier.rules import DEFAULT_RULES, Rules
from vivier.scratch import staged
from vivier.sources.warehouse import Warehouse

# Additive smoothing pseudo-count, kept small because most features never occur.
SMOOTHING = 0.02

# Naive Bayes treats correlated words as independent evidence. Dividing the log-odds by this keeps
# scores from saturating at exactly 0 or 1, where they could no longer be ranked.
TEMPERATURE = 8.0

SCORE_STEPS = 10_000


def school_examples(observations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Label offers using the school list. Hold out whole employers to simulate unseen schools."""
    has_employer_name = F.coalesce(is_provided("entreprise_nom"), F.lit(False))
    return get_latest_versions(observations).select(
        "id",
        F.when(has_employer_name, ~has_direct_employer(rules)).alias("label"),
        (has_employer_name & is_held_out(F.lower("entreprise_nom"))).alias("held_out"),
        "intitule",
        "description",
    )


def apprenticeship_examples(observations: DataFrame) -> DataFrame:
    """Label offers from France Travail, the only source whose flag is explicit, not inferred."""
    label = F.when(F.col("source") == "francetravail", F.col("alternance"))
    held_out = label.isNotNull() & is_held_out("id")
    return get_latest_versions(observations).select(
        "id",
        "source",
        label.alias("label"),
        held_out.alias("held_out"),
        "intitule",
        "description",
    )


def score_texts(warehouse: Warehouse, name: str, examples: DataFrame) -> DataFrame:
    """Learn ``label`` from title and description, and give every example a ``score`` in [0, 1].

    The model is saved under ``name`` and reloaded for scoring. Scores are written to the report
    ``name``, and held-out metrics to ``<name>_quality``. If the training set lacks either class,
    no model is trained and every score is 0.5.
    """
    with staged(
        _with_tokens(examples).drop("intitule", "description"), "texts"
    ) as tokenized:
        training = tokenized.filter(F.col("label").isNotNull() & ~F.col("held_out"))
        if training.select("label").distinct().count() < 2:
            scored = tokenized.drop("tokens").withColumn("score", F.lit(0.5))
        else:
            training = training.withColumn("target", F.col("label").cast("double"))
            path = warehouse.new_model_path(name)
            fit_on_tokens(
                training, NaiveBayes(labelCol="target", smoothing=SMOOTHING)
            ).save(path)
            scored = _with_score(tokenized, path)
        scores = warehouse.report(name).write(scored)
    warehouse.report(f"{name}_quality").write(area_under_roc(scores.filter("held_out")))
    return scores


def apply_saved_model(offers: DataFrame, model_path: str) -> DataFrame:
    """Add ``score`` to flattened offers using a model saved by :func:`score_texts`."""
    return _with_score(_with_tokens(offers), model_path)


def _with_tokens(offers: DataFrame) -> DataFrame:
    tokens = F.concat(title_tokens("intitule"), words(concat_lower("description")))
    return offers.withColumn("tokens", tokens)


def _with_score(tokenized: DataFrame, model_path: str) -> DataFrame:
    log_probs = vector_to_array("rawPrediction")
    score = 1 / (1 + F.exp((log_probs[0] - log_probs[1]) / TEMPERATURE))
    predictions = PipelineModel.load(model_path).transform(tokenized)
    return predictions.select(*tokenized.drop("tokens").columns, score.alias("score"))


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Return one row with the positive and negative example counts and the ROC AUC.

    Scores are binned at a resolution of 1 / ``SCORE_STEPS``, which bounds the global sort.
    """
    label = F.col("label")
    positives = F.col("positives")
    negatives = F.col("negatives")
    bins = scored.groupBy(F.floor(F.col("score") * SCORE_STEPS).alias("step")).agg(
        F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives")
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return bins.withColumn("wins", positives * negatives_below).agg(
        F.coalesce(F.sum(positives), F.lit(0)).alias("nb_positive"),
        F.coalesce(F.sum(negatives), F.lit(0)).alias("nb_negative"),
        F.try_divide(F.sum("wins"), num_pairs).alias("area_under_roc"),
    )

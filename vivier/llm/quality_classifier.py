"""A weakly supervised quality classifier that needs no labelled data.

Heuristics vote on every document, :mod:`vivier.llm.weak_labels` turns the votes into probabilistic
labels, and a logistic regression on hashed features is trained on those. The classifier uses the
text rather than the votes, so it can also score documents on which the heuristics abstain.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivier.llm.batches import map_values
from vivier.llm.documents import body, document_key, unique_column_name
from vivier.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    apply_labellers,
    fit_label_model,
)
from vivier.scratch import staged
from vivier.session import add_package_to_worker_path

N_FEATURES = 1 << 15

_EXAMPLES_PER_TASK, _DESCENT_STEPS = 2_500, 150
_FEATURES_SCHEMA = "struct<slots: array<int>, values: array<double>>"
# Discount feature counts and pad the text length so that a single occurrence in a short text
# carries little weight.
_DISCOUNT, _PADDING_WORDS = 0.9, 10
# Character classes for word shape features, keyed by the byte that represents each class.
_SHAPE_CLASSES = {
    b"a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    b"A": string.ascii_uppercase.encode(),
    b"0": string.digits.encode(),
    b".": b".,;:",
    b"#": b"#*$%&|<>~^=+\\",
}
_SHAPE_TABLE = bytes.maketrans(
    b"".join(_SHAPE_CLASSES.values()),
    b"".join(shape * len(members) for shape, members in _SHAPE_CLASSES.items()),
)


def hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sparse feature vector as (indices, values).

    Features are words, word shapes, and the distance to the previous occurrence of each word and
    bigram. Each value is the square root of the feature's smoothed frequency per word.
    """
    word_hashes = np.fromiter(map(crc32, text.lower().split()), np.int64)
    shape_hashes = np.fromiter(
        map(crc32, text.translate(_SHAPE_TABLE).split()), np.int64
    )
    feature_groups = {
        b"word": word_hashes,
        b"shape": shape_hashes,
        b"word gap": _repeat_distance_bits(word_hashes),
        b"pair gap": _repeat_distance_bits(word_hashes[:-1] << 31 ^ word_hashes[1:]),
    }
    indices = np.concatenate(
        [values ^ crc32(group) for group, values in feature_groups.items()]
    )
    indices, counts = np.unique(
        (indices % N_FEATURES).astype(np.int32), return_counts=True
    )
    return indices, np.sqrt((counts - _DISCOUNT) / (len(word_hashes) + _PADDING_WORDS))


def _repeat_distance_bits(values: np.ndarray) -> np.ndarray:
    """Return the bit length of each repeated value's distance from its previous occurrence."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    return np.frexp((order[1:] - order[:-1])[ordered[1:] == ordered[:-1]])[1].astype(
        np.int64
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A linear classifier over hashed features. ``label_model`` is set only when newly trained."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel | None = None

    def score(self, text: bytes) -> float:
        """Return the probability that a text is high quality, or 0 if it has no words."""
        indices, values = hashed_features(text)
        margin = self.intercept + (self.weights[indices] * values).sum()
        return (1 + math.tanh(margin / 2)) / 2 if len(indices) else 0.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights and intercept to a new directory for reuse on corpora and streams."""
        model_table = pa.table(
            {"weights": [self.weights], "intercept": [self.intercept]}
        )
        spark.createDataFrame(model_table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier written by :meth:`save`."""
        weights, intercept = spark.read.parquet(path).first()
        return cls(np.array(weights), intercept)


def train_classifier(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = 10_000,
    l2_penalty: float = 1e-5,
) -> QualityClassifier:
    """Train a quality classifier on unlabelled ``docs`` using weak supervision.

    Labeller accuracies are estimated from all documents. The classifier is then fitted, regularized
    by ``l2_penalty``, to the posterior labels of at most ``max_examples`` documents sampled by
    hash. Partitions of the sample are fitted in parallel and their weights averaged.

    Texts without words are ignored. Duplicate rows each contribute votes but count as one training
    example. With no training examples, every text with words scores the prior probability of being
    high quality.
    """
    add_package_to_worker_path(docs.sparkSession)
    with staged(apply_labellers(docs, labellers), "votes") as votes:
        label_model = fit_label_model(votes, len(labellers))
        if not (n_examples := min(votes.count(), max_examples)):
            zero_weights = np.zeros(N_FEATURES)
            return QualityClassifier(
                zero_weights, label_model.prior_log_odds(), label_model
            )

        sampled_votes = F.broadcast(
            votes.distinct().orderBy("doc.version").limit(n_examples)
        )
        examples = docs.select(document_key().alias("doc"), "text").join(
            sampled_votes, "doc"
        )
        examples = examples.dropDuplicates(["doc"]).select(
            "doc.version",
            F.pmod(
                "doc.version", F.lit(math.ceil(n_examples / _EXAMPLES_PER_TASK))
            ).alias("part"),
            map_values(body().cast("binary"), hashed_features, _FEATURES_SCHEMA).alias(
                "features"
            ),
            label_model.posterior(F.col("votes")).alias("good"),
        )

        def fit_partition(partition: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "size": [len(partition)],
                    "weights": [_fit_logistic_regression(partition, l2_penalty)],
                }
            )

        models = examples.groupBy("part").applyInArrow(
            fit_partition, "size long, weights array<double>"
        )
        sizes, weights = zip(*sorted(models.collect()), strict=True)
    mean_weights = np.average(weights, axis=0, weights=sizes)
    return QualityClassifier(mean_weights[:-1], float(mean_weights[-1]), label_model)


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` and ``kept`` (true at or above ``threshold``) without a shuffle.

    Each row is scored independently on its full text. Null, empty and whitespace-only texts score
    0. Existing columns with the same names are overwritten. Duplicate rows get identical scores,
    and empty input produces empty output.
    """
    add_package_to_worker_path(docs.sparkSession)
    score = map_values(body().cast("binary"), classifier.score, "double")
    scored = docs.withColumn("quality_score", score)
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def filter_by_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, with their original columns unchanged."""
    row_col = unique_column_name(docs, "row")
    scored = score_quality(
        docs.select(F.struct("*").alias(row_col), "text"), classifier, threshold
    )
    return scored.filter("kept").select(f"{row_col}.*")


def _fit_logistic_regression(examples: pa.Table, l2_penalty: float) -> np.ndarray:
    """Minimize regularized cross-entropy with Nesterov accelerated gradient descent.

    Returns the feature weights followed by the intercept.
    """
    examples = examples.sort_by("version")
    features = examples["features"].combine_chunks()
    labels = examples["good"].to_numpy()
    rows = features.field("slots").value_parent_indices().to_numpy()
    indices = features.field("slots").flatten().to_numpy().astype(np.intp)
    values = features.field("values").flatten().to_numpy()
    # The loss curvature is at most a quarter of the mean squared norm, so this step size is stable.
    step_size = 1 / ((1 + (values**2).sum() / len(labels)) / 4 + l2_penalty)

    weights = lookahead = np.zeros(N_FEATURES + 1)
    for iteration in range(_DESCENT_STEPS):
        margins = (
            np.bincount(rows, lookahead[indices] * values, len(labels)) + lookahead[-1]
        )
        errors = ((1 + np.tanh(margins / 2)) / 2 - labels) / len(labels)
        gradient = (
            np.bincount(indices, errors[rows] * values, N_FEATURES)
            + l2_penalty * lookahead[:-1]
        )
        prev_weights = weights
        weights = lookahead - step_size * np.append(gradient, errors.sum())
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights

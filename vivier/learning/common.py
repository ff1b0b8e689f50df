"""Shared model utilities: the holdout split and bag-of-tokens features."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.functions.text import concat_lower, trim_spaces, words

# Feature hashing dimension. Hashing keeps every token and avoids collecting a vocabulary.
NB_FEATURES = 2**18


def is_held_out(key: Column | str) -> Column:
    """Check whether the key is in the 25% holdout set, which is stable across runs and engines."""
    return F.md5(key) < "4"


def title_tokens(column: str) -> Column:
    """Return the distinct words of a title, uppercased to avoid collisions with other tokens."""
    return F.array_distinct(words(F.upper(F.coalesce(column, F.lit("")))))


def value_tokens(*columns: str) -> Column:
    """Build one ``column=value`` token per categorical column."""
    return F.array(
        *[
            F.concat(F.lit(f"{name}="), trim_spaces(concat_lower(name)))
            for name in columns
        ]
    )


def token_hasher(input_col: str, num_features: int = NB_FEATURES) -> HashingTF:
    """Create a HashingTF that encodes a token array as a binary ``features`` vector."""
    return HashingTF(
        inputCol=input_col, outputCol="features", binary=True, numFeatures=num_features
    )


def fit_on_tokens(train_df: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit the estimator on binary features hashed from the ``tokens`` column."""
    return Pipeline(stages=[token_hasher("tokens"), estimator]).fit(train_df)

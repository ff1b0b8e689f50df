"""Weak supervision: heuristic labellers vote, and their accuracies are inferred from agreement.

Each labeller has separate accuracies on good and bad documents, and its errors are assumed to be
independent of the others'. Expectation-maximisation estimates the accuracies jointly with the
latent labels; see Dawid and Skene, "Maximum likelihood estimation of observer error-rates using
the EM algorithm" (1979).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.llm.documents import document_key
from vivier.llm.statistics import statistic, with_counts

# Up to 3 ** MAX_LABELLERS distinct vote patterns are collected to the driver.
MAX_LABELLERS = 12

# Priors for the class balance and accuracies, and their weight as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.7
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.6
_PRIOR_WEIGHT = 4


@dataclass(frozen=True)
class Labeller:
    """A labelling function that applies thresholds to a text statistic.

    Votes good (1) at or beyond ``good``, bad (-1) at or beyond ``bad``, and abstains (0) in
    between. It also abstains below ``min_words`` words, where the statistic is unreliable.
    """

    statistic: str
    good: float
    bad: float
    min_words: int = 10

    def vote(self, counts: Column) -> Column:
        """Return the vote for a text with the given counts."""
        scaled_score = (statistic(counts, self.statistic) - self.good) / (
            self.bad - self.good
        )
        abstain_if_short = F.when(counts["n_words"] < self.min_words, 0)
        return (
            abstain_if_short.when(scaled_score <= 0, 1)
            .when(scaled_score >= 1, -1)
            .otherwise(0)
        )


LABELLERS = (
    Labeller("symbols_per_word", good=0.02, bad=0.1),
    Labeller("non_letter_share", good=0.08, bad=0.25, min_words=25),
    Labeller("capital_share", good=0.1, bad=0.4),
    Labeller("odd_ending_share", good=0.05, bad=0.25),
    Labeller("short_word_share", good=0.15, bad=0.06, min_words=25),
    Labeller("distinct_word_share", good=0.35, bad=0.15, min_words=25),
    Labeller("distinct_pair_share", good=0.7, bad=0.4, min_words=25),
    Labeller("echo_share", good=0.05, bad=0.3),
    Labeller("duplicate_line_share", good=0.1, bad=0.5),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> np.ndarray:
        """Return each labeller's log-likelihood ratios (good vs. bad) for votes -1, 0 and 1."""
        good_acc = self.accuracy_on_good
        bad_acc = self.accuracy_on_bad
        ratios = [
            (1 - good_acc) / bad_acc,
            np.ones_like(good_acc),
            good_acc / (1 - bad_acc),
        ]
        return np.log(ratios).T

    def prior_log_odds(self) -> float:
        """Return the log-odds that a document is good when every labeller abstains."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its votes."""
        terms = F.zip_with(
            F.lit(self.evidence().tolist()), votes, lambda row, vote: row[vote + 1]
        )
        log_odds = F.aggregate(
            terms, F.lit(self.prior_log_odds()), lambda acc, x: acc + x
        )
        return 1 / (1 + F.exp(-log_odds))


def apply_labellers(
    docs: DataFrame, labellers: Sequence[Labeller] = LABELLERS
) -> DataFrame:
    """Return the document key ``doc`` and ``votes`` array for each row with at least one word."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
    required_stats = ["n_words", *[labeller.statistic for labeller in labellers]]
    counts = F.col("counts")
    doc_stats = with_counts(
        docs.select(document_key().alias("doc"), "text"), "counts", required_stats
    )
    votes = F.array(*[labeller.vote(counts) for labeller in labellers])
    return doc_stats.filter(counts["n_words"] > 0).select("doc", votes.alias("votes"))


def fit_label_model(
    votes: DataFrame, n_labellers: int, max_iter: int = 200
) -> LabelModel:
    """Fit the label model with EM, after aggregating all ``votes`` into pattern counts in Spark."""
    pattern_rows = votes.groupBy("votes").count().collect()
    pattern_rows.sort()
    patterns = np.array([pattern for pattern, _ in pattern_rows], int).reshape(
        -1, n_labellers
    )
    counts = np.array([count for _, count in pattern_rows], float)

    def smooth_rate(successes, trials, prior: float):
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    def m_step(n_good: np.ndarray, n_bad: np.ndarray) -> LabelModel:
        good_acc = smooth_rate(
            n_good @ (patterns > 0), n_good @ (patterns != 0), _PRIOR_ON_GOOD
        )
        bad_acc = smooth_rate(
            n_bad @ (patterns < 0), n_bad @ (patterns != 0), _PRIOR_ON_BAD
        )
        good_share = smooth_rate(
            n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD_SHARE
        )
        # Constrain each labeller to be no worse than chance, to prevent label switching.
        return LabelModel(
            float(good_share), good_acc, np.maximum(bad_acc, 1 - good_acc)
        )

    n_good = np.zeros(len(counts))
    model = m_step(n_good, n_good)
    for _ in range(max_iter):
        evidence = model.evidence()[np.arange(n_labellers), patterns + 1].sum(axis=1)
        prev_n_good, n_good = n_good, counts / (
            1 + np.exp(-model.prior_log_odds() - evidence)
        )
        model = m_step(n_good, counts - n_good)
        if np.allclose(prev_n_good, n_good, rtol=1e-7):
            break
    return model

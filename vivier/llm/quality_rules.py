"""Interpretable quality rules: a decision list learned from labelled documents.

Rules are learned by sequential covering. Each is grown one threshold at a time on two thirds of the
examples not covered by earlier rules, then pruned on the remaining third; see Cohen, "Fast
effective rule induction" (1995). The list compiles to a single CASE expression, so applying it
needs no shuffle or Python UDF.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.llm.documents import unique_column_name
from vivier.llm.statistics import statistic, with_counts

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "n_words",
    "word_length",
    "symbols_per_word",
    "duplicate_line_share",
    "repeated_word_share",
    "capital_share",
    "non_letter_share",
    "odd_ending_share",
    "echo_share",
)
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class Condition:
    """A threshold test on a feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, get_feature: Callable):
        """Evaluate the condition on the NumPy array or Spark column returned by ``get_feature``."""
        value = get_feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


def _rule_matches(rule: Rule, get_feature: Callable):
    return reduce(operator.and_, [condition.holds(get_feature) for condition in rule])


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that override a default decision. The first matching rule applies."""

    rules: tuple[Rule, ...] = ()
    keeps_by_default: bool = True

    def decision(self, get_feature: Callable[[str], Column]) -> Column:
        """Return a struct of ``keep`` and the matching ``rule`` as text (null if none matches)."""

        def build_outcome(keep: bool, rule: str | None) -> Column:
            return F.struct(
                F.lit(keep).alias("keep"), F.lit(rule).cast("string").alias("rule")
            )

        default = build_outcome(self.keeps_by_default, None)
        cases = F.when(F.lit(False), default)
        for rule in self.rules:
            rule_text = " AND ".join(map(str, rule))
            cases = cases.when(
                _rule_matches(rule, get_feature),
                build_outcome(not self.keeps_by_default, rule_text),
            )
        return cases.otherwise(default)

    def to_json(self) -> str:
        """Serialize the list to JSON that can be reviewed, edited and reused on other corpora."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> DecisionList:
        """Deserialize a decision list produced by :meth:`to_json`."""
        parsed = json.loads(text)
        rules = tuple(
            tuple(Condition(**fields) for fields in rule) for rule in parsed["rules"]
        )
        return cls(rules, parsed["keeps_by_default"])


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    features: Sequence[str] = FEATURES,
    max_examples: int = 20_000,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn a decision list from ``labels`` (``doc_id``, and ``quality``: 1 good, 0 bad).

    At most ``max_examples`` labelled documents are sampled by a hash of their ID, and only their
    ``features`` (see :mod:`vivier.llm.statistics`) are collected. Each rule has at most
    ``max_conditions`` conditions. Labels that are null, conflict with each other or match no
    document are ignored. Without labels, the list keeps every document. Ties between conditions
    are broken by the widest gap around the threshold.
    """
    valid_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("int")).alias("good")
    )
    valid_labels = valid_labels.filter(F.col("good").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    id_hash = F.xxhash64("doc_id")
    sampled_labels = F.broadcast(valid_labels.orderBy(id_hash).limit(max_examples))
    doc_stats = with_counts(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"), "counts", features
    )
    feature_cols = [
        statistic(F.col("counts"), name).cast("double").alias(name) for name in features
    ]
    training_df = (
        doc_stats.select("doc_id", "good", *feature_cols)
        .orderBy(id_hash, *features)
        .limit(max_examples)
    )
    dtype = [("good", bool), *[(name, float) for name in features]]
    examples = np.array([row[1:] for row in training_df.collect()], dtype=dtype)
    return _fit_decision_list(examples, max_conditions)


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``BASE_COUNTS`` columns, ``base_failed``, ``kept`` and the matching learned ``rule``.

    Regardless of the learned rules, a text fails if it has fewer than ten words (including null
    and empty texts) or if more than 20% of its words are in repeated 5-grams. Each row is evaluated
    independently on its full text, so duplicate rows produce identical results. Existing columns
    with the same names are overwritten. Empty input produces empty output.
    """
    counts_col = unique_column_name(docs, "counts")
    counts = F.col(counts_col)
    rule_features = [condition.feature for rule in rules.rules for condition in rule]
    failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    decision = rules.decision(partial(statistic, counts))
    output_columns = {name: counts[name] for name in BASE_COUNTS}
    output_columns |= {
        "base_failed": failed,
        "kept": ~failed & decision["keep"],
        "rule": decision["rule"],
    }
    return (
        with_counts(docs, counts_col, [*BASE_COUNTS, *rule_features])
        .withColumns(output_columns)
        .drop(counts_col)
    )


def _fit_decision_list(examples: np.ndarray, max_conditions: int) -> DecisionList:
    """Learn rules for the minority class until the next rule could be explained by chance."""
    majority_label = bool(2 * examples["good"].sum() >= len(examples))
    rules = []
    while (is_target := examples["good"] != majority_label).any():
        held_out = (
            np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target)) % 3 == 0
        )
        rule = _grow_rule(examples[~held_out], is_target[~held_out], max_conditions)
        if not (rule := _prune_rule(rule, examples[held_out], is_target[held_out])):
            break
        covered = _rule_matches(rule, examples.__getitem__)
        if not _passes_mdl_test(rule, examples, is_target, covered):
            break
        rules.append(rule)
        examples = examples[~covered]
    return DecisionList(tuple(rules), majority_label)


def _passes_mdl_test(
    rule: Rule, examples: np.ndarray, is_target: np.ndarray, covered: np.ndarray
) -> bool:
    """Check that a rule has precision above 0.5 and passes the minimum description length test.

    The rule must save more bits when encoding the labels than it costs to encode the rule itself.
    """
    precision = is_target[covered].mean()
    rule_bits = len(rule) * np.log2(len(examples) * len(examples.dtype.names))
    return (
        precision > 0.5
        and is_target[covered].sum() * np.log2(precision / is_target.mean()) > rule_bits
    )


def _grow_rule(
    examples: np.ndarray, is_target: np.ndarray, max_conditions: int
) -> Rule:
    """Greedily add the highest-gain condition until the rule covers only the target class."""
    rule = []
    while len(rule) < max_conditions and not is_target.all():
        candidates = [
            candidate
            for feature in examples.dtype.names[1:]
            for above in (True, False)
            if (
                candidate := _find_best_split(
                    feature, above, examples[feature], is_target
                )
            )
        ]
        if not candidates:
            break
        _, condition = max(candidates, key=operator.itemgetter(0))
        rule.append(condition)
        covered = condition.holds(examples.__getitem__)
        examples, is_target = examples[covered], is_target[covered]
    return tuple(rule)


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[tuple[float, float], Condition] | None:
    """Find the threshold with the highest information gain.

    Returns ((gain, relative gap), condition), or None if no split has positive gain.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    true_positives = np.cumsum(np.bincount(value_indices, weights=is_target))[:-1]
    n_covered = np.cumsum(np.bincount(value_indices))[:-1]
    if above:
        true_positives = is_target.sum() - true_positives
        n_covered = len(is_target) - n_covered
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / is_target.mean()
    )
    if not (gains > 1e-9).any():
        return None
    best_index = int(gains.argmax())
    low, high = unique_values[best_index : best_index + 2].tolist()
    score = float(gains[best_index]), (high - low) / float(values.std())
    return score, Condition(feature, above, _round_number_between(low, high))


def _round_number_between(low: float, high: float) -> float:
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        number for number in candidates if abs(number - midpoint) <= (high - low) / 4
    )


def _prune_rule(rule: Rule, examples: np.ndarray, is_target: np.ndarray) -> Rule:
    """Return the shortest rule prefix with the best score on held-out examples.

    The score is true positives minus false positives. If all scores are negative, the result is an
    empty rule.
    """

    def score_prefix(conditions: Rule) -> int:
        covered = _rule_matches(conditions, examples.__getitem__)
        return int(2 * is_target[covered].sum() - covered.sum())

    best_prefix = max(
        (rule[: end + 1] for end in range(len(rule))), key=score_prefix, default=()
    )
    return best_prefix if best_prefix and score_prefix(best_prefix) >= 0 else ()

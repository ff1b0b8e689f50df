"""Test text counts against brute force, and decision lists against known rules and held-out labels."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, physical_plan
from vivier.llm import queries
from vivier.llm.quality_rules import (
    BASE_COUNTS,
    Condition,
    DecisionList,
    apply_rules,
    learn_rules,
)


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_labels(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return make_df(spark, "doc_id long, quality int", rows)


def test_base_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "<c>\n", "\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)
    ]
    text_at_repetition_limit = f"p q r s t {prose(1, 40)} p q r s t"
    rows = [
        *enumerate([*random_texts, text_at_repetition_limit, "go " * 30_000]),
        *make_edge_case_rows(),
    ]

    classified_df = apply_rules(corpus(spark, rows), DecisionList())
    actual_df = classified_df.select(
        "doc_id", *BASE_COUNTS, "base_failed", ~F.col("kept")
    )
    expected = [(row[0], *reference_counts(row[1])) for row in rows]
    assert sort_rows(actual_df) == sort_rows([(*row, row[-1]) for row in expected])


def test_recovers_conjunction_and_second_rule_from_noisy_labels(spark):
    rng, texts, true_labels = random.Random(1), [], []
    for seed in range(900):
        is_long, has_asterisks, is_uppercase = (
            rng.random() < probability for probability in (0.5, 0.4, 0.1)
        )
        text = prose(seed, rng.randint(80, 99) if is_long else rng.randint(20, 39))
        text = text.replace(" ", "* ") if has_asterisks else text
        texts.append(text.upper() if is_uppercase else text)
        true_labels.append(not (is_uppercase or is_long and has_asterisks))
    noisy_labels = [
        (i, int(is_good != (rng.random() < 0.02)))
        for i, is_good in enumerate(true_labels[:700])
    ]

    docs = corpus(spark, texts)
    rules = learn_rules(docs, make_labels(spark, noisy_labels))
    assert len(rules.rules) <= 4 and len(rules.rules[0]) >= 2
    predictions = dict(apply_rules(docs, rules).select("doc_id", "kept").collect())
    assert sum(predictions[i] == true_labels[i] for i in range(700, 900)) >= 194
    assert (
        learn_rules(docs.repartition(7), make_labels(spark, noisy_labels[::-1]))
        == rules
    )
    assert DecisionList.from_json(rules.to_json()) == rules


def test_random_labels_produce_no_rules(spark):
    rng = random.Random(2)
    docs = corpus(spark, [prose(seed, rng.randint(20, 99)) for seed in range(400)])
    labels = make_labels(spark, [(i, int(rng.random() < 0.8)) for i in range(400)])
    assert learn_rules(docs, labels) == DecisionList()


def test_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_corpus(spark, sample_dir, t) for t in ("documents", "labels")
    )
    rules = learn_rules(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = apply_rules(docs, rules).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    is_correct = F.col("kept").cast("int") == F.col("quality")
    assert held_out_df.agg(F.avg(is_correct.cast("int"))).first()[0] >= 0.95


def test_applies_first_matching_rule_without_python_udf_or_shuffle(spark):
    is_long = Condition("n_words", True, 50)
    is_mostly_uppercase = Condition("capital_share", True, 0.5)
    docs = corpus(spark, [prose(0).upper(), prose(1), prose(2, 20)])
    classified_df = apply_rules(
        with_conflicting_columns(docs),
        DecisionList(((is_long, is_mostly_uppercase), (is_long,))),
    )

    assert sort_rows(classified_df.select("doc_id", "kept", "rule")) == [
        (0, False, "n_words > 50 AND capital_share > 0.5"),
        (1, False, "n_words > 50"),
        (2, True, None),
    ]
    assert not re.search("Python|Exchange", physical_plan(classified_df))
    assert_conflicting_columns_preserved(classified_df, "kept", "rule", "n_words")


def test_invalid_labels_and_empty_tables_produce_no_rules(spark):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    invalid_labels = make_labels(
        spark, [(1000, None), (None, 0), (1001, 0), (1001, 1), (77, 0)]
    )
    assert learn_rules(docs, invalid_labels) == DecisionList()
    assert learn_rules(docs, make_labels(spark, [(-1, 0)])) == DecisionList(
        keeps_by_default=False
    )

    empty_df = corpus(spark, [])
    assert apply_rules(
        empty_df, learn_rules(empty_df, make_labels(spark, []))
    ).isEmpty()

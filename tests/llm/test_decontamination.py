"""Test phrase and proximity matching against a brute-force reference implementation."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    make_skewed_corpus,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df
from vivier.llm.decontamination import contamination_report, drop_contaminated
from vivier.llm.positional_index import BROADCAST_BYTES, build_index, find_phrases


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], window_size: int, slack: int
) -> tuple:
    words = extract_terms(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, terms in (
        (item_id, extract_terms(item_text)) for item_id, item_text in items
    ):
        for offset in range(max(len(terms) - window_size + 1, bool(terms))):
            window = terms[offset : offset + window_size]
            for start in (pos for pos, word in enumerate(words) if word == window[0]):
                candidates = enumerate(
                    words[start : start + len(window) + slack], start
                )
                positions = [
                    next((pos for pos, word in candidates if word == term), None)
                    for term in window
                ]
                if None not in positions:
                    hit_positions.update(range(start, positions[-1] + 1))
                    matched_item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_item_ids - {None})


def make_benchmark(spark, items: list[tuple]):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return with_conflicting_columns(make_df(spark, "item_id long, text string", rows))


@pytest.mark.parametrize(("slack", "broadcast_bytes"), [(0, BROADCAST_BYTES), (2, -1)])
def test_hits_match_brute_force(spark, as_if_large, slack, broadcast_bytes):
    rng = random.Random(slack)

    def make_random_text(n_words: int) -> str:
        words = rng.choices(
            ["a", "A", "b", "c", "d", "é", "É", "Éa", "ÉA", "7"], k=n_words
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [
        *[(idx, make_random_text(3 + idx)) for idx in range(9)],
        (20, "a a a a a"),
        (20, "a a a a a"),
    ]
    items += [
        (21, prose(2)[:90]),
        (None, prose(4)[:60]),
        (22, None),
        (23, "?!"),
        (24, "ONE"),
    ]
    items += [(25, "a a a a"), (26, prose(1, 70_000)[-50:])]
    rows = [
        *enumerate(make_random_text(rng.randrange(80)) for _ in range(120)),
        *make_edge_case_rows(),
    ]

    docs = with_conflicting_columns(corpus(spark, rows))
    benchmark_df = make_benchmark(spark, items)
    report_df = contamination_report(docs, benchmark_df, 4, slack, broadcast_bytes)
    expected = [
        (row[0], *brute_force_contamination(row[1], items, 4, slack)) for row in rows
    ]
    assert sort_rows(report_df) == sort_rows(expected)


def test_drops_only_documents_matching_a_full_window(spark):
    item_words = prose(50, 30).split()
    full_match, partial_match = (
        f"{prose(0)} quote {' '.join(item_words[5:end])} end" for end in (15, 14)
    )
    rows = [
        (0, full_match),
        (0, full_match),
        (0, partial_match),
        (None, full_match),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    clean_df = drop_contaminated(
        docs, make_benchmark(spark, [(1, " ".join(item_words))])
    )

    expected = [row[:2] for row in rows if row[1] != full_match]
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(expected)
    assert clean_df.columns == docs.columns
    assert_conflicting_columns_preserved(clean_df)


def test_persisted_index_supports_phrase_queries(spark, tmp_path):
    build_index(
        corpus(spark, ["To be, or not to be", "not so to be"]), str(tmp_path / "index")
    )
    postings_df = spark.read.parquet(str(tmp_path / "index"))
    phrases_df = make_df(
        spark, "phrase string", [{"phrase": "not to be"}, {"phrase": "to see"}]
    )
    phrases_df = phrases_df.withColumn("terms", F.split("phrase", " "))

    matches_df = find_phrases(postings_df, phrases_df, slack=1).select(
        "phrase", "id", "start", "end"
    )
    assert sort_rows(matches_df) == [("not to be", 0, 3, 6), ("not to be", 1, 0, 4)]


def test_handles_rarest_term_at_end_of_phrase_or_text_or_as_only_term(spark):
    texts = [
        "the the RARE",
        "the the rare thing",
        "rare",
        "the THE Élan the",
        "the the élan the",
    ]
    items = [(1, "the the rare"), (2, "Rare"), (3, "the Élan"), (4, "rare the")]
    report_df = contamination_report(corpus(spark, texts), make_benchmark(spark, items))
    assert sort_rows(report_df) == [
        (idx, *brute_force_contamination(text, items, 10, 0))
        for idx, text in enumerate(texts)
    ]


def test_heavily_duplicated_row_is_indexed_once(spark, tmp_path):
    docs = make_skewed_corpus(spark, 32_000)
    postings_df = build_index(docs, str(tmp_path / "index"))
    assert (postings_df.filter("id = 0").count(), postings_df.count()) == (
        3,
        3 * 16_001,
    )
    report_df = contamination_report(docs, make_benchmark(spark, [(1, "number 0")]))
    assert dict(report_df.groupBy(F.size("hit_words")).count().collect()) == {
        0: 16_000,
        2: 16_000,
    }


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "a b")]), (["a b"], [])])
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    report_df = contamination_report(corpus(spark, texts), make_benchmark(spark, items))
    assert sort_rows(report_df) == [(0, 2, [], [])] * len(texts)

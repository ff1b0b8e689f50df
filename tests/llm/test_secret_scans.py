"""Test secret spans against a pure-Python reference scan. All credentials here are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import evaluate, physical_plan
from vivier.llm.secret_scans import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    peak_entropy,
    scan_secrets,
)

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
HIGH_ENTROPY_TOKEN = "q7Zp2Lx9Vb4Nc8Rt1Ky6Wm3H"


def window_entropies(text: str, window: int) -> list[float]:
    window_counts = [
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    ]
    return [
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    ]


def reference_scan(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in KNOWN_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    for match in re.finditer("[A-Za-z0-9+/_-]{16,}", text):
        char_class = next(
            candidate
            for candidate in CHARACTER_CLASSES
            if set(match[0]) <= set(candidate.alphabet)
        )
        is_allowed = any(re.search(pattern, match[0]) for pattern in ALLOW_LIST)
        if (
            not is_allowed
            and max(window_entropies(match[0], char_class.window), default=0)
            >= char_class.min_bits
        ):
            spans.append((char_class.kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def scan_secret_kinds(spark, texts: list[str], **options) -> list[list[str]]:
    scanned_df = scan_secrets(corpus(spark, texts), **options).orderBy("doc_id")
    return [row.kind for row in scanned_df.select("secrets.kind").collect()]


def test_peak_entropy_matches_max_sliding_window_entropy(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abcdef"[: 1 + n % 6], k=n)) for n in (*range(40), 5000)
    ]
    expected = [max(window_entropies(text, 8), default=None) for text in texts]
    actual = evaluate(spark, peak_entropy(F.col("text"), "abcdef", 8), texts)
    assert actual == pytest.approx(expected, abs=1e-9)


def test_spans_match_reference_scan(spark):
    rng = random.Random(1)

    def make_fragment() -> str:
        alphabet = rng.choice(
            [*[char_class.alphabet for char_class in CHARACTER_CLASSES], "0123abcdef"]
        )
        random_text = "".join(rng.choices(alphabet, k=rng.randrange(45)))
        literals = [
            "token=",
            "API_KEY' : '",
            "passwd",
            "ſecret=",
            "AKIA",
            " ",
            "\n",
            "😀é",
            '"',
            "=",
        ]
        return rng.choice([random_text] * 4 + literals)

    texts = ["".join(make_fragment() for _ in range(12)) for _ in range(300)]
    many_secrets = " ".join(f"token={number:08}" for number in range(5000))
    rows = [
        *enumerate([*texts, many_secrets, "token=token: abcdefghijk"]),
        *make_edge_case_rows(),
    ]
    scanned_df = scan_secrets(with_conflicting_columns(corpus(spark, rows)))

    actual = [
        (row.doc_id, list(map(tuple, row.secrets))) for row in scanned_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], reference_scan(row[1] or "")) for row in rows
    )
    assert len({span[0] for _, spans in actual for span in spans}) == 7
    assert not re.search("Python|Exchange", physical_plan(scanned_df))
    assert_conflicting_columns_preserved(scanned_df, "secrets")


def test_detects_high_entropy_token_inside_padding_and_at_end_of_long_text(spark):
    texts = [
        "x" * 3000 + HIGH_ENTROPY_TOKEN + "z" * 3000,
        f"{prose(0, 30_000)} {HIGH_ENTROPY_TOKEN}",
    ]
    assert scan_secret_kinds(spark, texts) == [["entropy_mixed"]] * 2


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns(spark):
    non_secrets = [
        "3f2b8c1e-9d47-4a06-b5e3-71c0d8a94f62",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        f"sha256-{HIGH_ENTROPY_TOKEN}",
        string.ascii_lowercase + string.digits,
    ]
    assert scan_secret_kinds(spark, [*non_secrets, f"secret={non_secrets[0]}"]) == [
        [],
        [],
        [],
        [],
        ["assign"],
    ]
    assert all(scan_secret_kinds(spark, non_secrets[1:], allow_list=[]))
    assert scan_secret_kinds(spark, []) == []

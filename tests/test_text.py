"""Tests for term matching against a Python reference and for documented expression edge cases."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate
from vivier.functions.dates import from_stamp, parse_publication_date, to_stamp
from vivier.functions.links import FRANCE_TRAVAIL_PAGE, LINKEDIN_PAGE, application_link
from vivier.functions.messages import unclosed_markup
from vivier.functions.skills import parse_skill_set
from vivier.functions.text import (
    contains_any,
    find_words,
    has_word,
    concat_lower,
    trim_spaces,
)
from vivier.rules import SCHOOL_DESCRIPTIONS, SCHOOL_EMPLOYERS, SKILLS

NESTED_TERMS = ("power", "power bi", "power bi pro", "bi")
OVERLAPPING_TERMS = (*NESTED_TERMS, "c", "c++", "c#", ".net", "r&d", "é", "[^]")
VOCABULARIES = [SKILLS, SCHOOL_EMPLOYERS, SCHOOL_DESCRIPTIONS, OVERLAPPING_TERMS, ()]


def random_texts(terms) -> list[str]:
    rng = random.Random(1)
    tokens = [
        *terms,
        *[term[:-1] for term in terms],
        *[term.upper() for term in terms],
        "x",
    ]
    separators = ["", "", " ", " ", "_", "-", "é", "7", "\n", "𝐀", "😀", "+", "²"]
    return [
        "".join(
            rng.choice(separators) + rng.choice(tokens) for _ in range(rng.randrange(5))
        )
        for _ in range(1500)
    ]


def contains_whole_word(term: str, text: str) -> bool:
    text = f" {text.lower()} "
    return any(
        text.startswith(term, start)
        and not any(
            c.isalnum() or c == "_" for c in (text[start - 1], text[start + len(term)])
        )
        for start in range(1, len(text) - len(term))
    )


@pytest.mark.parametrize("terms", VOCABULARIES)
def test_term_matching_agrees_with_python(spark, terms):
    texts = random_texts(terms)
    text_col = concat_lower("text")
    expected_words = [
        [term for term in terms if contains_whole_word(term, text)] for text in texts
    ]

    assert evaluate(spark, find_words(text_col, terms), texts) == expected_words
    assert evaluate(spark, has_word(text_col, *terms), texts) == [
        bool(words) for words in expected_words
    ]
    assert evaluate(spark, contains_any(text_col, terms), texts) == [
        any(term in text.lower() for term in terms) for text in texts
    ]


def check(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, list(cases)), strict=True)) == cases
    )


def test_skills_match_whole_words_in_vocabulary_order(spark):
    cases = {
        "SQL, Python, python": ["python", "sql"],
        "PySpark, NoSQL, GitHub, JavaScript": ["pyspark", "nosql"],
        "C'est un réseau": [],
        "C++ et R&D": ["r", "c++"],
        "PowerBI ou Power BI": ["power bi", "powerbi"],
        "mot " * 50_000 + "Kafka": ["kafka"],
        None: [],
    }
    check(spark, find_words(concat_lower("text"), SKILLS), cases)


def test_parse_skill_set_trims_deduplicates_and_sorts(spark):
    cases = {"sql , r,,sql,": ["r", "sql"], "Non renseigné": [], None: []}
    check(spark, parse_skill_set("text"), cases)


def test_trimming_strips_spaces_but_not_tabs(spark):
    check(spark, trim_spaces("text"), {"   a b\t　": "a b\t", " ": "", None: None})


def test_publication_dates_preserve_wall_clock_time(spark):
    cases = {
        "2026-03-01T10:20:30+02:00": datetime(2026, 3, 1, 10, 20, 30),
        "2026-03-29T02:30:00.000Z": datetime(2026, 3, 29, 2, 30),
        "2026-03-01": datetime(2026, 3, 1),
        "2026-02-30": None,
        "2026": None,
    }
    check(spark, parse_publication_date("text"), cases)


def test_timestamp_strings_round_trip(spark):
    timestamps = ["20260329_023000", "20260701_080000.0005"]
    assert evaluate(spark, to_stamp(from_stamp("text")), timestamps) == timestamps


def test_application_link_falls_back_to_id_and_is_idempotent(spark):
    link = application_link(F.lit("nan"), "text")
    cases = {
        "123456789": f"{LINKEDIN_PAGE}123456789",
        "12345678": f"{FRANCE_TRAVAIL_PAGE}12345678",
        None: None,
    }
    check(spark, link, cases)
    check(spark, application_link(link, "text"), cases)


def test_unclosed_markup(spark):
    cases = {
        "*a* `b_c` [d]": None,
        "*a* b_c": "_",
        "*a* *b": "*",
        r"a\_b": None,
        "[a": "[",
    }
    check(spark, unclosed_markup(F.col("text")), cases)

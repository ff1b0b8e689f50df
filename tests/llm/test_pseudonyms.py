"""Test that pseudonymization is format-preserving, consistent and reversible.

All values and keys are synthetic.
"""

import ipaddress
import re
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan
from vivier.llm.feistel import Feistel
from vivier.llm.pseudonyms import (
    FORMATS,
    luhn_remainder,
    pseudonymize,
    pseudonymize_text,
)

KEY = b"a key made up for the test"

PII_SAMPLES = {
    "jean.dupont+work@mail.example.org": "email",
    "éloïse_9@example.fr": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "9807915762804491": "account",
    "219-09-9999": "ssn",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "12/31/1999": "date",
    "3.7.1984": "date",
    "3/25/1984": "date",
    "29 February 1984": "spelt_date",
    "March 4, 1984": "spelt_date",
    "14 AOÛT 1984": "spelt_date",
    "3. März 1984": "spelt_date",
    "30 de enero de 1984": "spelt_date",
    "+1 (017) 555-0113": "phone",
    "+33 6 39 98 12 34": "phone",
    "06 39 98 12 34": "phone",
    "192.0.2.55": "ipv4",
}


def pseudonym(text: str, key: bytes = KEY, inverse: bool = False) -> str:
    return pseudonymize_text(text, Feistel(key, inverse), list(FORMATS))[0]


@pytest.mark.parametrize("size", [1, 2, 7, 256, 1000])
def test_feistel_is_an_invertible_permutation_for_each_domain_size(size):
    permuted = [Feistel(KEY).permute(value, size, "test") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [
        Feistel(KEY, True).permute(value, size, "test") for value in permuted
    ] == sorted(permuted)


@pytest.mark.parametrize(("value", "kind"), PII_SAMPLES.items())
def test_pseudonym_is_a_different_valid_value_in_the_same_format(value, kind):
    text = f"😀 see ({value})."
    pseudonymized, spans = pseudonymize_text(text, Feistel(KEY), list(FORMATS))

    assert (
        spans
        == [(kind, 7, 7 + len(value))]
        == pseudonymize_text(pseudonymized, Feistel(KEY), list(FORMATS))[1]
    )
    assert (
        len({text, pseudonymized, pseudonym(text, b"another key made up for the test")})
        == 3
    )
    assert pseudonym(pseudonymized, inverse=True) == text
    format_masks = {
        re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", variant))
        for variant in (text, pseudonymized)
    }
    assert len(format_masks) == 1


def test_pseudonyms_pass_independent_validators():
    assert (
        luhn_remainder("79927398713")
        == luhn_remainder(pseudonym("4111111111111111"))
        == 0
    )
    assert ipaddress.ip_address(pseudonym("255.255.100.9"))
    iban = pseudonym("DE89370400440532013000")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonyms_are_consistent_across_formats(day):
    date_formats = ("%Y-%m-%d", "%d/%m/%Y", "%d.%m.%Y")
    assert (
        len(
            {
                datetime.strptime(pseudonym(day.strftime(fmt)), fmt)
                for fmt in date_formats
            }
        )
        == 1
    )


def test_identifier_pseudonyms_are_consistent_across_formats():
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("+33 6 39 98 12 34")[-13:] == pseudonym("06 39 98 12 34")[-13:]
    assert pseudonym("Ann@Example.org").lower() == pseudonym("ann@example.org")
    assert pseudonym(", ".join(PII_SAMPLES)) == ", ".join(map(pseudonym, PII_SAMPLES))


@pytest.mark.parametrize("sequel", [" EUR", " 2026", " 12 times", " BIC ABCDESMM"])
@pytest.mark.parametrize(
    "value",
    [
        "BE68 5390 0754 7034",
        "ES9121000418450200051332",
        "+33 6 39 98 12 34",
        "+1 017 555 0113",
    ],
)
def test_match_does_not_extend_into_next_word(value, sequel):
    assert pseudonym(value) != value
    assert pseudonym(value + sequel) == pseudonym(value) + sequel


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_unpadded_and_month_name_dates_round_trip(day):
    text = f"{day.day}.{day.month}.{day.year}, {day.month}/{day.day}/{day.year}, {day:%d %B %Y}"
    assert pseudonym(pseudonym(text), inverse=True) == text


def test_month_name_date_pseudonyms_are_consistent_across_languages():
    texts = (
        "14 August 1984",
        "August 14, 1984",
        "14 août 1984",
        "14 de agosto de 1984",
    )
    assert len({tuple(re.findall("[0-9]+", pseudonym(text))) for text in texts}) == 1


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-29 31/04/2020 1066-10-14, 31 June 2020, 3 apples 2020, build 10.4.1.2020",
        "256.1.1.1 1.2.3.4.5 01.2.3.4 version 4.0.",
        "666-12-3456 GB00WEST12345698765432 1914 1918 1939 1946",
        "ab4111111111111111cd @handle a@b",
        "7" * 50_000 + " " + "a." * 50_000,
    ],
    ids=["dates", "addresses", "check digits", "parts of words", "long runs"],
)
def test_invalid_values_are_unchanged(text):
    assert pseudonym(text) == text


def test_pseudonymization_is_consistent_across_documents_and_reversible(spark):
    rows = [
        (0, "Call 06 39 98 12 34"),
        (1, f"{prose(1, 30_000)} 06 39 98 12 34"),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    pseudonymized_df = pseudonymize(docs, KEY)

    pii_rows = pseudonymized_df.filter("size(pii_spans) > 0").collect()
    assert sorted(row.doc_id for row in pii_rows) == [0, 1]
    phone_numbers = {
        row.text[span.start : span.end] for row in pii_rows for span in row.pii_spans
    }
    assert phone_numbers == {pseudonym("06 39 98 12 34")}
    restored_df = pseudonymize(pseudonymized_df, KEY, restore=True)
    assert sort_rows(restored_df.select("doc_id", "text")) == sort_rows(
        row[:2] for row in rows
    )
    assert "Exchange" not in physical_plan(pseudonymized_df)
    assert_conflicting_columns_preserved(pseudonymized_df, "pii_spans")
    assert pseudonymize(corpus(spark, []), KEY).isEmpty()


def test_rejects_short_key_and_unknown_pii_kinds(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(corpus(spark, []), b"short")
    with pytest.raises(ValueError, match="kinds"):
        pseudonymize(corpus(spark, []), KEY, ["shoe size"])

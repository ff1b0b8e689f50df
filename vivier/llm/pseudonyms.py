"""Format-preserving pseudonymization of personally identifiable information (PII).

A value that passes its format's validation is replaced by another valid value of the same length
and layout, using a keyed Feistel permutation. The mapping is one-to-one and deterministic across
documents and runs, and needs no lookup table or shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.llm.batches import map_values
from vivier.llm.documents import unique_column_name
from vivier.llm.feistel import Feistel
from vivier.session import add_package_to_worker_path

MIN_KEY_BYTES = 16

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_DAY_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US Social Security number.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Countries whose IBANs end in a full group of four, keyed by group count after the check digits.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
# Country calling codes, keyed by the usual length of the national number.
_PHONE_DIGITS = {9: "31|33|34|41|48|61|351", 10: "1|7|44|52|91"}
# Month names in English, French, German and Spanish.
_MONTH_NAMES = (
    "january february march april may june july august september october november december",
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "januar februar märz april mai juni juli august september oktober november dezember",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
)
_MONTHS = {
    name: month for names in _MONTH_NAMES for month, name in enumerate(names.split(), 1)
}


def _apply_format(value: str, characters: Iterable[str]) -> str:
    """Replace the letters and digits of ``value`` with ``characters``, preserving separators."""
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character for character in value
    )


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


@cache
def _alphabet(character: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block, e.g. a to z."""
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    block_chars = map(chr, range(block_start, block_start + 128))
    return "".join(
        other for other in block_chars if unicodedata.category(other) == category
    )


def _permute_characters(value: str, cipher: Feistel, tweak: str) -> str:
    stripped = _strip_separators(value)
    return _apply_format(
        value, cipher.permute_fields(stripped, list(map(_alphabet, stripped)), tweak)
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is zero if the check digit is valid."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def _pseudonymize_long_number(value: str, cipher: Feistel, is_card: bool) -> str | None:
    """Pseudonymize a card or account number, preserving its Luhn remainder.

    Card numbers therefore stay valid, and no other number becomes a valid card number.
    """
    digits = _strip_separators(value)
    remainder = luhn_remainder(digits)
    if (remainder == 0) != is_card:
        return None
    payload = _permute_characters(digits[:-1], cipher, f"number {remainder}")
    return _apply_format(
        value, f"{payload}{(remainder - luhn_remainder(payload + '0')) % 10}"
    )


def _pseudonymize_iban(value: str, cipher: Feistel) -> str | None:
    def build_iban(country: str, account: str) -> str:
        number = int(
            "".join(str(int(character, 36)) for character in f"{account}{country}00")
        )
        return f"{country}{98 - number % 97:02}{account}"

    stripped = _strip_separators(value)
    country, account = stripped[:2], stripped[4:]
    if build_iban(country, account) != stripped:
        return None
    return _apply_format(
        value,
        build_iban(country, _permute_characters(account, cipher, f"iban {country}")),
    )


def _pseudonymize_ssn(value: str, cipher: Feistel) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if not all(
        field in allowed for field, allowed in zip(fields, _SSN_FIELDS, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_fields(fields, _SSN_FIELDS, "ssn")
    )


def _pseudonymize_ipv4(value: str, cipher: Feistel) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    octet_ranges = [_OCTETS_BY_LENGTH[len(octet)] for octet in value.split(".")]
    if not all(
        octet in allowed for octet, allowed in zip(octets, octet_ranges, strict=True)
    ):
        return None
    return ".".join(map(str, cipher.permute_fields(octets, octet_ranges, "ipv4")))


def _pseudonymize_phone(value: str, cipher: Feistel) -> str | None:
    """Permute only the last nine digits, so pseudonyms match with or without a country code."""
    digits = _strip_separators(value)
    if not 8 <= len(digits) <= 15:
        return None
    return _apply_format(
        value, digits[:-9] + _permute_characters(digits[-9:], cipher, "phone")
    )


def _cycle_walk_dates(
    year: int, month: int, day: int, cipher: Feistel
) -> Iterator[date]:
    """Yield the dates in a date's permutation cycle, or nothing if it is invalid or out of range.

    Taking the first date that fits a format (cycle walking) permutes the dates that fit it.
    """
    try:
        ordinal = date(year, month, day).toordinal()
    except ValueError:
        return
    while ordinal in _DAY_ORDINALS:
        (ordinal,) = cipher.permute_fields([ordinal], [_DAY_ORDINALS], "date")
        yield date.fromordinal(ordinal)


def _pseudonymize_date(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a numeric date, preserving its format.

    A date is parsed month-first only if it cannot be parsed day-first, in which case its pseudonym
    is also unambiguously month-first.
    """
    fields = re.split(r"\D", value)
    month_first = len(fields[0]) < 4 and int(fields[1]) > 12
    order = "Ymd" if len(fields[0]) == 4 else "mdY" if month_first else "dmY"
    for candidate in _cycle_walk_dates(
        *[int(fields[order.index(part)]) for part in "Ymd"], cipher
    ):
        parts = {"Y": candidate.year, "m": candidate.month, "d": candidate.day}
        digits = "".join(
            f"{parts[part]:0{len(field)}}" for part, field in zip(order, fields)
        )
        if len(digits) == len(_strip_separators(value)) and (
            not month_first or candidate.day > 12
        ):
            return _apply_format(value, digits)
    return None


def _pseudonymize_text_date(value: str, cipher: Feistel) -> str | None:
    """Replace the day and year. Keep the month, since another name could change the length."""
    prefix, day, infix, year, _ = re.split("([0-9]+)", value)
    month = max(_MONTHS.get(word, 0) for word in value.lower().split())
    for candidate in _cycle_walk_dates(int(year), month, int(day), cipher):
        pseudonym = f"{prefix}{candidate.day:0{len(day)}}{infix}{candidate.year}"
        if candidate.month == month and len(pseudonym) == len(value):
            return pseudonym
    return None


def _pseudonymize_email(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an email address, mapping domains consistently and preserving the TLD."""
    if len(value) > 254:
        return None
    local_part, _, domain = value.partition("@")
    host, _, tld = domain.rpartition(".")
    return f"{_permute_characters(local_part, cipher, 'mailbox')}@{_permute_characters(host, cipher, 'host')}.{tld}"


_LONG_NUMBER_PATTERN = (
    r"[0-9]{12,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
)
_MONTH_PATTERN = f"(?i:{'|'.join(_MONTHS)})"
# Try known lengths first so that a match does not consume the following word or number.
_SIZED_IBAN_PATTERN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n}}}"
    for n, countries in _IBAN_GROUPS.items()
)
_SIZED_PHONE_PATTERN = "|".join(
    rf"\+(?:{codes})(?:[ .-]?[0-9]){{{n}}}" for n, codes in _PHONE_DIGITS.items()
)

# PII kind -> (regex, pseudonymizer), in match order. Pseudonymizers return None for invalid values.
FORMATS: dict[str, tuple[str, Callable[[str, Feistel], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,24}",
        _pseudonymize_email,
    ),
    "iban": (
        _SIZED_IBAN_PATTERN
        + r"|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        _pseudonymize_iban,
    ),
    "card": (_LONG_NUMBER_PATTERN, partial(_pseudonymize_long_number, is_card=True)),
    # A card-length run of digits is identifying even without a valid check digit.
    "account": (r"[0-9]{14,19}", partial(_pseudonymize_long_number, is_card=False)),
    "ssn": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    "date": (
        r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|[0-9]{2}[-/.][0-9]{2}[-/.][0-9]{4}"
        r"|(?<![0-9][/.])[0-9]{1,2}[/.][0-9]{1,2}[/.][0-9]{4}",
        _pseudonymize_date,
    ),
    "spelt_date": (
        rf"(?:[0-9]{{1,2}}(?:\.| de)? {_MONTH_PATTERN}(?: de)?|{_MONTH_PATTERN} [0-9]{{1,2}},?) [0-9]{{4}}",
        _pseudonymize_text_date,
    ),
    "phone": (
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        f"|{_SIZED_PHONE_PATTERN}"
        r"|\+[0-9](?:[ .-]?[0-9]){7,14}|0[0-9](?:[ .][0-9]{2}){4}",
        _pseudonymize_phone,
    ),
    "ipv4": (
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        _pseudonymize_ipv4,
    ),
}


@cache
def _compile_pii_pattern(*kinds: str) -> re.Pattern:
    """Compile a regex for standalone PII values; a date may be followed by a timestamp's ``T``."""
    alternatives = "|".join(FORMATS[kind][0] for kind in kinds)
    return re.compile(rf"(?<![0-9A-Za-z])(?:{alternatives})(?=T[0-9]|[^0-9A-Za-z]|\Z)")


def pseudonymize_text(
    text: str, cipher: Feistel, kinds: Sequence[str]
) -> tuple[str, list[tuple]]:
    """Return the pseudonymized text and the (kind, start, end) span of each replacement.

    If matches overlap, the leftmost takes precedence.
    """
    segments = []
    spans = []
    last_end = 0
    search_pos = 0
    while candidate := _compile_pii_pattern(*kinds).search(text, search_pos):
        start = candidate.start()
        search_pos = start + 1
        for kind in kinds:
            match = _compile_pii_pattern(kind).match(text, start)
            if match and (pseudonym := FORMATS[kind][1](match[0], cipher)):
                segments += [text[last_end:start], pseudonym]
                spans.append((kind, start, match.end()))
                last_end = search_pos = match.end()
                break
    return "".join([*segments, text[last_end:]]), spans


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Sequence[str] = tuple(FORMATS),
    restore: bool = False,
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and record their locations in ``pii_spans``.

    Spans have a ``kind``, a ``start`` and an exclusive ``end`` in code points. Lengths are
    preserved, so spans apply to both the input and the output. Anyone with the ``key`` can reverse
    the replacement with ``restore``, so keep it as secret as the data. Values that fail validation
    are left unchanged, as are null and empty texts, which have no spans. Each row's full text is
    processed independently, regardless of its other columns; an existing ``pii_spans`` column is
    overwritten. Duplicate rows produce identical results, and empty input produces empty output.

    A date has the same pseudonym in all zero-padded year-first and day-first formats. Dates that
    are month-first, use a month name or have a one-digit field are consistent only within that
    format.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")
    if not kinds or set(kinds) - set(FORMATS):
        raise ValueError(f"kinds must be some of {', '.join(FORMATS)}")
    cipher, kinds = Feistel(key, inverse=restore), [
        kind for kind in FORMATS if kind in kinds
    ]

    def replace_pii(text: str | None) -> tuple[str, list[tuple]] | None:
        rewritten, spans = pseudonymize_text(text or "", cipher, kinds)
        return (rewritten, spans) if spans else None

    # Only texts containing a digit or "@" are sent to Python, and only modified texts are returned.
    add_package_to_worker_path(docs.sparkSession)
    text = F.col("text")
    temp_col = unique_column_name(docs, "changes")
    candidate_text = F.when(text.rlike("[0-9@]"), text)
    replaced = map_values(
        candidate_text, replace_pii, f"struct<text: string, spans: {_SPANS_SCHEMA}>"
    )
    output_columns = {
        "text": F.coalesce(F.col(temp_col)["text"], text),
        "pii_spans": F.coalesce(
            F.col(temp_col)["spans"], F.array().cast(_SPANS_SCHEMA)
        ),
    }
    return (
        docs.withColumn(temp_col, replaced).withColumns(output_columns).drop(temp_col)
    )

"""Text helpers for missing values, trimming and term matching."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# The "not provided" sentinel that Silver and Gold store for missing values.
NOT_PROVIDED = "Non renseigné"

# Placeholder strings that legacy tooling wrote for missing values.
PLACEHOLDERS = ("nan", "None", NOT_PROVIDED)

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACES = (
    " \u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u202f\u205f\u3000"
)

WORD_CHARACTER = r"[\p{L}\p{N}_]"

_NEVER_MATCH_PATTERN = "(?!)"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_usable_id(value: Column | str) -> Column:
    """Check that the ID is not null, empty or only spaces."""
    return F.trim(value) != ""


def is_provided(value: Column | str) -> Column:
    """Check that the value is not null, empty or the ``NOT_PROVIDED`` sentinel."""
    return ~to_column(value).isin("", NOT_PROVIDED)


def null_if_not_provided(value: Column | str) -> Column:
    """Replace empty strings and the ``NOT_PROVIDED`` sentinel with null."""
    return F.when(is_provided(value), to_column(value))


def fill_not_provided(value: Column | str) -> Column:
    """Replace nulls and empty strings with the ``NOT_PROVIDED`` sentinel."""
    text = to_column(value)
    return F.when(text != "", text).otherwise(NOT_PROVIDED)


def trim_spaces(value: Column | str) -> Column:
    """Trim Unicode spaces from both ends; job boards pad names with non-breaking spaces."""
    return F.btrim(value, F.lit(SPACES))


def concat_lower(*values: Column | str) -> Column:
    """Concatenate the values with spaces, skipping nulls, and lowercase the result."""
    return F.lower(F.concat_ws(" ", *values))


def words(text: Column | str) -> Column:
    """Tokenize text into runs of letters, numbers and underscores, preserving order."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash to shuffle in place of the full text."""
    return F.unhex(F.sha2(text, 256))


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether already lowercased ``text`` contains any of the literal terms."""
    return text.rlike(any_term_pattern(term.lower() for term in terms))


def any_term_pattern(terms: Iterable[str]) -> str:
    """Build a regex that matches any of the literal terms.

    The JVM tries every branch of a plain alternation at every position in the text. To avoid this,
    terms are grouped by a shared anchor character and only tried where that character occurs:
    the suffix is matched first, then a lookbehind verifies the full term.
    """
    remaining, branches = list(terms), []
    if "" in remaining:
        return ""
    while remaining:
        char_counts = Counter(
            char for term in remaining for char in dict.fromkeys(term)
        )
        anchor = char_counts.most_common(1)[0][0]
        suffix_patterns = [
            f"{re.escape(term.partition(anchor)[2])}(?<={re.escape(term)})"
            for term in remaining
            if anchor in term
        ]
        branches.append(f"{re.escape(anchor)}(?:{'|'.join(suffix_patterns)})")
        remaining = [term for term in remaining if anchor not in term]
    return "|".join(branches) or _NEVER_MATCH_PATTERN


def contains_any_phrase(text: Column, phrases: Iterable[str]) -> Column:
    """Like :func:`contains_any`, but a space matches zero or more ASCII whitespace characters."""
    phrases = [phrase.lower() for phrase in phrases]

    def to_pattern(part: str) -> str:
        return r"\s*".join(map(re.escape, part.split(" ")))

    prefix = commonprefix(phrases)
    suffixes = "|".join(to_pattern(phrase[len(prefix) :]) for phrase in phrases)
    return text.rlike(
        f"{to_pattern(prefix)}(?:{suffixes})" if phrases else _NEVER_MATCH_PATTERN
    )


def whole_word_pattern(term: str) -> str:
    """Build a regex for the literal term with no letter, number or underscore on either side.

    The term comes first so that the JVM can skip ahead to it. The lookbehind spans two code units
    because letters outside the Basic Multilingual Plane, such as the bold ones in job postings,
    are encoded as surrogate pairs.
    """
    escaped = re.escape(term.lower())
    return f"{escaped}(?!{WORD_CHARACTER})(?<!{WORD_CHARACTER}{{1,2}}{escaped})"


def has_word(text: Column, *terms: str) -> Column:
    """Check whether already lowercased ``text`` contains any of the terms as a whole word."""
    return text.rlike("|".join(map(whole_word_pattern, terms)) or _NEVER_MATCH_PATTERN)


def find_words(text: Column, terms: Iterable[str]) -> Column:
    """Return the distinct terms found as whole words in already lowercased ``text``, in term order.

    One regex finds all terms in a single pass. It yields one match per position, so terms that can
    start at the same position, such as "power" and "power bi", are searched in separate passes.
    """
    terms = list(dict.fromkeys(term.lower() for term in terms if term))
    passes: list[list[str]] = []
    for term in sorted(terms, key=len):
        pass_index = sum(
            bool(re.match(rf"{re.escape(other)}\W", term)) for other in terms
        )
        passes += [[] for _ in range(pass_index + 1 - len(passes))]
        passes[pass_index].append(term)
    padded = F.concat(F.lit(" "), text)
    matches = [
        F.regexp_extract_all(padded, F.lit(_word_start_pattern(pass_terms)), 1)
        for pass_terms in passes
    ]
    term_array = F.lit(terms).cast("array<string>")
    return F.array_intersect(term_array, F.concat(*matches)) if matches else term_array


def _word_start_pattern(terms: list[str]) -> str:
    """Build a regex that captures a term by lookahead; a 3-character prefilter skips most positions."""
    prefixes = [re.escape(term) for term in terms if len(term) < 3]
    if trigrams := [term[:3] for term in terms if len(term) >= 3]:
        char_classes = (
            "".join(sorted(set(chars))) for chars in zip(*trigrams, strict=True)
        )
        prefixes.insert(0, "".join(f"[{re.escape(chars)}]" for chars in char_classes))
    term_pattern = f"({'|'.join(map(re.escape, terms))})(?!{WORD_CHARACTER})"
    return (
        f"[^a-z](?={'|'.join(prefixes)})(?={term_pattern})(?<!{WORD_CHARACTER}{{1,2}})"
    )

"""Secret detection in text, using known patterns and entropy thresholds.

Everything is computed per row in the JVM, so a scan needs no shuffle and no Python UDFs.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.llm.documents import (
    body,
    find_all,
    bind_once,
    to_char_class,
    unique_column_name,
)
from vivier.relational.rows import with_columns_evaluated_once


@dataclass(frozen=True)
class KnownFormat:
    """A regex whose first capture group is the secret and must end the match.

    Secrets shorter than ``min_length`` are ignored. A span covers only the secret, unless
    ``whole_match`` is set to include its prefix, such as the variable name.
    """

    kind: str
    pattern: str
    min_length: int
    whole_match: bool = False


KNOWN_FORMATS = (
    KnownFormat(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    KnownFormat("access", "(AKIA[A-Z0-9]+)", 16),
    KnownFormat("hex", "([0123456789abcdef]{32,})", 32),
)


@dataclass(frozen=True)
class CharacterClass:
    """An entropy threshold for strings over an ASCII alphabet.

    A string is flagged if any ``window`` has at least ``min_bits`` of entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Ordered narrowest to widest. A candidate uses the first class that contains all its characters.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 16, 2.9),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 16, 3.3),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 20, 3.7),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.9
    ),
)

# Known high-entropy false positives. A candidate that contains a match is not reported.
ALLOW_LIST = (
    r"^[A-Za-z/_+-]+[0-9]{0,4}$",  # words, names and paths, with an optional year
    r"^[0-9/_+-]+$",  # numbers and dates
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"^(iVBORw0KGgo|/9j/|R0lGOD)",  # inline PNG, JPEG and GIF images
    r"[a-z]{3}[-_/][a-z]{3,20}[-_/][a-z]{3}",  # three consecutive words, as in URL slugs
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",
)


def scan_secrets(
    docs: DataFrame,
    formats: Sequence[KnownFormat] = KNOWN_FORMATS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, exclusive ``end``) spans in code points.

    Entropy candidates are contiguous runs of characters from ``char_classes``. The allow list
    applies only to these, never to known formats. Spans of different kinds may overlap, and are
    sorted by start, then by kind in the order given. Each row is scanned independently and in full.
    Null and empty texts have no secrets, and an existing ``secrets`` column is replaced. Duplicate
    rows get identical results, and empty input returns no rows.
    """
    spans = [_find_known_format_spans(fmt, rank) for rank, fmt in enumerate(formats)]
    if char_classes:
        spans.append(
            _find_high_entropy_spans(char_classes, allow_list, first_rank=len(formats))
        )
    kinds = F.lit([detector.kind for detector in (*formats, *char_classes)])

    def label_span(span: Column) -> Column:
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return F.struct(kinds[span["rank"]].alias("kind"), start, end)

    temp_col = unique_column_name(docs, "found")
    scanned = with_columns_evaluated_once(
        docs, **{temp_col: F.transform(F.sort_array(F.concat(*spans)), label_span)}
    )
    return scanned.withColumn("secrets", F.col(temp_col)).drop(temp_col)


def peak_entropy(candidate: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum Shannon entropy over a sliding window, in bits per character.

    Returns null for strings shorter than ``window_size``. The entropy is log(w) - sum(c log c) / w
    over the window's character counts. Each step updates two counts and adjusts the sum from a
    lookup table. The table is fixed-point, so rounding error does not accumulate on long strings.
    """
    scale = 1 << 40
    terms = [
        round(scale * count * math.log2(max(count, 1)))
        for count in range(window_size + 1)
    ]
    deltas = F.lit(
        [terms[count + 1] - terms[count] for count in range(window_size)]
    ).cast("array<long>")

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def find_min_total(codes: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            counts, incoming = acc["counts"], codes[i]
            outgoing = F.coalesce(F.get(codes, i - window_size), F.lit(-1))
            decrement = F.when(outgoing >= 0, deltas[counts[outgoing] - 1]).otherwise(0)
            increment = deltas[counts[incoming] - (incoming == outgoing).cast("int")]
            total = acc["total"] - decrement + increment
            new_counts = F.transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            return make_state(
                new_counts,
                total,
                F.when(i >= window_size - 1, F.least(acc["lowest"], total)),
            )

        zero_counts = F.array_repeat(F.lit(0), len(alphabet))
        initial_state = make_state(
            zero_counts, F.lit(0).cast("long"), F.lit(None).cast("long")
        )
        return F.aggregate(
            F.transform(codes, lambda _, i: i), initial_state, slide_window
        )["lowest"]

    codes = F.transform(
        find_all(candidate, "."), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return math.log2(window_size) - bind_once(codes, find_min_total) / float(
        scale * window_size
    )


def _find_known_format_spans(fmt: KnownFormat, rank: int) -> Column:
    def get_rank(secret: Column) -> Column:
        return F.when(F.length(secret) >= fmt.min_length, rank)

    return _find_spans(fmt.pattern, get_rank, fmt.whole_match)


def _find_high_entropy_spans(
    char_classes: Sequence[CharacterClass], allow_list: Sequence[str], first_rank: int
) -> Column:
    def get_rank(candidate: Column) -> Column:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        rank_expr = F.when(candidate.rlike(allow_pattern), F.lit(None).cast("int"))
        for rank, char_class in enumerate(char_classes, first_rank):
            is_high_entropy = (
                peak_entropy(candidate, char_class.alphabet, char_class.window)
                >= char_class.min_bits
            )
            in_alphabet = ~candidate.rlike(f"[^{to_char_class(char_class.alphabet)}]")
            rank_expr = rank_expr.when(in_alphabet, F.when(is_high_entropy, rank))
        return rank_expr

    chars = to_char_class(
        char for char_class in char_classes for char in char_class.alphabet
    )
    min_length = min(char_class.window for char_class in char_classes)
    return _find_spans(f"([{chars}]{{{min_length},}})", get_rank)


def _find_spans(
    pattern: str, get_rank: Callable[[Column], Column], whole_match: bool = False
) -> Column:
    """Return (``start``, ``rank``, ``end``) for each match whose first group has a non-null rank.

    A span covers the first capture group, or the entire match if ``whole_match`` is set.
    """

    def make_bounds(match: Column, end: Column) -> Column:
        return F.struct((end - F.length(match)).alias("start"), end.alias("end"))

    def make_span(secret: Column, bounds: Column) -> Column:
        start, end = bounds["start"], bounds["end"]
        return F.struct(
            start.alias("start"), get_rank(secret).alias("rank"), end.alias("end")
        )

    def locate_secrets(secrets: Column) -> Column:
        # Spark does not expose match offsets, so split after each match and sum the lengths.
        text = F.when(F.size(secrets) > 0, body()).otherwise("")
        segments = find_all(text, rf"\G(?s:.*?){pattern}")
        ends = bind_once(
            F.transform(segments, lambda segment: F.length(segment)), _running_sums
        )
        bounds = F.zip_with(
            find_all(text, pattern) if whole_match else secrets, ends, make_bounds
        )
        return F.filter(
            F.zip_with(secrets, bounds, make_span),
            lambda span: span["rank"].isNotNull(),
        )

    return bind_once(find_all(body(), pattern, 1), locate_secrets)


def _running_sums(values: Column) -> Column:
    """Compute prefix sums in blocks of about sqrt(n), since appending to an array copies it."""

    def accumulate(offset: Column, block: Column) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            return F.array_append(acc, F.element_at(acc, -1) + value)

        return F.aggregate(block, F.array(offset), append_sum)

    def sum_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, x: acc + x)

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            accumulate(F.lit(0), F.transform(blocks, sum_block)), 1, F.size(blocks)
        )
        sums = F.zip_with(
            offsets, blocks, lambda a, b: F.slice(accumulate(a, b), 2, F.size(b))
        )
        return F.flatten(sums)

    block_size = F.sqrt(F.size(values)).cast("int") + 1
    starts = F.sequence(F.lit(1), F.size(values) + 1, block_size)
    return bind_once(
        F.transform(starts, lambda start: F.slice(values, start, block_size)),
        accumulate_blocks,
    )

"""Text statistics (counts and ratios), computed per row in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.llm.documents import WORD_PATTERN, body, find_all, bind_once
from vivier.relational.rows import with_columns_evaluated_once

REPEAT_WINDOW = 5

# Enough bits to index every word of the longest string that Spark supports.
_START_BITS = 30


def _count_matches(pattern: str) -> Column:
    return F.regexp_count(body(), F.lit(pattern))


def _count_duplicate_lines() -> Column:
    lines = F.filter(F.split(body(), "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        lines, lambda values: F.size(values) - F.size(F.array_distinct(values))
    )


def _window_hashes(words: Column, window_size: int) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (window_size - 1), F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.xxhash64(
            word, *[words[i + offset] for offset in range(1, window_size)]
        ),
    )


def _count_adjacent_repeats(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i + 1)))


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return entries whose key occurs more than once. Entries must sort primarily by that key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_entries, i + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return bind_once(F.sort_array(entries), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    For fast sorting, each n-gram is packed into one integer, with its hash in the high bits and its
    start in the low bits. The few that share a hash are compared by text to rule out collisions.
    """

    def pack(ngram_hash: Column, start: Column) -> Column:
        return F.shiftleft(ngram_hash, _START_BITS).bitwiseOR(start)

    def unpack(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        ngram = F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        # The last n-gram has no successor, but least() ignores the null.
        disjoint_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            disjoint_lengths, F.lit(0), lambda total, count: total + count
        )

    packed_ngrams = F.transform(_window_hashes(words, REPEAT_WINDOW), pack)
    candidates = _entries_with_duplicate_keys(
        packed_ngrams, lambda packed: F.shiftright(packed, _START_BITS)
    )
    repeated = _entries_with_duplicate_keys(
        F.transform(candidates, unpack), lambda ngram: ngram["words"]
    )
    return bind_once(F.sort_array(repeated["start"]), count_covered_words)


# Maps each count name to a function of the text's word array.
COUNTS: dict[str, Callable[[Column], Column]] = {
    "n_words": F.size,
    "word_chars": lambda words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda _: _count_matches("[#*$%&|<>]"),
    "n_dup_lines": lambda _: _count_duplicate_lines(),
    "n_repeat_words": _count_repeated_words,
    "n_lines": lambda _: F.size(F.split(body(), "\n")),
    "n_capitals": lambda _: _count_matches(r"\p{Lu}"),
    "n_non_letters": lambda _: _count_matches(r"[^\p{L}\s\p{M}]"),
    "n_distinct_words": lambda words: F.size(F.array_distinct(words)),
    "n_distinct_pairs": lambda words: F.size(
        F.array_distinct(_window_hashes(words, 2))
    ),
    "n_echoes": _count_adjacent_repeats,
    # Alphabetic words of up to three letters, which covers most articles and prepositions.
    "n_short_words": lambda _: _count_matches(r"\s\p{L}{1,3}+(?!\S)"),
    # Words that end in two punctuation marks, or consist of a single one.
    "n_odd_endings": lambda _: _count_matches(r"\p{Punct}(?!\S)(?<=[\s\p{Punct}].)"),
}

# Maps each ratio name to its (numerator, denominator) counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "distinct_pair_share": ("n_distinct_pairs", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "odd_ending_share": ("n_odd_endings", "n_words"),
}


def with_counts(
    docs: DataFrame, output_col: str, statistics: Iterable[str]
) -> DataFrame:
    """Add a struct column ``output_col`` with only the counts required by ``statistics``."""
    count_names = dict.fromkeys(
        count for name in statistics for count in RATIOS.get(name, [name])
    )

    def build_counts(words: Column) -> Column:
        return F.struct(
            *[COUNTS[name](words).cast("long").alias(name) for name in count_names]
        )

    return with_columns_evaluated_once(
        docs, **{output_col: bind_once(find_all(body(), WORD_PATTERN), build_counts)}
    )


def statistic(counts: Column, name: str) -> Column:
    """Return a count or ratio from the :func:`with_counts` struct. A 0/0 ratio evaluates to 0."""
    if name in COUNTS:
        return counts[name]
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

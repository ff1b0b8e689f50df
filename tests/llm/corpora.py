"""Small test corpora. All text is synthetic, and the spam and edge cases are intentional."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    doc id version counts row number base stretch to at found changes words term position
    size group lot copies fingerprint member rang votes good kept rule shard slot secrets
    pii_spans quality_score n_words Doc_ a.b
""".split()

_SYLLABLES = (
    "ba ce di fo gu ha ke li mo nu pa re si to vu wa ber con tion ing é ß".split()
)
_STOP_WORDS = "the of and to in a is it on as".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE École école İstanbul ǅ straße",
    "no break spaces\u0085are no separators",
    "emoji 😀😀 and 𝒜stral letters\x00with a null",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "a a a a a a a a a a a a",
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, different for each seed."""
    rng, words = random.Random(seed), []
    for idx in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.35 else word
        word = word.capitalize() if idx % 12 == 0 else word
        words.append(
            word + (".\n" if idx % 36 == 35 else ". " if idx % 12 == 11 else " ")
        )
    return "".join(words).strip()


def junk(seed: int) -> str:
    """Generate one of three kinds of spam text, selected by ``seed``."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join([f"{word.upper()}!!" for word in words[:20]] * 6),
        " ".join(word for word in words[:4] for _ in range(30)),
    ][seed % 3]


def corpus(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from texts (using the index as ID) or (doc_id, text[, source]) tuples."""
    rows = [
        row if isinstance(row, tuple) else (idx, row) for idx, row in enumerate(rows)
    ]
    return make_df(
        spark, SCHEMA, [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, duplicate rows and IDs, and null IDs."""
    texts = [*EDGE_CASE_TEXTS, prose(1, 70_000)]
    rows = [
        (first_id + idx, text, None if idx % 2 else "odd")
        for idx, text in enumerate(texts)
    ]
    duplicate_row = (-1, prose(2), "odd")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (-1, prose(3), "odd"),
        (None, prose(4), None),
        (None, None, None),
    ]


def make_skewed_corpus(spark: SparkSession, n_rows: int) -> DataFrame:
    """Build short documents in 16 partitions, where every other row is a duplicate with ID 0."""
    doc_id = F.when(F.col("id") % 2 == 1, F.col("id")).otherwise(0)
    text = F.concat(F.lit("text number "), doc_id).alias("text")
    range_df = spark.range(n_rows, numPartitions=16)
    return range_df.select(doc_id.alias("doc_id"), text, F.lit("only").alias("source"))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, materializing all columns."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as a literal value."""
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that each conflicting column appears once and only ``overwritten_columns`` changed."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != name} == set(
        overwritten_columns
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)

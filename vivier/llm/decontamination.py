"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.llm.documents import body, document_key, unique_column_name
from vivier.llm.positional_index import (
    BROADCAST_BYTES,
    DOCUMENT_KEY_COLUMNS,
    TERM_PATTERN,
    build_index,
    find_phrases,
    extract_terms,
)
from vivier.relational.lookups import fits_broadcast, look_up
from vivier.relational.rows import with_columns_evaluated_once
from vivier.scratch import temporary_scratch_dir, stage


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slop: int = 0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, matched positions (``hit_words``) and ``item_ids`` per row.

    Search for every n-gram of ``ngram_size`` words in each ``benchmark`` item (``item_id``,
    ``text``); a shorter item is one n-gram. A word is a hit if it lies within a match, which may
    have up to ``slop`` extra words inserted. Both arrays are sorted, and empty for clean documents.

    Null and empty texts have no words, in either input. An item with a null ID produces hits but is
    not listed. Duplicate items count once, and duplicate documents each get the same result. Texts
    are indexed without truncation, and other columns are ignored. An empty benchmark produces no
    hits, and an empty corpus produces no rows.
    """
    hits = _find_contaminated_docs(docs, benchmark, ngram_size, slop, broadcast_bytes)
    n_words = F.regexp_count(body(), F.lit(TERM_PATTERN)).cast("long")
    word_counts = docs.select(
        "doc_id", n_words.alias("n_words"), document_key().alias("doc")
    )
    array_cols = [
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    hits = F.broadcast(hits) if fits_broadcast(hits) else hits
    return word_counts.join(hits, "doc", "left").select(
        "doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slop: int = 0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`contamination_report` finds no hits, keeping all columns."""
    join_key = unique_column_name(docs, "doc")
    hits = _find_contaminated_docs(
        docs, benchmark, ngram_size, slop, broadcast_bytes
    ).select(F.col("doc").alias(join_key))
    hits = F.broadcast(hits) if fits_broadcast(hits, broadcast_bytes) else hits
    return (
        docs.withColumn(join_key, document_key())
        .join(hits, join_key, "left_anti")
        .drop(join_key)
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``item_id``, ``terms`` and ``phrase`` per n-gram; equal n-grams share a ``phrase``."""
    items = benchmark.select("item_id", "text")
    items = with_columns_evaluated_once(items, words=extract_terms(body()))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    terms = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, ngram_size))
    )
    ngrams = items.filter(F.size("words") > 0).select("item_id", terms.alias("terms"))
    return ngrams.withColumn("phrase", F.unhex(F.sha2(F.concat_ws(" ", "terms"), 256)))


def _find_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    slop: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return a staged table of the contaminated documents."""
    if ngram_size < 1:
        raise ValueError("a window has at least one word")
    ngrams = stage(_build_benchmark_ngrams(benchmark, ngram_size), "windows")
    phrases = ngrams.select("phrase", "terms").distinct()
    with temporary_scratch_dir(docs.sparkSession, "index") as index_dir:
        vocabulary = ngrams.select(F.explode("terms"))
        postings = build_index(
            docs, f"{index_dir}/postings", vocabulary, broadcast_bytes
        )
        matches = stage(
            find_phrases(postings, phrases, slop, broadcast_bytes), "matches"
        )

    # Derive word positions and item IDs separately to avoid a fan-out of matches times items.
    positions = matches.select(
        *DOCUMENT_KEY_COLUMNS,
        F.explode(F.sequence("start", F.col("end") - 1)).alias("at"),
    )
    phrase_items = ngrams.select("phrase", "item_id")
    matched_phrases = matches.select(*DOCUMENT_KEY_COLUMNS, "phrase").distinct()
    items = look_up(
        matched_phrases,
        phrase_items,
        ["phrase"],
        spread_by="version",
        limit=broadcast_bytes,
    )
    grouped = positions.unionByName(
        items.drop("phrase"), allowMissingColumns=True
    ).groupBy(*DOCUMENT_KEY_COLUMNS)
    hits = grouped.agg(
        F.sort_array(F.collect_set("at")).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return stage(
        hits.select(
            F.struct(*DOCUMENT_KEY_COLUMNS).alias("doc"), "hit_words", "item_ids"
        ),
        "hits",
    )

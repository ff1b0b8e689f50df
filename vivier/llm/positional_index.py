"""A positional inverted index stored in Parquet, with phrase and proximity search.

A phrase is matched by intersecting the posting lists of its terms, each shifted by the term's
offset in the phrase. The rarest term generates candidate positions and the second rarest prunes
them; the posting lists of the other terms are then read only for the remaining candidate documents.

Even the rarest term of a phrase can be common, so each posting also stores a one-byte hash bucket
of the next term. For an exact phrase, only postings in the matching bucket become candidates. See
the nextword lists of Williams, Zobel and Bahle, "Fast phrase querying with combined indexes" (2004).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.llm.documents import (
    body,
    find_hot_keys,
    find_all,
    document_key,
    to_char_class,
)
from vivier.relational.lookups import fits_broadcast, look_up
from vivier.scratch import stage

# Terms are runs of ASCII letters, ASCII digits and any non-ASCII characters.
TERM_PATTERN = (
    f"[^{to_char_class(char for char in map(chr, range(128)) if not char.isalnum())}]+"
)
DOCUMENT_KEY_COLUMNS = ("id", "version")

# Broadcast tables up to this on-disk size to avoid shuffling the postings.
BROADCAST_BYTES = 4 << 20

_N_TERM_BUCKETS = 256


def extract_terms(text: Column) -> Column:
    """Return the terms of a text in order, lowercasing ASCII letters only."""
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        ascii_lowered
    )
    return find_all(lowered, TERM_PATTERN)


def build_index(
    docs: DataFrame,
    path: str,
    vocabulary: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Write full-text postings with ``term``, ``id``, ``version``, ``position`` and ``next``.

    ``id`` and ``version`` form the document key, ``position`` is the zero-based term index, and
    ``next`` is the hash bucket of the following term. If the query phrases are known in advance,
    the index can be restricted to a single-column ``vocabulary``.
    """
    docs = _deduplicate_hot_documents(docs.select("doc_id", "text"))
    tokenized = docs.select(
        document_key().alias("doc"), extract_terms(body()).alias("terms")
    )
    bigrams = tokenized.select("doc.*", _explode_bigrams("position"))
    next_bucket = _term_bucket(F.col("pair.successor")).alias("next")
    postings = bigrams.select(
        *DOCUMENT_KEY_COLUMNS, "position", "pair.term", next_bucket
    )
    if vocabulary is not None:
        vocab_terms = stage(vocabulary.toDF("term").distinct(), "vocabulary")
        postings = look_up(
            postings, vocab_terms, ["term"], "version", limit=broadcast_bytes
        )
    postings.write.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(postings.schema).parquet(path)


def find_phrases(
    postings: DataFrame,
    phrases: DataFrame,
    slack: int = 0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find all occurrences of ``phrases``, given as rows of a unique ``phrase`` and its ``terms``.

    The terms must appear in order, with at most ``slack`` intervening terms in total; 0 requires
    an exact match. Returns one row per start position, with ``phrase``, ``id``, ``version``,
    ``start`` and the earliest exclusive ``end``. Overlapping occurrences are all included.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")

    def join_lookup(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
        return look_up(df, lookup_df, keys, spread_by="version", limit=broadcast_bytes)

    def explode_positions(df: DataFrame) -> DataFrame:
        """Emit one row per possible position of the term, given the anchor term's position."""
        drift = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
        position = F.col("origin") + F.col("offset") + F.col("drift")
        return df.withColumn("drift", drift).withColumn("position", position)

    plans = _order_terms_by_rarity(phrases, postings, broadcast_bytes)
    # The origin is the start position of the phrase, assuming an exact match.
    candidate_keys = ["phrase", *DOCUMENT_KEY_COLUMNS, "origin"]
    posting_keys = [*DOCUMENT_KEY_COLUMNS, "position", "term"]

    anchors = _select_anchor_steps(plans, exact=not slack)
    anchor_hits = (
        join_lookup(postings, anchors, "term")
        if slack
        else join_lookup(postings, anchors, "term", "next")
    )
    anchor_hits = anchor_hits.withColumn("origin", F.col("position") - F.col("offset"))
    second_hits = join_lookup(
        postings, stage(anchors.select("second.term").distinct(), "terms"), "term"
    )
    candidates = explode_positions(
        anchor_hits.select(*candidate_keys, "second.*")
    ).join(second_hits, posting_keys, "left_semi")
    candidates = stage(candidates.select(*candidate_keys).distinct(), "places")

    candidate_docs = stage(candidates.select("version").distinct(), "documents")
    if fits_broadcast(candidate_docs, broadcast_bytes):
        candidate_docs = F.broadcast(candidate_docs)
    # If a shuffle is needed, each document's postings stay together and so compress well.
    postings = postings.join(candidate_docs, "version", "left_semi")
    required_terms = join_lookup(candidates, plans, "phrase")
    required_terms = required_terms.select(
        *candidate_keys, F.size("steps").alias("length"), F.inline("steps")
    )
    matches = (
        explode_positions(required_terms)
        .join(postings, posting_keys, "left_semi")
        .groupBy(*candidate_keys, "length")
    )
    matches = matches.agg(F.collect_list(F.struct("offset", "position")).alias("found"))
    spans = matches.select(
        "phrase", *DOCUMENT_KEY_COLUMNS, F.inline(_greedy_match_positions(slack))
    )
    # Multiple origins can produce the same start only when slack is nonzero.
    if slack:
        return spans.groupBy("phrase", *DOCUMENT_KEY_COLUMNS, "start").agg(
            F.min("end").alias("end")
        )
    return spans


def _deduplicate_hot_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate heavily repeated rows so that their postings do not become hot keys."""
    key = F.xxhash64("doc_id")
    if not (hot_keys := find_hot_keys(docs.groupBy(key).count())):
        return docs
    return docs.filter(~key.isin(hot_keys)).union(
        docs.filter(key.isin(hot_keys)).distinct()
    )


def _explode_bigrams(position_col: str) -> Column:
    """Explode ``terms`` into rows of ``position_col`` and a (term, successor) ``pair``."""
    successors = F.slice("terms", 2, F.size("terms")).alias("successor")
    return F.posexplode(F.arrays_zip(F.col("terms").alias("term"), successors)).alias(
        position_col, "pair"
    )


def _term_bucket(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(_N_TERM_BUCKETS))


def _select_anchor_steps(plans: DataFrame, exact: bool) -> DataFrame:
    """Stage each phrase's anchor step, which generates candidates, and its ``second`` step.

    An exact phrase is anchored on its rarest term that has a successor. A single-term phrase
    matches any next-term bucket.
    """
    bigram_steps = F.filter("steps", lambda step: step["next"].isNotNull() & exact)
    anchor = F.coalesce(F.get(bigram_steps, 0), F.col("steps")[0])
    other_steps = F.filter("steps", lambda step: step["offset"] != F.col("lead.offset"))
    second = F.coalesce(F.get(other_steps, 0), "lead").alias("second")
    anchors = plans.withColumn("lead", anchor).select("phrase", "lead.*", second)
    if exact:
        low, high = (
            F.coalesce("next", F.lit(bucket)) for bucket in (0, _N_TERM_BUCKETS - 1)
        )
        anchors = anchors.withColumn("next", F.explode(F.sequence(low, high)))
    return stage(anchors, "leads")


def _order_terms_by_rarity(
    phrases: DataFrame, postings: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Build each phrase's ``steps`` as (term, offset, next) structs, rarest term first.

    Phrases with a term that is missing from the index are dropped.
    """
    frequencies = stage(postings.groupBy("term").count(), "frequencies")
    terms = phrases.select(
        "phrase", F.size("terms").alias("length"), _explode_bigrams("offset")
    )
    successor = F.col("pair.successor")
    next_bucket = F.when(successor.isNotNull(), _term_bucket(successor)).alias("next")
    terms = terms.select("phrase", "length", "offset", "pair.term", next_bucket)
    terms = look_up(
        terms, frequencies, ["term"], spread_by="phrase", limit=broadcast_bytes
    )
    ranked = F.sort_array(F.collect_list(F.struct("count", "term", "offset", "next")))
    steps = F.transform(ranked, lambda step: step.dropFields("count"))
    plans = terms.groupBy("phrase", "length").agg(steps.alias("steps"))
    return stage(
        plans.filter(F.size("steps") == F.col("length")).drop("length"), "plans"
    )


def _greedy_match_positions(slack: int) -> Column:
    """Return the matching spans that have at most ``slack`` intervening terms.

    From each position of the first term, greedily take each later term's earliest hit in ``found``.
    """

    def get_positions(offset: Column) -> Column:
        return F.filter("found", lambda hit: hit["offset"] == offset)["position"]

    def find_next_position(previous: Column, offset: Column) -> Column:
        return F.array_min(
            F.filter(get_positions(offset), lambda position: position > previous)
        )

    def build_span(start: Column) -> Column:
        last = F.aggregate(
            F.sequence(F.lit(0), F.col("length") - 1), start - 1, find_next_position
        )
        return F.struct(start.alias("start"), (last + 1).alias("end"))

    spans = F.transform(get_positions(F.lit(0)), build_span)
    return F.filter(
        spans, lambda span: span["end"] - span["start"] <= F.col("length") + slack
    )

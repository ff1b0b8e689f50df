"""Named entry points that each apply one corpus operator to a directory's ``documents`` table.

Each returns one row per document, with digests in place of long outputs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vivier.llm.decontamination import contamination_report
from vivier.llm.documents import body
from vivier.llm.mixing import MixConfig, plan_mix
from vivier.llm.pre_tokens import get_tokenizer_path
from vivier.llm.pseudonyms import pseudonymize
from vivier.llm.quality_classifier import score_quality, train_classifier
from vivier.llm.quality_rules import apply_rules, learn_rules
from vivier.llm.secret_scans import KNOWN_FORMATS, scan_secrets
from vivier.llm.sharding import assign_shards, uniform_shard_weights, shard_for_key
from vivier.llm.simhash import find_near_duplicate_groups
from vivier.llm.token_counts import count_tokens
from vivier.llm.token_files import read_token_files, write_token_files
from vivier.scratch import create_scratch_dir
from vivier.sources.tables import get_table_path

RECIPE = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
BENCHMARK_WINDOW = 10
N_SHARDS = 16
TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
CONTEXT_TOKENS = 1024

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.vivier.pseudonyms.secret"
TRIAL_PSEUDONYM_KEY = "a public key, for trial runs only"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(get_table_path(data_dir, table))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document with rules learned from ``labels`` and report the deciding rule."""
    docs = _read_texts(spark, data_dir)
    rules = learn_rules(docs, read_corpus(spark, data_dir, "labels"))
    return apply_rules(docs, rules).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target under ``RECIPE``."""
    plan = plan_mix(read_corpus(spark, data_dir), RECIPE)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by pseudonyms, along with their spans.

    The key is read from ``PSEUDONYM_KEY_SETTING`` in the session config. If unset, it defaults to
    ``TRIAL_PSEUDONYM_KEY``, which is public and lets anyone recover the original data.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_PSEUDONYM_KEY)
    pseudonymized = pseudonymize(_read_texts(spark, data_dir), key.encode())
    n_replaced = F.size("pii_spans").cast("long").alias("n_replaced")
    return pseudonymized.select("doc_id", "text", n_replaced, "pii_spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a classifier trained on heuristic labels and flag those to keep."""
    docs = _read_texts(spark, data_dir)
    return score_quality(docs, train_classifier(docs)).drop("text")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    text_bytes = body().cast("binary")
    size = F.octet_length(text_bytes).cast("long") + 1
    docs = _read_texts(spark, data_dir).withColumns(
        {"size": size, "text_crc32": F.crc32(text_bytes)}
    )
    return assign_shards(docs, uniform_shard_weights(N_SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("doc_id"), uniform_shard_weights(N_SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's known-format secrets and list all spans, including high-entropy ones.

    A known-format span covers the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", parts)

    formats = [replace(fmt, whole_match=True) for fmt in KNOWN_FORMATS]
    known_kinds = [fmt.kind for fmt in formats]
    return scan_secrets(_read_texts(spark, data_dir), formats).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        F.sha2(serialize_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context length."""
    counts = count_tokens(_read_texts(spark, data_dir), get_tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files, then read back each document's position and checksum."""
    path = f"{create_scratch_dir(spark, 'tokens')}/corpus"
    write_token_files(
        _read_texts(spark, data_dir), path, get_tokenizer_path(TOKENIZER), END_ID
    )
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the ``benchmark``, and which items match."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    item_ids = F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>")))
    return contamination_report(
        _read_texts(spark, data_dir), benchmark, BENCHMARK_WINDOW
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )

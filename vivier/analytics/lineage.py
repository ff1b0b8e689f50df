"""Record-level lineage: trace each record through the daily job to its final status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.functions.text import is_usable_id
from vivier.operators.harmonize import harmonize_records
from vivier.operators.responses import unpack_responses
from vivier.operators.screening import SCREENING_CHECKS
from vivier.relational.rows import dedup_last
from vivier.rules import DEFAULT_RULES, Rules
from vivier.scratch import stage

_RECORD_KEY = ["request_no", "item_index"]


def trace_records(
    responses: DataFrame,
    stored: DataFrame,
    ledger: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per record with its ``id_offre``, final status (``fate``) and any ``failed_test``.

    The status is the first that applies. In Bronze: ``no_key``, ``duplicate`` within its run. In
    Silver: ``screened_out``, ``no_id``, ``superseded`` by a later record of the offer. In Gold:
    ``updated``, ``inserted_no_alert`` if already in the ledger, else ``inserted_with_alert``.

    Response bodies are parsed and screened once. Each step's output is then joined back on the
    record key rather than the offer ID, so heavily duplicated offers do not become hot keys.
    """
    failures = [F.when(~check(rules), name) for name, check in SCREENING_CHECKS.items()]
    records = harmonize_records(unpack_responses(responses), rules).select(
        *_RECORD_KEY,
        "source",
        "run_ts",
        F.nullif("offer_key", F.lit("")).alias("offer_key"),
        F.col("id").alias("id_offre"),
        F.coalesce(*failures).alias("failure"),
    )
    records = stage(records.distinct(), "records")

    keyed = records.dropna(subset="offer_key")
    landed = dedup_last(keyed, ["source", "run_ts", "offer_key"], _RECORD_KEY)
    valid_records = landed.filter(F.isnull("failure") & is_usable_id("id_offre"))
    loaded = dedup_last(valid_records, ["id_offre"], ["run_ts", "source", *_RECORD_KEY])
    loaded = _with_match_flag(loaded, stored, ["id_offre"], "is_stored")
    loaded = _with_match_flag(loaded, ledger, ["id_offre"], "is_announced")
    upsert_outcome = (
        F.when(F.col("is_stored"), "updated")
        .when(F.col("is_announced"), "inserted_no_alert")
        .otherwise("inserted_with_alert")
    )

    traced = _with_match_flag(records, landed, _RECORD_KEY, "has_landed")
    traced = _with_match_flag(traced, loaded, _RECORD_KEY, "outcome", upsert_outcome)
    final_status = (
        F.when(F.isnull("offer_key"), "no_key")
        .when(F.isnull("has_landed"), "duplicate")
        .when(F.col("failure").isNotNull(), "screened_out")
        .when(is_usable_id("id_offre"), F.coalesce("outcome", F.lit("superseded")))
        .otherwise("no_id")
    )
    failed_check = F.when(F.col("has_landed"), F.col("failure")).alias("failed_test")
    return traced.select(
        *_RECORD_KEY,
        "source",
        "run_ts",
        "id_offre",
        final_status.alias("fate"),
        failed_check,
    )


def _with_match_flag(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    flag_col: str,
    value: Column | bool = True,
) -> DataFrame:
    """Add ``flag_col``, set to ``value`` for rows with a match in ``lookup_df`` and null otherwise."""
    return df.join(
        lookup_df.select(*join_keys, F.lit(value).alias(flag_col)),
        list(join_keys),
        "left",
    )

"""Parse captured job board responses into raw records and identify failed responses."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivier.functions.dates import day_of
from vivier.functions.variants import array_elements, first_non_null, is_object, member
from vivier.relational.rows import (
    dedup_last,
    with_parsed_json,
    with_columns_evaluated_once,
)


@dataclass(frozen=True)
class BoardConfig:
    """Response format and status codes of a job board's search API."""

    list_keys: tuple[str, ...]
    id_keys: tuple[str, ...]
    usable_statuses: tuple[int, ...] = (200,)
    no_result_statuses: tuple[int, ...] = ()
    sends_bare_arrays: bool = False


# Each board's JSON keys for the offer list and the offer ID, in priority order.
BOARDS = {
    "francetravail": BoardConfig(
        ("resultats",), ("id",), (200, 206), no_result_statuses=(204,)
    ),
    "linkedin": BoardConfig(
        ("jobs", "data", "items"), ("jobId", "id", "url"), sends_bare_arrays=True
    ),
    "adzuna": BoardConfig(("results",), ("id", "redirect_url")),
}


def _case_by_board(build_expr: Callable[[BoardConfig], Column | bool]) -> Column:
    source = F.col("source")
    return F.coalesce(
        *[F.when(source == name, build_expr(board)) for name, board in BOARDS.items()]
    )


def inspect_responses(responses: DataFrame) -> DataFrame:
    """Add each response's offer list (``items``) or its failure ``reason``.

    Only bodies with a usable status code are parsed, and each is parsed once.
    """
    status = F.col("status")
    envelope = F.col("envelope")
    has_usable_status = _case_by_board(
        lambda board: status.isin(*board.usable_statuses)
    )
    has_no_result_status = _case_by_board(
        lambda board: status.isin(*board.no_result_statuses)
    )
    list_keys = dict.fromkeys(
        key for board in BOARDS.values() for key in board.list_keys
    )
    parsed = with_parsed_json(
        responses,
        F.when(has_usable_status, F.col("body")),
        envelope=f"struct<{', '.join(f'{key}: variant' for key in list_keys)}>",
        bare_array="array<variant>",
    )

    offer_list = _case_by_board(
        lambda board: first_non_null(*[envelope[key] for key in board.list_keys])
    )
    bare_array = F.when(
        _case_by_board(lambda board: board.sends_bare_arrays), F.col("bare_array")
    )
    parsed = with_columns_evaluated_once(
        parsed, items=F.coalesce(bare_array, array_elements(offer_list))
    )
    is_empty_envelope = envelope.isNotNull() & offer_list.isNull()
    reason = (
        F.when(~F.col("source").isin(*BOARDS), "unknown_source")
        .when(status.isNull(), "no_answer")
        .when(has_no_result_status, None)
        .when(~has_usable_status, "http_error")
        .when(~F.col("is_json"), "bad_json")
        .when(F.col("items").isNull() & ~is_empty_envelope, "bad_shape")
    )
    return parsed.select(*responses.columns, "items", reason.alias("reason"))


def unpack_responses(responses: DataFrame) -> DataFrame:
    """Explode each offer list into one row per item; a response with no items keeps one row.

    ``item`` and ``offer_key`` are set for records, i.e. items that are JSON objects.
    ``reason`` and ``body`` are set for failed responses. There is no shuffle, so this also works
    on streaming DataFrames.
    """
    item = F.col("item")
    offer_key = _case_by_board(
        lambda board: F.coalesce(*[member(item, k, "string") for k in board.id_keys])
    )
    return (
        inspect_responses(responses)
        .withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
        .select("*", F.posexplode_outer("items").alias("item_index", "item"))
        .drop("items")
        .withColumns({"offer_key": offer_key, "item": F.when(is_object(item), item)})
    )


def extract_records_and_failures(responses: DataFrame) -> DataFrame:
    """Return the last record per board, run and offer key, plus one row per failed response."""
    is_failed = F.col("reason").isNotNull()
    records_and_failures = unpack_responses(responses).filter(
        is_failed | (F.col("offer_key") != "")
    )
    dedup_keys = [
        "source",
        "run_ts",
        "offer_key",
        F.when(is_failed, F.col("request_no")),
    ]
    return dedup_last(records_and_failures, dedup_keys, ["request_no", "item_index"])


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct failed responses with all input columns and the failure ``reason``."""
    return inspect_responses(responses).drop("items").dropna(subset="reason").distinct()


def source_health(responses: DataFrame) -> DataFrame:
    """Count requests, failures, records, and distinct and first-seen offers per board and day."""
    offer_key = F.col("offer_key")
    unpacked = unpack_responses(responses).select(
        "source",
        day_of("run_ts").alias("run_date"),
        "request_no",
        "item_index",
        "reason",
        F.col("item").isNotNull().alias("is_record"),
        F.when(offer_key != "", offer_key).alias("offer_key"),
    )
    # Each response has exactly one row whose ``item_index`` is null or 0, so it is counted once.
    counts_by_key = unpacked.distinct().groupBy("source", "offer_key", "run_date")
    counts_by_key = counts_by_key.agg(
        F.count_if(F.coalesce("item_index", F.lit(0)) == 0).alias("nb_requests"),
        F.count("reason").alias("nb_rejected"),
        F.count_if("is_record").alias("nb_records"),
    )
    first_seen_date = F.min("run_date").over(Window.partitionBy("source", "offer_key"))
    return (
        counts_by_key.withColumn(
            "is_first", offer_key.isNotNull() & (F.col("run_date") == first_seen_date)
        )
        .groupBy("source", "run_date")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("nb_requests", "nb_rejected", "nb_records")
            ],
            F.count(offer_key).alias("nb_offres"),
            F.count_if("is_first").alias("nb_first_seen"),
        )
    )

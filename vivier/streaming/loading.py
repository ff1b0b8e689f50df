"""Streaming queries that upsert Silver rows into the offer table and queue alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vivier.functions.dates import to_stamp
from vivier.functions.messages import DEFAULT_CHANNELS, Channels
from vivier.operators.alerts import first_line_per_offer
from vivier.operators.upsert import (
    merge_snapshots,
    merge_incoming_offers,
    apply_confirmations,
)
from vivier.plans.alerting import queue_alerts
from vivier.relational.lookups import build_key_filter
from vivier.rules import DEFAULT_RULES, Rules
from vivier.scratch import staged
from vivier.sources.stream_sinks import start_foreach_batch_sink
from vivier.sources.warehouse import Warehouse


def start_upserts(
    warehouse: Warehouse,
    lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the offer table, writing only the affected offers.

    Each row tracks its source rows, so late data cannot overwrite newer data and replaying a
    micro-batch is idempotent. This also holds when batch loads run in between. Only existing rows
    whose IDs appear in the micro-batch are fetched.
    """
    table = warehouse.tracked_offers

    def upsert_batch(batch_df: DataFrame) -> None:
        with staged(merge_snapshots(batch_df, rules), "increment") as incoming_df:
            filter_by_batch_ids = build_key_filter(incoming_df, "id_offre")
            oldest_run = incoming_df.agg(
                to_stamp(F.min("refreshed_from.run_ts"))
            ).scalar()
            confirmations_df = warehouse.confirmations.read().filter(
                F.col("run") >= oldest_run
            )
            existing_df = apply_confirmations(
                filter_by_batch_ids(table.read()), filter_by_batch_ids(confirmations_df)
            )
            table.patch(merge_incoming_offers(existing_df, incoming_df))

    return start_foreach_batch_sink(
        lines, upsert_batch, warehouse.checkpoint("upserts"), interval
    )


def start_alerts(
    warehouse: Warehouse,
    lines: DataFrame,
    channels: Channels = DEFAULT_CHANNELS,
    interval: str | None = None,
) -> StreamingQuery:
    """Queue one alert per channel for each offer that is neither known nor in the ledger.

    Offers inserted by :func:`start_upserts` do not count as known, since that query may simply
    have processed them first. Alerts are deduplicated against the outbox, so an ID is not queued
    again after a restart or if the daily job already queued it.
    """

    def queue_batch_alerts(batch_df: DataFrame) -> None:
        known_offers_df = warehouse.tracked_offers.read().filter(
            F.col("kept_from").isNull()
        )
        queue_alerts(
            warehouse, first_line_per_offer(batch_df), channels, known_offers_df
        )

    return start_foreach_batch_sink(
        lines, queue_batch_alerts, warehouse.checkpoint("alerts"), interval
    )

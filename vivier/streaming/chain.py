"""The end-to-end pipeline as four streaming queries, each reading only its upstream's output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vivier.functions.messages import DEFAULT_CHANNELS, Channels
from vivier.rules import DEFAULT_RULES, Rules
from vivier.sources.warehouse import Warehouse
from vivier.streaming.ingest import (
    read_bronze_stream,
    read_silver_stream,
    start_landing,
    start_refining,
)
from vivier.streaming.loading import start_alerts, start_upserts


def start_chain(
    warehouse: Warehouse,
    responses: DataFrame,
    rules: Rules = DEFAULT_RULES,
    channels: Channels = DEFAULT_CHANNELS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Stream incoming responses through Bronze and Silver to the offer table and the outbox.

    With an ``interval``, all four queries keep running concurrently. Without one, each drains its
    backlog before its downstream queries start. Each has its own checkpoint, so the pipeline can
    be stopped at any stage.
    """

    def await_backlog(query: StreamingQuery) -> StreamingQuery:
        if not interval:
            query.awaitTermination()
        return query

    return [
        await_backlog(start_landing(warehouse, responses, interval)),
        await_backlog(
            start_refining(warehouse, read_bronze_stream(warehouse), rules, interval)
        ),
        start_upserts(warehouse, read_silver_stream(warehouse), rules, interval),
        start_alerts(warehouse, read_silver_stream(warehouse), channels, interval),
    ]

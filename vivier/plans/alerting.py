"""Queue alerts in the outbox, post them, and record deliveries in the ledger."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.filesystem import glob_paths, make_folder
from vivier.functions.dates import time_literal, to_stamp
from vivier.functions.messages import DEFAULT_CHANNELS, Channels
from vivier.operators.alerts import build_outbox_rows, pending_alerts, update_ledger
from vivier.operators.upsert import exclude_existing_offers
from vivier.relational.lookups import build_key_filter
from vivier.relational.rows import dedup_last
from vivier.scratch import staged
from vivier.sources.warehouse import Warehouse
from vivier.sources.web import DEFAULT_CLIENT_CONFIG, Client, post_alerts


def queue_alerts(
    warehouse: Warehouse,
    offers: DataFrame,
    channels: Channels = DEFAULT_CHANNELS,
    known: DataFrame | None = None,
) -> None:
    """Queue an alert per channel for each distinct offer not in ``known``, the ledger or outbox.

    Those three tables hold the full history, so each is filtered to the offers' IDs before joining.
    """
    with staged(offers, "candidates") as candidates:
        filter_by_ids = build_key_filter(candidates, "id_offre")
        exclusions = [
            table for table in (warehouse.ledger.read(), known) if table is not None
        ]
        alerts = build_outbox_rows(
            exclude_existing_offers(candidates, *map(filter_by_ids, exclusions)),
            channels,
        )
        queued = filter_by_ids(warehouse.outbox.read())
        warehouse.outbox.append(
            alerts.join(queued, list(warehouse.outbox.keys), "left_anti")
        )


def alert_new_offers(
    warehouse: Warehouse, now: datetime, channels: Channels = DEFAULT_CHANNELS
) -> None:
    """Queue alerts for offers inserted by the load at ``now`` or by an earlier interrupted load.

    A load gets a completion marker once its alerts are in the outbox, so later runs skip it.
    """
    spark = warehouse.spark
    table = warehouse.new_offers
    marker_dir = f"{warehouse.root}/logs/alerted"
    pending_partitions = set(glob_paths(spark, table.path, "run=*")) - set(
        glob_paths(spark, marker_dir, "run=*")
    )
    runs = [
        to_stamp(time_literal(now)),
        *[name.removeprefix("run=") for name in pending_partitions],
    ]
    new_offers = table.read().filter(F.col("run").isin(*runs))
    queue_alerts(warehouse, dedup_last(new_offers, ["id_offre"], ["run"]), channels)
    for name in pending_partitions:
        make_folder(spark, f"{marker_dir}/{name}")


def send_alerts(
    warehouse: Warehouse,
    endpoints: Mapping[str, str],
    client_config: Client = DEFAULT_CLIENT_CONFIG,
    max_attempts: int | None = None,
) -> None:
    """Post every undelivered alert to its channel's URL, store the receipts and update the ledger.

    A failed alert is retried on every later call until it reaches ``max_attempts``. Delivery is
    at-least-once: if a task fails after posting, its receipts are lost.
    """
    receipts = warehouse.receipts
    pending = pending_alerts(
        warehouse.outbox.read(), receipts.read(), warehouse.ledger.read()
    )
    to_send = (
        pending
        if max_attempts is None
        else pending.filter(F.col("nb_attempts") < max_attempts)
    )
    receipts.append(post_alerts(to_send, endpoints, client_config))
    record_deliveries(warehouse, receipts.read())


def record_deliveries(warehouse: Warehouse, receipts: DataFrame) -> None:
    """Rewrite the ledger, adding every offer delivered on Telegram."""
    warehouse.ledger.write(update_ledger(warehouse.ledger.read(), receipts))

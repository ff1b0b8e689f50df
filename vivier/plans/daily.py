"""The daily job, split into three tasks that a scheduler can run and retry individually.

The tasks are :func:`land_responses`, :func:`build_snapshot_from_bronze` and :func:`update_gold`.
They share state only through the warehouse, and each is safe to rerun after failing at any point.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from vivier.functions.messages import DEFAULT_CHANNELS, Channels
from vivier.plans.alerting import alert_new_offers
from vivier.plans.bronze import land_responses
from vivier.plans.gold import load_snapshot
from vivier.plans.reporting import build_star_schema
from vivier.plans.silver import build_snapshot_from_bronze
from vivier.rules import DEFAULT_RULES, Rules
from vivier.session import run_concurrently
from vivier.sources.warehouse import Warehouse


def load_latest_snapshot(
    warehouse: Warehouse, now: datetime, rules: Rules = DEFAULT_RULES
) -> None:
    """Upsert the latest Silver snapshot. This is the first step of the Gold task."""
    load_snapshot(warehouse, warehouse.silver.read_latest(), now, rules)


def update_gold(
    warehouse: Warehouse,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    channels: Channels = DEFAULT_CHANNELS,
) -> None:
    """Load the latest snapshot into Gold, then queue alerts and rebuild the star schema."""
    load_latest_snapshot(warehouse, now, rules)
    run_concurrently(
        warehouse.spark,
        lambda: alert_new_offers(warehouse, now, channels),
        lambda: build_star_schema(warehouse),
    )


def run_daily(
    responses: DataFrame,
    output_folder: str,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    *,
    channels: Channels = DEFAULT_CHANNELS,
    **warehouse_options,
) -> Warehouse:
    """Run all three tasks on captured responses, and return the resulting warehouse.

    ``warehouse_options``, such as ``initial_offers``, are passed to :class:`Warehouse`.
    """
    warehouse = Warehouse(responses.sparkSession, output_folder, **warehouse_options)
    land_responses(warehouse, responses)
    build_snapshot_from_bronze(warehouse, now, rules)
    update_gold(warehouse, now, rules, channels)
    return warehouse

"""Gold layer: load the offer table and publish its views."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.functions.dates import time_literal, to_stamp
from vivier.operators import reports
from vivier.operators.marts import stg_offres
from vivier.operators.upsert import (
    CHANGED,
    INSERTED,
    UNCHANGED,
    changed_offers,
    compare_batch,
    merge_snapshots,
    prepare_batch,
)
from vivier.rules import DEFAULT_RULES, Rules
from vivier.scratch import staged
from vivier.session import run_concurrently
from vivier.sources.warehouse import Warehouse

GOLD_VIEWS = {
    "gold_offres_par_zone": reports.offers_by_zone,
    "gold_top_entreprises": reports.offers_by_company,
    "gold_top_competences": reports.mentions_by_skill,
}


def publish_views(offers: DataFrame) -> None:
    """Register the offers, their staging view and the three Gold views as temporary views."""
    for name in ("silver_offres", "offres"):
        offers.createOrReplaceTempView(name)
    stg_offres(offers).createOrReplaceTempView("stg_offres")
    for name, build_report in GOLD_VIEWS.items():
        counts = build_report(offers)
        counts.orderBy(
            *reports.count_desc_order(*counts.columns)
        ).createOrReplaceTempView(name)


def load_snapshot(
    warehouse: Warehouse,
    snapshot: DataFrame,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Upsert one snapshot into the offer table, and publish the views on the result."""
    _upsert_batch(warehouse, prepare_batch(snapshot, now, rules), now)


def replay_snapshots(
    warehouse: Warehouse,
    snapshots: DataFrame,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Backfill snapshots in one load. An offer's insertion time comes from its first snapshot."""
    _upsert_batch(warehouse, merge_snapshots(snapshots, rules), now)


def _upsert_batch(warehouse: Warehouse, batch: DataFrame, now: datetime) -> None:
    """Write the full table on the initial load, and only new or changed rows afterwards."""
    spark = warehouse.spark
    table = warehouse.tracked_offers
    run = to_stamp(time_literal(now))
    stored, batch = table.join_sides(batch)
    with staged(compare_batch(stored, batch), "batch") as compared:
        effect = F.col("effect")
        effect_counts = compared.groupBy("effect").count()
        count_rows, nb_before = run_concurrently(
            spark, effect_counts.collect, stored.count
        )
        counts = Counter(dict(count_rows))

        # Record new offers before writing the table; afterwards they cannot be detected as new.
        if counts[INSERTED]:
            new_offers = changed_offers(compared.filter(effect == INSERTED)).withColumn(
                "run", run
            )
            warehouse.new_offers.append_missing(new_offers, scope=F.col("run") == run)
        if counts[UNCHANGED]:
            with_source_run = compared.withColumn(
                "run", to_stamp("refreshed_from.run_ts")
            )
            warehouse.confirmations.append(with_source_run.filter(effect == UNCHANGED))
        if table.is_unwritten():
            table.merge(changed_offers(compared))
        elif counts[INSERTED] or counts[CHANGED]:
            table.patch(changed_offers(compared))

    metrics = {"nb_before": nb_before, "nb_inserted": counts[INSERTED]}
    metrics["nb_after"] = sum(metrics.values())
    metric_cols = {name: F.lit(count).cast("long") for name, count in metrics.items()}
    log_entry = spark.range(0, 1, 1, 1).withColumns(
        {"run_ts": time_literal(now), **metric_cols}
    )
    run_concurrently(
        spark,
        lambda: warehouse.load_log.append(log_entry),
        lambda: publish_views(warehouse.offers.read()),
    )

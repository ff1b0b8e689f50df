"""Queries on Silver snapshots that have not been loaded yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vivier import schemas
from vivier.functions.dates import time_literal
from vivier.functions.text import is_usable_id
from vivier.operators.upsert import exclude_existing_offers
from vivier.relational.lookups import look_up
from vivier.relational.ranking import add_global_row_number
from vivier.relational.rows import dedup_last
from vivier.scratch import stage


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows with the latest ``run_ts``, using a literal to allow predicate pushdown."""
    (latest_run_ts,) = snapshots.agg(F.max("run_ts")).first()
    return snapshots.filter(F.col("run_ts") == time_literal(latest_run_ts))


def new_offers(snapshot: DataFrame, stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the snapshot's offers that are not stored, flagging those that still need an alert."""
    output_cols = ["line_no", "titre_poste", "nom_entreprise"]
    rows = (
        snapshot.filter(is_usable_id("id_offre"))
        .select("id_offre", *output_cols)
        .distinct()
    )
    offers = rows.groupBy("id_offre").agg(
        F.min(F.struct(*output_cols)).alias("first"), F.count("*").alias("nb_lines")
    )
    notified = ledger.select("id_offre", F.lit(True).alias("announced"))
    return (
        exclude_existing_offers(offers, stored)
        .join(notified, "id_offre", "left")
        .select(
            "id_offre",
            "first.*",
            "nb_lines",
            F.col("announced").isNull().alias("to_notify"),
        )
    )


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Return the offers added, removed or edited between consecutive snapshots.

    All snapshots are compared in one window partitioned by offer, with one row per snapshot. Each
    row can emit two events: a change from the previous snapshot, and a removal from the next.
    """
    compared_cols = schemas.SILVER.names[1:]
    valid_rows = snapshots.filter(is_usable_id("id_offre"))
    rows = dedup_last(valid_rows, ["run_ts", "id_offre"], ["line_no"])
    rows = look_up(
        rows, _build_snapshot_index(snapshots), ["run_ts"], spread_by="id_offre"
    )

    run_number = F.col("rang")
    window = Window.partitionBy("id_offre").orderBy("rang")
    in_previous = F.lag(run_number).over(window).eqNullSafe(run_number - 1)
    in_next = F.lead(run_number).over(window).eqNullSafe(run_number + 1)
    changed_cols = [
        F.when(~F.lag(name).over(window).eqNullSafe(F.col(name)), name)
        for name in compared_cols
    ]
    edits = F.when(in_previous, F.concat_ws(",", *changed_cols))
    rows = rows.withColumns(
        {"was_there": in_previous, "stays": in_next, "edits": edits}
    )

    current_change = F.when(F.col("edits") != "", "edited").when(
        ~F.col("was_there") & (run_number > 1), "added"
    )
    next_change = F.when(~F.col("stays") & F.col("next_run").isNotNull(), "removed")
    events = F.stack(
        F.lit(2),
        "run_ts",
        current_change,
        "edits",
        "next_run",
        next_change,
        F.lit(None),
    )
    return (
        rows.select("id_offre", events.alias("run_ts", "change", "changed_columns"))
        .dropna(subset="change")
        .select("run_ts", "id_offre", "change", "changed_columns")
    )


def _build_snapshot_index(snapshots: DataFrame) -> DataFrame:
    """Materialize one row per snapshot with its sequence number (``rang``) and ``next_run``."""
    runs = add_global_row_number(snapshots.select("run_ts").distinct(), ["run_ts"])
    next_runs = runs.select(
        (F.col("rang") - 1).alias("rang"), F.col("run_ts").alias("next_run")
    )
    return stage(runs.join(next_runs, "rang", "left"), "runs")

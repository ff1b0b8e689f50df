"""Silver layer: write one snapshot per run of the offers that pass screening."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier import schemas
from vivier.functions.dates import time_literal
from vivier.operators.archive import AUDIT_COLUMNS, unpack_files
from vivier.operators.silver import (
    build_silver,
    build_silver_with_flags,
    deduplicate_offers,
)
from vivier.plans.bronze import select_records, drop_overridden_records
from vivier.rules import DEFAULT_RULES, Rules
from vivier.scratch import staged
from vivier.session import run_concurrently
from vivier.sources.archive import read_archive
from vivier.sources.stream_sinks import start_append_sink
from vivier.sources.warehouse import Warehouse


def build_snapshot_from_bronze(
    warehouse: Warehouse, now: datetime, rules: Rules = DEFAULT_RULES
) -> None:
    """Write the snapshot for run ``now``, covering all records landed so far.

    Each Bronze file is parsed and screened once: passing rows are stored, and a stream checkpoint
    tracks processed files. Both are keyed by the rules' fingerprint, so the first run after a
    rule change reprocesses the full history.
    """
    screened_table = warehouse.survivors(rules)
    records = select_records(warehouse.bronze.read_stream()).observe(
        "nb_before", F.count("*")
    )
    screened = build_silver(records, rules).observe("nb_after", F.count("*"))
    query = start_append_sink(
        screened, screened_table, warehouse.checkpoint(f"survivors/{rules.fingerprint}")
    )
    query.awaitTermination()

    counts = Counter(nb_before=0, nb_after=0)
    for progress in query.recentProgress:
        counts.update({name: row[0] for name, row in progress.observedMetrics.items()})
    metric_cols = {name: F.lit(count).cast("long") for name, count in counts.items()}
    order_by = ["run_ts", "source", "request_no", "item_index"]
    current_rows = drop_overridden_records(screened_table.read(), warehouse.bronze)
    run_concurrently(
        warehouse.spark,
        lambda: _write_snapshot(warehouse, current_rows, order_by, now),
        lambda: _log_counts(
            warehouse, warehouse.spark.range(1).withColumns(metric_cols), now
        ),
    )


def build_snapshot_from_archive(
    warehouse: Warehouse, folder: str, now: datetime, rules: Rules = DEFAULT_RULES
) -> None:
    """Write the snapshot for run ``now`` from the file archive under ``folder``.

    Unreadable files are listed in the ``archive_audit`` report and do not fail the job. Opening
    small files dominates the cost, so one scan stages both passing rows and each file's first row.
    """
    flagged = build_silver_with_flags(
        unpack_files(read_archive(warehouse.spark, folder)), rules
    ).drop("item")
    passed = F.col("passed")
    is_first_row = F.coalesce("item_index", F.lit(0)) == 0
    with staged(flagged.filter(passed | is_first_row), "archive-rows") as rows:
        audit = rows.filter(is_first_row).select(*AUDIT_COLUMNS)
        counts = rows.agg(
            F.coalesce(
                F.sum(F.when(is_first_row, F.col("nb_records"))), F.lit(0)
            ).alias("nb_before"),
            F.count_if(passed).alias("nb_after"),
        )
        order_by = ["run_ts", "file_path", "item_index"]
        run_concurrently(
            warehouse.spark,
            lambda: _write_snapshot(warehouse, rows.filter(passed), order_by, now),
            lambda: warehouse.report("archive_audit").write(audit),
            lambda: _log_counts(warehouse, counts, now),
        )


def _write_snapshot(
    warehouse: Warehouse, screened: DataFrame, order_by: Sequence[str], now: datetime
) -> None:
    if not screened.isEmpty():
        offers = deduplicate_offers(screened, order_by)
        run_ts = time_literal(now).alias("run_ts")
        warehouse.silver.write(offers.select(run_ts, *schemas.SILVER.names))


def _log_counts(warehouse: Warehouse, counts: DataFrame, now: datetime) -> None:
    warehouse.screening_log.append(counts.withColumn("run_ts", time_literal(now)))

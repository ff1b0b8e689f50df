"""Stateful streaming metrics. No query uses a watermark, so late data is never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vivier.functions.dates import day_of, seconds_between, week_of
from vivier.functions.messages import is_delivered
from vivier.functions.skills import extract_skills
from vivier.functions.text import is_usable_id
from vivier.operators.screening import screen_offers
from vivier.relational.rows import union_sources
from vivier.rules import DEFAULT_RULES, Rules
from vivier.schemas import DAY, LONG, OBSERVATION_ORDER, TEXT, TIME, columns
from vivier.sources.appended import AppendOnlyTable
from vivier.sources.stream_sinks import (
    start_append_sink,
    start_foreach_batch_sink,
    use_single_join_state_store,
    use_state_snapshots,
)
from vivier.sources.versioned import VersionedTable
from vivier.sources.warehouse import Warehouse
from vivier.streaming.repeats import deduplicate_stream

WEEKLY_DEMAND = columns(semaine=DAY, competence_tech=TEXT, nb_offres=LONG)
OFFER_STATES = columns(
    id=TEXT, first_seen=TIME, last_seen=TIME, nb_runs=LONG, intitule=TEXT
)
LATENCIES = columns(
    receipt_id=LONG, run_ts=TIME, id_offre=TEXT, channel=TEXT, latency_seconds=LONG
)

OFFER_TTL = timedelta(hours=168)


def weekly_demand(warehouse: Warehouse) -> VersionedTable:
    """Return the table maintained by :func:`start_skill_demand`."""
    path = f"{warehouse.root}/streamed/weekly_demand"
    return VersionedTable(warehouse.spark, path, WEEKLY_DEMAND)


def start_skill_demand(
    warehouse: Warehouse,
    observations: DataFrame,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Count the distinct offers that pass screening, per week and skill.

    The result has only one row per week and known skill, so each micro-batch rewrites it in full.
    """
    mentions_df = screen_offers(observations.filter(is_usable_id("id")), rules).select(
        week_of("run_ts").alias("semaine"),
        F.explode(extract_skills(rules)).alias("competence_tech"),
        "id",
    )
    counts = deduplicate_stream(mentions_df).groupBy("semaine", "competence_tech")
    counts = counts.agg(F.count("*").alias("nb_offres"))
    write_batch = weekly_demand(warehouse).write
    checkpoint = warehouse.checkpoint("skill_demand")
    return start_foreach_batch_sink(
        counts, write_batch, checkpoint, interval, "complete"
    )


def _get_offer_states_table(warehouse: Warehouse) -> VersionedTable:
    path = f"{warehouse.root}/streamed/offer_states"
    return VersionedTable(warehouse.spark, path, OFFER_STATES, key="id")


def start_offer_tracking(
    warehouse: Warehouse, observations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track each offer's first and last seen timestamps, run count and latest title.

    Observations are partially aggregated before the shuffle. The aggregation state per offer has
    a fixed size, because each (offer, run) pair is stored under its own deduplication key. Only
    offers updated by a micro-batch are written.
    """
    valid_df = observations.filter(is_usable_id("id")).select(
        "id", "intitule", *OBSERVATION_ORDER
    )
    new_runs_df = deduplicate_stream(valid_df.select("id", "run_ts")).withColumn(
        "new_run", F.lit(True)
    )
    events_df = union_sources(valid_df, new_runs_df)
    states_df = events_df.groupBy("id").agg(
        F.min("run_ts").alias("first_seen"),
        F.max("run_ts").alias("last_seen"),
        F.count("new_run").alias("nb_runs"),
        F.max_by("intitule", F.struct(*OBSERVATION_ORDER)).alias("intitule"),
    )
    upsert_batch = _get_offer_states_table(warehouse).patch
    checkpoint = warehouse.checkpoint("offer_tracking")
    return start_foreach_batch_sink(
        states_df, upsert_batch, checkpoint, interval, "update"
    )


def offer_states(warehouse: Warehouse, ttl: timedelta = OFFER_TTL) -> DataFrame:
    """Return tracked offers, flagged ``expired`` if last seen over ``ttl`` before the latest run.

    The flag is computed at read time, so rows need not be rewritten just because time has passed.
    """
    states_df = _get_offer_states_table(warehouse).read()
    inactive_seconds = seconds_between(
        "last_seen", states_df.agg(F.max("last_seen")).scalar()
    )
    return states_df.withColumn("expired", inactive_seconds > ttl.total_seconds())


def get_delivery_latencies_table(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the table that :func:`start_delivery_latency` appends to."""
    return AppendOnlyTable(
        warehouse.spark, f"{warehouse.root}/streamed/latencies", LATENCIES
    )


def start_delivery_latency(
    warehouse: Warehouse,
    lines: DataFrame,
    receipts: DataFrame,
    interval: str | None = None,
    num_salts: int = 4,
) -> StreamingQuery:
    """Compute latency by joining each delivery to its offer's snapshots from the prior 24 hours.

    Receipts for each offer and day are salted into ``num_salts`` buckets by receipt ID. Listings
    far outnumber alerts, so each listing is stored once and replicated only to the same-day and
    next-day buckets that contain a receipt. The state depends on ``num_salts``, so that value must
    not change across restarts.
    """
    listings_df = deduplicate_stream(
        lines.filter(is_usable_id("id_offre")).select("id_offre", "run_ts")
    )
    day = day_of("sent_at")
    salt = F.pmod(F.hash("receipt_id"), F.lit(num_salts))
    deliveries_df = receipts.filter(is_delivered()).withColumns(
        {"jour": day, "salt": salt}
    )
    join_keys = ["id_offre", "jour", "salt"]
    run_days = F.explode(F.array("jour", F.date_sub("jour", 1)))
    buckets_df = (
        deliveries_df.select(join_keys).dropDuplicates().withColumn("run_day", run_days)
    )
    latency_seconds = seconds_between("run_ts", "sent_at")
    latencies_df = (
        listings_df.withColumn("run_day", day_of("run_ts"))
        .join(buckets_df, ["id_offre", "run_day"])
        .join(deliveries_df.dropDuplicates(["receipt_id"]), join_keys)
        .withColumn("latency_seconds", F.floor(latency_seconds).cast("long"))
        .filter(F.col("latency_seconds").between(0, 24 * 3600 - 1))
    )
    table = get_delivery_latencies_table(warehouse)
    checkpoint = warehouse.checkpoint("delivery_latency")
    spark = latencies_df.sparkSession
    with use_single_join_state_store(spark), use_state_snapshots(spark, interval):
        return start_append_sink(latencies_df, table, checkpoint, interval)

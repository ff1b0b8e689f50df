"""Upsert Silver rows into the offer table.

A batch is first compared with the stored offers by ID and a hash of the updatable columns, so only
new and changed rows are written. Both sides have one row per ID, so the join has no key skew. Each
stored row tracks its source positions, which lets batch loads and streams share the table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier import schemas
from vivier.functions.dates import time_literal
from vivier.functions.text import NOT_PROVIDED, any_term_pattern, digest, is_usable_id
from vivier.operators.silver import resolve_urls
from vivier.relational.rows import conform_schema, dedup_last, row_count
from vivier.rules import DEFAULT_RULES, Rules

# Columns that a later row overwrites, even with null.
UPDATABLE_COLUMNS = (
    "titre_poste",
    "nom_entreprise",
    "localisation",
    "zone_geographique",
    "duree_contrat",
    "salaire",
    "competences_tech",
    "url_offre",
)

# Columns that keep their values from the initial insert.
INSERT_ONLY_COLUMNS = (
    "type_contrat",
    "nature_contrat",
    "date_publication",
    "date_insertion",
)

# Upsert outcomes. An offer that a later run has already updated counts as unchanged.
INSERTED = "inserted"
CHANGED = "changed"
UNCHANGED = "unchanged"


def zone_for_location(location: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a location to its reporting zone, or to the default zone if missing or unmatched."""
    zone_matches = [
        F.when(location.rlike(any_term_pattern(terms)), zone)
        for zone, terms in rules.zones
    ]
    return F.coalesce(*zone_matches, F.lit(rules.default_zone))


def prepare_lines(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the rows with a usable ID, resolve their URLs and assign zones.

    An existing zone column is preserved. Missing columns are added with defaults, such as the
    skills and URL columns absent from the legacy format.
    """
    defaults = {
        **dict.fromkeys(schemas.SILVER.names, F.lit(None).cast("string")),
        "competences_tech": F.lit(NOT_PROVIDED),
        "zone_geographique": zone_for_location(F.col("localisation"), rules),
    }
    missing_cols = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return resolve_urls(
        df.filter(is_usable_id("id_offre")).withColumns(missing_cols), "id_offre"
    )


def line_position(df: DataFrame) -> Column:
    """Build the source position struct for rows from a snapshot, a record or a response."""

    def build_field(name: str, *candidate_cols: str) -> Column:
        available_cols = [column for column in candidate_cols if column in df.columns]
        return (
            F.coalesce(*available_cols, F.lit(None))
            .cast(schemas.SOURCE_POSITION[name].dataType)
            .alias(name)
        )

    return F.struct(
        build_field("run_ts", "run_ts"),
        build_field("source", "source"),
        build_field("line", "line_no", "pos", "request_no"),
        build_field("item", "item_index"),
    )


def prepare_batch(
    snapshot: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert a snapshot to offer table rows: the last row per ID, with insertion time ``now``.

    Without line numbers, rows are ordered by their values to keep deduplication deterministic.
    """
    order_by = (
        ["line_no"] if "line_no" in snapshot.columns else schemas.SILVER.names[1:]
    )
    deduped = dedup_last(prepare_lines(snapshot, rules), ["id_offre"], order_by)
    if "run_ts" not in deduped.columns:
        deduped = deduped.withColumn("run_ts", time_literal(now))
    audit_cols = {
        "date_insertion": time_literal(now),
        "refreshed_from": line_position(deduped),
    }
    return conform_schema(deduped, schemas.TRACKED_OFFERS, **audit_cols)


def exclude_existing_offers(df: DataFrame, *tables: DataFrame) -> DataFrame:
    """Anti-join on ``id_offre`` to drop offers that exist in any of the tables."""
    for table in tables:
        df = df.join(table.select("id_offre"), "id_offre", "left_anti")
    return df


def compare_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each incoming offer's ``effect``, source position and new ``row`` unless unchanged."""
    content_hash = digest(F.to_json(F.struct(*UPDATABLE_COLUMNS)))
    stored_state = F.struct(
        content_hash.alias("content"),
        "refreshed_from",
        "kept_from",
        *INSERT_ONLY_COLUMNS,
    )
    existing = conform_schema(stored, schemas.TRACKED_OFFERS).select(
        "id_offre", stored_state.alias("old")
    )

    old = F.col("old")
    position = F.col("refreshed_from")
    is_stale = old["refreshed_from"]["run_ts"] > position["run_ts"]
    effect = (
        F.when(old.isNull(), INSERTED)
        .when(is_stale | (old["content"] == content_hash), UNCHANGED)
        .otherwise(CHANGED)
    )
    insert_only_cols = [
        F.when(old.isNull(), F.col(name)).otherwise(old[name]).alias(name)
        for name in INSERT_ONLY_COLUMNS
    ]
    row = F.when(
        F.col("effect") != UNCHANGED,
        F.struct(*UPDATABLE_COLUMNS, *insert_only_cols, "old.kept_from"),
    )
    compared = batch.join(existing, "id_offre", "left").withColumn("effect", effect)
    return compared.select("id_offre", "effect", position, row.alias("row"))


def changed_offers(compared: DataFrame) -> DataFrame:
    """Return the inserted and changed offers of a compared batch, in the offer table's schema."""
    rows = compared.filter(F.col("effect") != UNCHANGED).select("*", "row.*")
    return rows.select(*schemas.TRACKED_OFFERS.names)


def upsert_offers(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the offer table after upserting a batch that has one row per ID."""
    changes = changed_offers(compare_batch(stored, batch))
    return exclude_existing_offers(
        conform_schema(stored, schemas.TRACKED_OFFERS), changes
    ).union(changes)


def load_stats(
    stored: DataFrame, snapshot: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row of dry-run load statistics, without building the new table."""
    batch = dedup_last(prepare_lines(snapshot, rules), ["id_offre"], ["line_no"])
    current = stored.select("id_offre", F.struct(*UPDATABLE_COLUMNS).alias("current"))
    incoming = batch.select("id_offre", F.struct(*UPDATABLE_COLUMNS).alias("incoming"))
    matched_counts = current.join(incoming, "id_offre").agg(
        F.count_if(F.col("current") != F.col("incoming")).alias("nb_changed"),
        F.count_if(F.col("current") == F.col("incoming")).alias("nb_unchanged"),
    )
    nb_ids = F.count_distinct(F.when(is_usable_id("id_offre"), F.col("id_offre")))
    batch_counts = snapshot.agg(
        F.struct(nb_ids.alias("ids"), F.count_distinct("line_no").alias("lines"))
    )
    nb_inserted = F.col("batch.ids") - F.col("nb_changed") - F.col("nb_unchanged")
    return matched_counts.withColumns(
        {"nb_before": row_count(stored), "batch": batch_counts.scalar()}
    ).select(
        "nb_before",
        (F.col("nb_before") + nb_inserted).alias("nb_after"),
        nb_inserted.alias("nb_inserted"),
        "nb_changed",
        "nb_unchanged",
        (F.col("batch.lines") - F.col("batch.ids")).alias("nb_dropped"),
    )


def _merge_offer_versions(versions: DataFrame) -> DataFrame:
    """Merge offer versions into one row per ID.

    Updatable columns come from the latest row, and insert-only columns from the oldest run's last
    row. Rows written by other means have null source positions, which count as the earliest. The
    merge is associative and idempotent, so row order and duplicates do not affect the result.
    """
    insert_position = F.col("kept_from")
    age = F.struct(
        insert_position.isNull(),
        time_literal(datetime(2000, 1, 1)) - insert_position["run_ts"],
    )
    merged = versions.groupBy("id_offre").agg(
        F.max(F.struct("refreshed_from", *UPDATABLE_COLUMNS)).alias("newest"),
        F.max(F.struct(age, insert_position, *INSERT_ONLY_COLUMNS)).alias("oldest"),
    )
    return merged.select("id_offre", "newest.*", "oldest.*").select(
        *schemas.TRACKED_OFFERS.names
    )


def merge_snapshots(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge any number of snapshots into one batch, equivalent to loading them in order."""
    position = line_position(snapshots)
    audit_cols = {
        "date_insertion": F.col("run_ts"),
        "refreshed_from": position,
        "kept_from": position,
    }
    return _merge_offer_versions(
        prepare_lines(snapshots, rules).withColumns(audit_cols)
    )


def merge_incoming_offers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming offers, including late-arriving ones, with their stored rows."""
    return _merge_offer_versions(stored.unionByName(incoming))


def apply_confirmations(offers: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Advance ``refreshed_from`` to the latest position where a load found the offer unchanged."""
    latest = confirmations.groupBy("id_offre").agg(
        F.max("refreshed_from").alias("confirmed")
    )
    joined = offers.join(latest, "id_offre", "left")
    position = F.greatest("refreshed_from", "confirmed")
    return joined.withColumn("refreshed_from", position).drop("confirmed")

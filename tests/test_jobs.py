"""Tests that batch jobs write all expected tables and can be safely rerun after an interruption."""

import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.awkward_rows import JULY_RUN_TIMES, official, make_response
from tests.support import backdate, make_df, sorted_rows
from vivier import schemas
from vivier.functions.links import FRANCE_TRAVAIL_PAGE
from vivier.functions.messages import Channels
from vivier.plans import alerting, bronze, daily, gold, reporting, silver
from vivier.queries.alerts import pending_alerts
from vivier.rules import DEFAULT_RULES
from vivier.sources.tables import read_table
from vivier.sources.warehouse import Warehouse

MONDAY = JULY_RUN_TIMES[5]
TUESDAY = JULY_RUN_TIMES[6]


def responses(spark, run_ts, *records):
    success = make_response(run_ts.day, {"resultats": list(records)}, run_ts=run_ts)
    failure = make_response(100 + run_ts.day, "x" * 500, "adzuna", 500, run_ts)
    return make_df(spark, schemas.RESPONSES, [success, failure, success, failure])


def ids(spark, schema, *offer_ids, **values):
    return make_df(
        spark, schema, [{"id_offre": offer_id, **values} for offer_id in offer_ids]
    )


def get_alerted_ids(warehouse) -> list[str]:
    return [
        offer_id
        for (offer_id,) in sorted_rows(warehouse.outbox.read().select("id_offre"))
    ]


def test_daily_job_writes_all_tables_idempotently(spark, tmp_path):
    def run_and_verify(now):
        warehouse = daily.run_daily(
            responses(spark, MONDAY, *map(official, ["new", "stored", "announced"])),
            str(tmp_path),
            now,
            initial_offers=ids(
                spark,
                schemas.OFFERS,
                "stored",
                "other",
                date_insertion=JULY_RUN_TIMES[0],
            ),
            initial_ledger=ids(spark, schemas.LEDGER, "announced"),
        )
        assert bronze.read_landed_records(warehouse.bronze).count() == 3
        quarantined = bronze.read_quarantined_responses(warehouse.bronze).select(
            "reason", "body"
        )
        assert sorted_rows(quarantined) == [("http_error", "x" * 500)]
        assert get_alerted_ids(warehouse) == ["new", "new"]
        assert warehouse.mart("fact_offres").read().count() == 4
        assert spark.table("stg_offres").count() == 4
        assert spark.sql("SELECT * FROM gold_top_competences").first() == ("c++", 3)
        assert [
            row.passed for row in warehouse.report("key_checks").read().collect()
        ] == [True] * 6
        return warehouse, sorted_rows(warehouse.offers.read())

    (_, first_rows), (warehouse, second_rows) = run_and_verify(MONDAY), run_and_verify(
        TUESDAY
    )

    assert first_rows == second_rows
    assert (
        tmp_path / "bronze/area=records/board=francetravail/run=20260706_080000"
    ).is_dir()
    assert sorted_rows(warehouse.load_log.read()) == [
        (MONDAY, 2, 4, 2),
        (TUESDAY, 4, 4, 0),
    ]
    assert str(tmp_path / "marts/fact_offres/v000000001") in warehouse.superseded()


def test_records_are_rescreened_only_when_rules_change(spark, warehouse):
    def build_snapshot(now, rules=DEFAULT_RULES) -> list[str]:
        silver.build_snapshot_from_bronze(warehouse, now, rules)
        return sorted(row.id_offre for row in warehouse.silver.read_latest().collect())

    accountant_offer = official("b", "Comptable")
    bronze.land_responses(
        warehouse, responses(spark, TUESDAY, official("a"), accountant_offer)
    )
    assert build_snapshot(JULY_RUN_TIMES[7]) == ["a"]
    bronze.land_responses(warehouse, responses(spark, MONDAY, official("late")))
    assert (
        build_snapshot(JULY_RUN_TIMES[8])
        == build_snapshot(JULY_RUN_TIMES[9])
        == ["a", "late"]
    )
    relaxed_rules = DEFAULT_RULES.amended(add={"titles": ["comptable"]})
    assert build_snapshot(JULY_RUN_TIMES[10], relaxed_rules) == ["a", "b", "late"]

    screened_and_passed = [
        row[1:] for row in sorted_rows(warehouse.screening_log.read())
    ]
    assert screened_and_passed == [(2, 1), (1, 1), (0, 0), (3, 3)]


@pytest.mark.parametrize(
    "parts", [[[1, 2]], [[1], [1, 2]], [[1], [2], [2], [1]], [[2], [1]]]
)
def test_incremental_ingestion_matches_single_batch(spark, warehouse, parts):
    records_by_request = {
        1: [official("edited", "Data old"), official("dropped"), official("once")],
        2: [official("edited", "Data new"), official("dropped", "Comptable")],
    }
    for now, request_numbers in zip(JULY_RUN_TIMES[7:], parts):
        batch = [
            make_response(n, {"resultats": records_by_request[n]})
            for n in request_numbers
        ]
        bronze.land_responses(warehouse, make_df(spark, schemas.RESPONSES, batch))
        silver.build_snapshot_from_bronze(warehouse, now)

    landed = bronze.read_landed_records(warehouse.bronze).select(
        "offer_key", "request_no"
    )
    assert sorted_rows(landed) == [("dropped", 2), ("edited", 2), ("once", 1)]
    snapshot = warehouse.silver.read_latest().select("id_offre", "titre_poste")
    assert sorted_rows(snapshot) == [("edited", "Data new"), ("once", "Data Analyst")]


def test_backdated_bronze_file_is_processed_exactly_once(spark, warehouse):
    bronze.land_responses(warehouse, responses(spark, TUESDAY, official("recent")))
    silver.build_snapshot_from_bronze(warehouse, JULY_RUN_TIMES[7])
    bronze.land_responses(warehouse, responses(spark, MONDAY, official("restored")))
    backdate(*Path(warehouse.bronze.path).glob("*/*/run=20260706_080000/*.json"))
    for now in JULY_RUN_TIMES[8:10]:
        silver.build_snapshot_from_bronze(warehouse, now)

    snapshot = warehouse.silver.read_latest()
    assert sorted_rows(snapshot.select("id_offre")) == [("recent",), ("restored",)]
    assert [row[1] for row in sorted_rows(warehouse.screening_log.read())] == [1, 1, 0]


def test_next_run_queues_alerts_missed_by_interrupted_run(spark, warehouse):
    bronze.land_responses(warehouse, responses(spark, MONDAY, official("monday")))
    silver.build_snapshot_from_bronze(warehouse, MONDAY)
    daily.load_latest_snapshot(warehouse, MONDAY)
    assert get_alerted_ids(warehouse) == []

    daily.run_daily(
        responses(spark, TUESDAY, official("tuesday")), warehouse.root, TUESDAY
    )
    assert get_alerted_ids(warehouse) == ["monday", "monday", "tuesday", "tuesday"]


@pytest.mark.parametrize(
    "step",
    [
        "sources.versioned.VersionedTable.merge",
        "plans.gold.publish_views",
        "plans.alerting.make_folder",
    ],
    ids=["before the upsert", "before the alerts", "after the alerts"],
)
def test_gold_task_can_be_retried_after_failure_at_any_step(spark, warehouse, step):
    warehouse.silver.write(ids(spark, schemas.SNAPSHOTS, "new", run_ts=MONDAY))
    with patch(f"vivier.{step}", side_effect=OSError), pytest.raises(OSError):
        daily.update_gold(warehouse, MONDAY)

    daily.update_gold(warehouse, MONDAY)
    assert get_alerted_ids(warehouse) == ["new", "new"]
    assert sorted_rows(warehouse.offers.read()["id_offre", "date_insertion"]) == [
        ("new", MONDAY)
    ]


def test_upsert_updates_only_mutable_columns(spark, warehouse):
    old_values = {name: "old" for name in schemas.OFFERS.names[1:-1]}
    existing_offers = ids(
        spark, schemas.OFFERS, "1", date_insertion=JULY_RUN_TIMES[0], **old_values
    )
    warehouse = replace(warehouse, initial_offers=existing_offers)
    new_values = {name: "new" for name in old_values} | {"salaire": None}
    snapshot_with_zones = ids(spark, schemas.OFFERS[:-1], "1", **new_values)

    for _ in range(2):
        gold.load_snapshot(warehouse, snapshot_with_zones, MONDAY)
        preserved_values = dict.fromkeys(
            ["type_contrat", "nature_contrat", "date_publication"], "old"
        )
        assert [row.asDict() for row in warehouse.offers.read().collect()] == [
            {
                "id_offre": "1",
                **new_values,
                **preserved_values,
                "date_insertion": JULY_RUN_TIMES[0],
            }
        ]


def test_load_adds_skills_and_url_columns_to_legacy_schemas(spark, warehouse):
    new_cols = ("competences_tech", "url_offre")
    warehouse = replace(
        warehouse, initial_offers=ids(spark, schemas.OFFERS, "a", "b").drop(*new_cols)
    )
    gold.load_snapshot(
        warehouse, ids(spark, schemas.SILVER, "b").drop(*new_cols), MONDAY
    )

    offers = spark.read.parquet(*warehouse.offers.read().inputFiles())
    assert offers.columns == schemas.TRACKED_OFFERS.names
    assert sorted_rows(offers.select("id_offre", *new_cols)) == [
        ("a", None, None),
        ("b", "Non renseigné", f"{FRANCE_TRAVAIL_PAGE}b"),
    ]


def test_archive_processing_reports_corrupt_files_and_skips_empty_snapshot(
    warehouse, tmp_path
):
    archive = tmp_path / "archive"
    archive.mkdir()
    (archive / "rejected.json").write_text(json.dumps([official("1", "Comptable")]))
    # Intentionally truncated JSON.
    (archive / "cut.json").write_text('[{"id": ')

    silver.build_snapshot_from_archive(warehouse, str(archive), MONDAY)

    audit = warehouse.report("archive_audit").read().select("file_path", "state")
    assert sorted_rows(audit) == [("cut.json", "unreadable"), ("rejected.json", "ok")]
    assert sorted_rows(warehouse.screening_log.read()) == [(MONDAY, 1, 0)]
    assert not Path(warehouse.silver.path).exists()


def test_compaction_is_idempotent_and_accounts_for_every_file(
    spark, warehouse, awkward_dir
):
    files = read_table(spark, awkward_dir, "bronze_files")
    row_counts = []
    for _ in range(2):
        bronze.compact_archive(warehouse, files)
        row_counts.append(warehouse.compacted_archive.read().count())

    assert row_counts[0] == row_counts[1] > 0
    compacted = warehouse.compacted_archive.read().select("file_path").distinct()
    skipped = warehouse.report("files_left_out").read().select("file_path")
    assert sorted_rows(compacted.union(skipped)) == sorted_rows(
        files.select("file_path")
    )


def test_alerts_are_rendered_for_configured_channels(spark, warehouse):
    offer = ids(
        spark,
        schemas.SILVER,
        "T1",
        titre_poste="Data Analyst",
        localisation="59 - Lille",
    )
    alerting.queue_alerts(warehouse, offer, Channels(()))
    assert get_alerted_ids(warehouse) == []

    # The chat ID is a dummy value.
    for _ in range(2):
        alerting.queue_alerts(
            warehouse, offer, Channels(("telegram",), chat_id="test-chat")
        )
    (alert,) = warehouse.outbox.read().collect()
    expected_text = (
        "🚨 *NOUVELLE OFFRE DATA (24 MOIS)* 🚨\n\n"
        "📌 *Poste* : Data Analyst\n"
        "🏢 *Entreprise* : Non renseignée\n"
        "📍 *Lieu* : 59 - Lille\n"
        "📜 *Contrat* : 24 mois\n"
        "💻 *Skills* : Non renseigné\n"
        "🔑 *ID Offre* : `T1`\n\n"
        f"🔗 *Postuler directement* :\n{FRANCE_TRAVAIL_PAGE}T1\n"
    )
    expected_payload = {
        "chat_id": "test-chat",
        "text": expected_text,
        "parse_mode": "Markdown",
    }
    assert (alert.message, json.loads(alert.payload)) == (
        expected_text,
        expected_payload,
    )

    with pytest.raises(ValueError, match="pigeon"):
        Channels(("pigeon",))


def test_record_deliveries_is_idempotent(spark, warehouse):
    receipts = ids(spark, schemas.RECEIPTS, "1", channel="telegram", status=200)
    for is_new in (True, False):
        alerting.record_deliveries(warehouse, receipts)
        assert sorted_rows(warehouse.ledger.read()) == [("1", is_new)]


def test_failed_key_checks_are_reported_without_failing_build(spark, warehouse):
    invalid_offers = ids(spark, schemas.OFFERS, "twice", "twice", "once", None, None)
    report = reporting.build_star_schema(
        replace(warehouse, initial_offers=invalid_offers)
    )
    assert sorted_rows(report.filter("NOT passed")) == [
        ("not_null_fact_offres_id_offre", 5, 2, False),
        ("unique_fact_offres_id_offre", 5, 1, False),
    ]
    assert warehouse.mart("dim_localisations").read().count() == 1


def test_new_session_resolves_all_views_and_reads_rebuilt_marts(spark, warehouse):
    offers = ids(
        spark, schemas.OFFERS, "1", competences_tech="sql", nom_entreprise="Alpha"
    )
    reporting.publish_star_schema(replace(warehouse, initial_offers=offers))
    reopened = Warehouse(spark.newSession(), warehouse.root)
    view_names = ["silver_offres", "stg_offres", *gold.GOLD_VIEWS, *reporting.MARTS]
    row_counts_sql = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {name})" for name in view_names
    )
    assert reporting.run_statement(reopened, row_counts_sql).first() == (1,) * 9

    gold.load_snapshot(warehouse, ids(spark, schemas.SILVER, "2"), MONDAY)
    reporting.publish_star_schema(warehouse)
    assert reporting.run_statement(reopened, "SELECT * FROM fact_offres").count() == 2


def test_alerts_are_pending_when_receipts_and_ledger_are_missing(spark, tmp_path):
    queued = ids(spark, schemas.QUEUED_ALERTS, "1", alert_no=4, channel="telegram")
    queued.write.parquet(str(tmp_path / "queued_alerts.parquet"))
    pending = pending_alerts(spark, str(tmp_path))
    assert pending.collect() == [("1", "telegram", 4, None, None, 0, None)]


def test_dashboard_refresh_writes_offer_list_and_counts(spark, warehouse):
    offers = ids(
        spark, schemas.OFFERS, "b", "a", competences_tech="sql", url_offre="link"
    )
    kpis = reporting.refresh_dashboard(replace(warehouse, initial_offers=offers))

    assert sorted_rows(kpis) == [(2, 0, 0, "SQL")]
    offer_list = (
        warehouse.report("offer_list").read().select("rang", "id_offre", "url_offre")
    )
    assert sorted_rows(offer_list) == [(1, "a", "link"), (2, "b", "link")]
    assert sorted_rows(warehouse.report("mentions_by_skill").read()) == [("sql", 2)]
    assert sorted_rows(warehouse.report("offers_by_zone").read()) == [(None, 2)]

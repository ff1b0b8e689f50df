"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

import json
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_rows import JULY_RUN_TIMES, official, make_response
from tests.support import make_arrow_table, backdate, make_df, sorted_rows, run_sql
from vivier import schemas
from vivier.plans.bronze import read_landed_records, read_quarantined_responses
from vivier.plans.gold import load_snapshot
from vivier.queries import streams, streams_sql
from vivier.session import changed_settings
from vivier.sources.tables import read_table
from vivier.streaming import ingest, loading, monitors
from vivier.streaming.arrivals import await_job, read_inbox_stream, replay
from vivier.streaming.chain import start_chain


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new inbox file and runs a job to completion."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run(start_query, schema, *rows, backdated=False):
        if rows:
            name = f"{len(list(inbox.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(schema, list(rows)), inbox / name)
            if backdated:
                backdate(inbox / name)
        query = start_query(read_inbox_stream(spark, str(inbox), schema))
        await_job(query)
        return query

    return run


@pytest.fixture
def match(spark, warehouse, tmp_path):
    """Return a helper that writes snapshot rows and receipts and runs the latency job on them."""
    inboxes = {
        tmp_path / "lines": schemas.SNAPSHOTS,
        tmp_path / "receipts": schemas.RECEIPTS,
    }

    def run(snapshot_rows=(), receipts=()):
        for (inbox, schema), rows in zip(
            inboxes.items(), (snapshot_rows, receipts), strict=True
        ):
            inbox.mkdir(exist_ok=True)
            name = f"{len(list(inbox.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(schema, list(rows)), inbox / name)
        input_streams = [
            read_inbox_stream(spark, str(inbox), schema)
            for inbox, schema in inboxes.items()
        ]
        query = monitors.start_delivery_latency(warehouse, *input_streams)
        await_job(query)
        return query

    return run


def remove_last_commit(warehouse, job: str) -> None:
    """Delete the last checkpoint commit to simulate a crash right after a micro-batch write."""
    commits_dir = Path(warehouse.checkpoint(job), "commits")
    last_commit = max(path.name for path in commits_dir.glob("[0-9]*"))
    for name in (last_commit, f".{last_commit}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def line(day: int, line_no: int, value: str) -> dict:
    values = {"id_offre": "1", "titre_poste": value, "type_contrat": value}
    return {"run_ts": JULY_RUN_TIMES[day], "line_no": line_no, **values}


def make_snapshot_row(offer_id: str | None, run_ts: datetime | None) -> dict:
    return {"run_ts": run_ts, "line_no": 1, "id_offre": offer_id}


def make_receipt(
    receipt_id: int | None, offer_id: str | None, sent_at: datetime | None, **overrides
) -> dict:
    defaults = {"channel": "telegram", "status": 200}
    return {
        "receipt_id": receipt_id,
        "id_offre": offer_id,
        "sent_at": sent_at,
        **defaults,
        **overrides,
    }


def test_upserts_handle_late_rows_and_replayed_batch(warehouse, deliver):
    run_upserts = partial(
        deliver, partial(loading.start_upserts, warehouse), schemas.SNAPSHOTS
    )

    def read_offers():
        return sorted_rows(
            warehouse.offers.read()["titre_poste", "type_contrat", "date_insertion"]
        )

    run_upserts(line(2, 1, "newest"))
    assert read_offers() == [("newest", "newest", JULY_RUN_TIMES[2])]
    run_upserts(line(0, 5, "oldest, last line"))
    run_upserts(line(0, 4, "oldest, first line"), line(1, 9, "between"))
    remove_last_commit(warehouse, "upserts")
    run_upserts()
    assert read_offers() == [("newest", "oldest, last line", JULY_RUN_TIMES[0])]


def test_offer_is_alerted_once_using_first_received_row(warehouse, deliver):
    start_query = partial(loading.start_alerts, warehouse)
    deliver(start_query, schemas.SNAPSHOTS, line(2, 1, "first to arrive"))
    remove_last_commit(warehouse, "alerts")
    deliver(start_query, schemas.SNAPSHOTS, line(0, 1, "late"))

    alerts = sorted_rows(warehouse.outbox.read().select("channel", "message"))
    assert [channel for channel, _ in alerts] == ["discord", "telegram"]
    assert all("first to arrive" in message for _, message in alerts)


def test_new_offer_is_alerted_when_upserts_run_first(spark, warehouse, deliver):
    existing_row = {**line(0, 1, "known"), "id_offre": "2"}
    load_snapshot(
        warehouse, make_df(spark, schemas.SNAPSHOTS, [existing_row]), JULY_RUN_TIMES[0]
    )

    incoming_rows = (existing_row, line(1, 2, "new"))
    deliver(
        partial(loading.start_upserts, warehouse), schemas.SNAPSHOTS, *incoming_rows
    )
    deliver(partial(loading.start_alerts, warehouse), schemas.SNAPSHOTS)

    assert sorted_rows(warehouse.outbox.read().select("id_offre")) == [("1",), ("1",)]


def test_batch_load_preserves_streaming_state(spark, warehouse, deliver):
    run_upserts = partial(
        deliver, partial(loading.start_upserts, warehouse), schemas.SNAPSHOTS
    )
    run_upserts(line(2, 1, "newest"))
    unrelated_row = {**line(3, 1, "other"), "id_offre": "2"}
    load_snapshot(
        warehouse, make_df(spark, schemas.SNAPSHOTS, [unrelated_row]), JULY_RUN_TIMES[3]
    )
    run_upserts(line(1, 1, "late"))
    deliver(partial(loading.start_alerts, warehouse), schemas.SNAPSHOTS)

    offers = warehouse.offers.read().select("id_offre", "titre_poste", "type_contrat")
    assert sorted_rows(offers) == [("1", "newest", "late"), ("2", "other", "other")]
    assert sorted_rows(warehouse.outbox.read().select("id_offre")) == [("1",), ("1",)]


def test_late_rows_and_snapshots_do_not_overwrite_newer_data(spark, warehouse, deliver):
    def title_after_loading(day: int, value: str) -> str:
        load_snapshot(
            warehouse,
            make_df(spark, schemas.SNAPSHOTS, [line(day, 1, value)]),
            JULY_RUN_TIMES[11],
        )
        return warehouse.offers.read().first().titre_poste

    def title_after_streaming(day: int, value: str) -> str:
        deliver(
            partial(loading.start_upserts, warehouse),
            schemas.SNAPSHOTS,
            line(day, 1, value),
        )
        return warehouse.offers.read().first().titre_poste

    assert (
        title_after_loading(0, "steady") == title_after_loading(4, "steady") == "steady"
    )
    assert title_after_streaming(2, "passing") == "steady"
    assert (
        title_after_streaming(6, "edited")
        == title_after_loading(5, "steady")
        == "edited"
    )


def test_chain_recovers_when_every_job_loses_last_commit(warehouse, deliver):
    def make_offer_response(request_no: int, day: int, title: str) -> dict:
        return make_response(
            request_no,
            {"resultats": [official("1", title)]},
            run_ts=JULY_RUN_TIMES[day],
        )

    run_chain = partial(deliver, partial(start_chain, warehouse), schemas.RESPONSES)
    run_chain(
        make_offer_response(2, 5, "Data new"), make_response(9, "busy", status=503)
    )
    for job in ("landing", "refining", "upserts", "alerts"):
        remove_last_commit(warehouse, job)
    run_chain()
    run_chain(
        make_offer_response(1, 0, "Data old"),
        make_offer_response(2, 5, "Data new"),
        make_offer_response(3, 6, "Comptable"),
        backdated=True,
    )

    offers = warehouse.offers.read().select("titre_poste", "date_insertion")
    assert sorted_rows(offers) == [("Data new", JULY_RUN_TIMES[0])]
    assert sorted_rows(warehouse.outbox.read().select("channel")) == [
        ("discord",),
        ("telegram",),
    ]
    assert (
        read_quarantined_responses(ingest.get_streaming_bronze_table(warehouse)).count()
        == 1
    )


def test_receipts_for_hot_key_are_spread_across_tasks(spark, warehouse, tmp_path):
    receipt = {
        "id_offre": "1",
        "channel": "telegram",
        "status": 200,
        "sent_at": JULY_RUN_TIMES[0],
    }
    receipts = [{**receipt, "receipt_id": number} for number in range(400)]
    tables = {
        "lines": make_df(spark, schemas.SNAPSHOTS, [line(0, 1, "hot")]),
        "receipts": make_df(spark, schemas.RECEIPTS, receipts),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / name))
    input_streams = [
        read_inbox_stream(spark, str(tmp_path / name), tables[name].schema)
        for name in tables
    ]
    await_job(monitors.start_delivery_latency(warehouse, *input_streams))

    files = Path(monitors.get_delivery_latencies_table(warehouse).path).glob(
        "*.parquet"
    )
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 400 > max(row_counts)


def test_snapshot_rows_are_replicated_only_where_offer_has_receipts(warehouse, match):
    snapshot_rows = [
        make_snapshot_row(str(number), JULY_RUN_TIMES[day])
        for number in range(100)
        for day in range(5)
    ]
    query = match(snapshot_rows, [make_receipt(1, "7", JULY_RUN_TIMES[0])])

    assert sorted_rows(
        monitors.get_delivery_latencies_table(warehouse).read()["id_offre", "run_ts"]
    ) == [("7", JULY_RUN_TIMES[0])]
    join_ops = [
        op for op in query.lastProgress.stateOperators if "Join" in op.operatorName
    ]
    assert (
        len(snapshot_rows)
        < sum(op.numRowsUpdated for op in join_ops)
        < len(snapshot_rows) + 10
    )
    assert all(op.numStateStoreInstances == op.numShufflePartitions for op in join_ops)


def test_latency_job_resumes_without_replaying_state_changelog(warehouse, match):
    match([make_snapshot_row("a", JULY_RUN_TIMES[0])])
    query = match(receipts=[make_receipt(1, "a", JULY_RUN_TIMES[0])])

    assert monitors.get_delivery_latencies_table(warehouse).read().count() == 1
    for op in query.lastProgress.stateOperators:
        assert op.customMetrics["rocksdbNumReplayChangelogFiles"] == 0


def test_latency_job_handles_invalid_late_and_duplicate_rows(warehouse, match):
    run_ts = datetime(2026, 7, 1, 23, 30)
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    snapshot_rows = [
        make_snapshot_row(offer_id, run_ts) for offer_id in ("a", "a", None, "", " ")
    ]
    snapshot_rows += [
        make_snapshot_row("a", None),
        make_snapshot_row("a", run_ts + day),
    ]
    receipts = [
        make_receipt(1, "a", run_ts - microsecond),
        make_receipt(2, "a", run_ts),
        make_receipt(3, "a", run_ts + day - microsecond),
        make_receipt(4, "a", run_ts + day),
        make_receipt(5, "a", run_ts, channel="discord", status=204),
        make_receipt(6, "a", run_ts, status=204),
        make_receipt(7, "a", run_ts, status=None),
        make_receipt(8, "a", None),
        make_receipt(9, "b", run_ts + timedelta(hours=1)),
        make_receipt(None, "a", run_ts),
        *[
            make_receipt(number, invalid_id, run_ts)
            for number, invalid_id in enumerate([None, "", " ", "a "], 10)
        ],
    ]
    match(snapshot_rows)
    match(receipts=receipts * 2)
    remove_last_commit(warehouse, "delivery_latency")
    match([*snapshot_rows, make_snapshot_row("b", run_ts)], receipts)
    match(
        receipts=[
            make_receipt(number, "a", run_ts + microsecond) for number in range(20, 28)
        ]
    )

    latencies = monitors.get_delivery_latencies_table(warehouse).read()
    assert sorted_rows(latencies["receipt_id", "run_ts", "latency_seconds"]) == [
        (None, run_ts, 0),
        (2, run_ts, 0),
        (3, run_ts, 86_399),
        (4, run_ts + day, 0),
        (5, run_ts, 0),
        (9, run_ts, 3600),
        *[(number, run_ts, 0) for number in range(20, 28)],
    ]


def test_latency_job_supports_session_state_store_provider(spark, warehouse, match):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with changed_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": provider}
    ):
        match(
            [make_snapshot_row("a", JULY_RUN_TIMES[0])],
            [make_receipt(1, "a", JULY_RUN_TIMES[0])],
        )

    assert monitors.get_delivery_latencies_table(warehouse).read().count() == 1


def test_replayed_alerts_are_rendered_from_one_row_per_offer(spark, data_dir):
    alerts = sorted_rows(streams.stream_alerts(spark, data_dir))
    candidates = sorted_rows(run_sql(streams_sql.CANDIDATE_ALERTS, data_dir))

    assert set(alerts) <= set(candidates)
    assert [alert[:2] for alert in alerts] == sorted(
        {alert[:2] for alert in candidates}
    )
    for discord, telegram in zip(alerts[::2], alerts[1::2], strict=True):
        assert discord[2] == telegram[2].replace("*", "**")


def test_landing_deduplicates_late_responses(warehouse, deliver):
    run_landing = partial(
        deliver, partial(ingest.start_landing, warehouse), schemas.RESPONSES
    )
    successful = make_response(1, {"resultats": [official("1")]})
    failed = make_response(2, "busy", status=503)
    run_landing(successful, failed)
    remove_last_commit(warehouse, "landing")
    run_landing(
        make_response(3, {"resultats": [official("1")]}, run_ts=JULY_RUN_TIMES[11])
    )
    run_landing(successful, failed)

    bronze = ingest.get_streaming_bronze_table(warehouse)
    assert sorted_rows(read_landed_records(bronze).select("request_no")) == [(1,), (3,)]
    assert sorted_rows(read_quarantined_responses(bronze)["body", "reason"]) == [
        ("busy", "http_error")
    ]


def test_backdated_file_is_processed_once(warehouse, deliver):
    run_refining = partial(
        deliver, partial(ingest.start_refining, warehouse), schemas.BRONZE_RECORDS
    )
    for pos, backdated in enumerate([False, True, False]):
        item = json.dumps(official(str(pos)))
        run_refining(
            {"source": "adzuna", "run_ts": JULY_RUN_TIMES[0], "pos": pos, "item": item},
            backdated=backdated,
        )
    assert sorted_rows(ingest.read_silver_rows(warehouse).select("pos")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_most_duplicates_are_dropped_before_shuffle(warehouse, deliver):
    duplicates = [make_response(1, {"resultats": [official("1")]})] * 30_000
    query = deliver(
        partial(ingest.start_landing, warehouse), schemas.RESPONSES, *duplicates
    )

    assert (
        read_landed_records(ingest.get_streaming_bronze_table(warehouse)).count() == 1
    )
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_small_replay_uses_one_state_partition(spark, warehouse, sample_dir):
    responses = read_table(spark, sample_dir, "api_responses")
    replay(partial(ingest.start_landing, warehouse), responses)

    checkpoint = Path(warehouse.checkpoint("landing"))
    assert len(list(checkpoint.glob("commits/[0-9]*"))) == 3
    assert len(list(checkpoint.glob("state/0/[0-9]*"))) == 1


def test_malformed_records_are_quarantined(warehouse, deliver):
    # The item's JSON is intentionally truncated.
    record = {
        "source": "adzuna",
        "run_ts": JULY_RUN_TIMES[0],
        "pos": 1,
        "item": '{"id": ',
    }
    deliver(partial(ingest.start_refining, warehouse), schemas.BRONZE_RECORDS, record)

    assert sorted_rows(ingest.read_malformed_records(warehouse)) == [
        tuple(record.values())
    ]
    assert ingest.read_silver_rows(warehouse).isEmpty()


def test_expired_offer_is_reactivated_when_observed_again(warehouse, deliver):
    def expired_ids_after_observing(offer_id: str, day: int) -> list[tuple]:
        observation = {
            "source": "adzuna",
            "run_ts": JULY_RUN_TIMES[day],
            "pos": 0,
            "id": offer_id,
        }
        deliver(
            partial(monitors.start_offer_tracking, warehouse),
            schemas.UNIFIED_OFFERS,
            observation,
        )
        return sorted_rows(
            monitors.offer_states(warehouse).filter("expired").select("id")
        )

    assert expired_ids_after_observing("a", 0) == []
    assert expired_ids_after_observing("b", 8) == [("a",)]
    assert expired_ids_after_observing("a", 5) == []

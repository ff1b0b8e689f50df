"""Tests for offer collection and alert delivery using a fake HTTP client.

All URLs, tokens and responses are synthetic test data.
"""

import io
import json
import uuid
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from tests.awkward_rows import JULY_RUN_TIMES, official
from tests.support import make_df, sorted_rows
from vivier import schemas
from vivier.plans import alerting, bronze
from vivier.sources import web

ENDPOINTS = {
    "telegram": "https://chat.example/send",
    "discord": "https://hook.example/1",
}


class FakeNetwork:
    """Stubs responses by URL. Calls are recorded in files because they run in Spark tasks."""

    def __init__(self, folder):
        self.folder = folder

    def client(self, responses: dict[str, tuple]) -> web.Client:
        folder = self.folder

        def call(url, headers, body):
            (folder / uuid.uuid4().hex).write_text(json.dumps([url, headers, body]))
            return responses[url]

        return web.Client(call, nb_connections=2, pause_seconds=0)

    def calls(self, url: str) -> list[list]:
        recorded_calls = [
            json.loads(path.read_text()) for path in self.folder.iterdir()
        ]
        return [call[1:] for call in recorded_calls if call[0] == url]


@pytest.fixture
def network(tmp_path_factory) -> FakeNetwork:
    return FakeNetwork(tmp_path_factory.mktemp("calls"))


def test_collection_retries_only_failed_requests(spark, warehouse, network):
    paris_url = "https://board.example/paris"
    lille_url = "https://board.example/lille"
    searches = [
        {"request_no": 1, "source": "francetravail", "url": paris_url},
        {"request_no": 2, "source": "francetravail", "url": lille_url},
    ]
    requests = make_df(spark, schemas.REQUESTS, searches)
    headers = {"francetravail": {"Authorization": "Bearer test-token"}}

    def make_ok_response(offer_id: str) -> tuple:
        return 200, json.dumps({"resultats": [official(offer_id)]})

    for lille_response in ((None, None), make_ok_response("L")):
        client = network.client(
            {paris_url: make_ok_response("P"), lille_url: lille_response}
        )
        bronze.collect_offers(warehouse, requests, JULY_RUN_TIMES[0], headers, client)

    assert network.calls(paris_url) == [[headers["francetravail"], None]]
    assert len(network.calls(lille_url)) == 2
    landed = bronze.read_landed_records(warehouse.bronze).select("offer_key", "run_ts")
    assert sorted_rows(landed) == [("L", JULY_RUN_TIMES[0]), ("P", JULY_RUN_TIMES[0])]
    assert (
        bronze.read_quarantined_responses(warehouse.bronze).first().reason
        == "no_answer"
    )


def test_alerts_are_retried_until_delivered_or_max_attempts(spark, warehouse, network):
    alerting.queue_alerts(
        warehouse, make_df(spark, schemas.SILVER, [{"id_offre": "1"}])
    )
    telegram_url, discord_url = ENDPOINTS.values()

    ledger_sizes = []
    for status in (429, 200, 200, 200):
        client = network.client({telegram_url: (status, ""), discord_url: (None, None)})
        alerting.send_alerts(warehouse, ENDPOINTS, client, max_attempts=3)
        ledger_sizes.append(warehouse.ledger.read().count())

    assert ledger_sizes == [0, 1, 1, 1]
    assert (len(network.calls(telegram_url)), len(network.calls(discord_url))) == (2, 3)
    payload = warehouse.outbox.read().filter("channel = 'telegram'").first().payload
    assert network.calls(telegram_url)[0] == [
        {"Content-Type": "application/json"},
        payload,
    ]
    assert warehouse.receipts.read().select("receipt_id").distinct().count() == 5


def test_alert_retries_are_unlimited_by_default(spark, warehouse, network):
    alerting.queue_alerts(
        warehouse, make_df(spark, schemas.SILVER, [{"id_offre": "1"}])
    )
    failed_attempts = [
        {"receipt_id": n, "id_offre": "1", "channel": "discord"} for n in range(50)
    ]
    warehouse.receipts.append(make_df(spark, schemas.RECEIPTS, failed_attempts))
    url = ENDPOINTS["discord"]
    alerting.send_alerts(warehouse, {"discord": url}, network.client({url: (204, "")}))
    assert len(network.calls(url)) == 1


def test_channel_without_endpoint_is_skipped(spark, warehouse, network):
    alerting.queue_alerts(
        warehouse, make_df(spark, schemas.SILVER, [{"id_offre": "1"}])
    )
    url = ENDPOINTS["discord"]
    alerting.send_alerts(warehouse, {"discord": url}, network.client({url: (204, "")}))
    assert sorted_rows(warehouse.receipts.read().select("channel", "status")) == [
        ("discord", 204)
    ]


def test_http_errors_and_timeouts_do_not_raise(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.host == "slow.example":
            raise TimeoutError
        if request.host == "busy.example":
            raise HTTPError(
                request.full_url, 429, "Too Many Requests", {}, io.BytesIO(b"later")
            )
        return addinfourl(io.BytesIO(request.data), {}, request.full_url, 200)

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    assert web.http_call("https://echo.example", {}, "é") == (200, "é")
    assert web.http_call("https://busy.example", {}, None) == (429, "later")
    assert web.http_call("https://slow.example", {}, None) == (None, None)

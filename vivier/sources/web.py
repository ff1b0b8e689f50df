"""The pipeline's HTTP source and sink: fetching from job boards and posting alerts.

Requests are sent inside tasks each time the returned DataFrame is computed, so write it once and
read it back downstream. A retried task repeats its requests; keep ``spark.speculation`` off.
"""

from __future__ import annotations

import secrets
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vivier import schemas

Headers = Mapping[str, str]

TIMEOUT_SECONDS = 15


def http_call(
    url: str, headers: Headers, body: str | None
) -> tuple[int | None, str | None]:
    """Send a GET, or POST ``body``. Return the status and text, both None if no response came."""
    request = Request(url, None if body is None else body.encode(), dict(headers))
    try:
        try:
            response = urlopen(request, timeout=TIMEOUT_SECONDS)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Client:
    """HTTP settings: the request function, number of concurrent tasks and delay after each request.

    Set the concurrency and delay from the remote service's rate limit, not the cluster size.
    """

    call: Callable[[str, Headers, str | None], tuple[int | None, str | None]] = (
        http_call
    )
    nb_connections: int = 4
    pause_seconds: float = 1.0


DEFAULT_CLIENT_CONFIG = Client()


def fetch_responses(
    requests: DataFrame,
    now: datetime,
    headers: Mapping[str, Headers],
    config: Client = DEFAULT_CLIENT_CONFIG,
) -> DataFrame:
    """Fetch one response per (request_no, source, url) row; ``headers`` are keyed by board."""
    send_request = config.call

    def fetch(request: dict) -> dict:
        status, body = send_request(
            request["url"], headers.get(request["source"], {}), None
        )
        return {**request, "run_ts": now, "status": status, "body": body}

    return _map_http_requests(requests, "request_no", fetch, schemas.RESPONSES, config)


def post_alerts(
    alerts_df: DataFrame,
    endpoints: Mapping[str, str],
    config: Client = DEFAULT_CLIENT_CONFIG,
) -> DataFrame:
    """Post each outbox row whose channel is in ``endpoints``; return one receipt per attempt."""
    send_request = config.call

    def post(alert: dict) -> dict:
        sent_at = datetime.now(UTC).replace(tzinfo=None)
        content_type = "application/json"
        status, _ = send_request(
            endpoints[alert["channel"]],
            {"Content-Type": content_type},
            alert["payload"],
        )
        return {
            **alert,
            "receipt_id": secrets.randbits(63),
            "status": status,
            "sent_at": sent_at,
        }

    routable_df = alerts_df.where(alerts_df["channel"].isin(*endpoints))
    return _map_http_requests(routable_df, "id_offre", post, schemas.RECEIPTS, config)


def _map_http_requests(
    rows: DataFrame,
    key: str,
    process_row: Callable[[dict], dict],
    schema: StructType,
    config: Client,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)
    pause_seconds = config.pause_seconds

    def process_batches(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([process_row(row)], arrow_schema)
                time.sleep(pause_seconds)

    return rows.repartition(config.nb_connections, key).mapInArrow(
        process_batches, schema
    )

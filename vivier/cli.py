"""Run Vivier's jobs, streams and reports from a shell or a scheduler."""

from __future__ import annotations

import inspect
import json
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vivier import queries, schemas
from vivier.functions.messages import DEFAULT_CHANNELS, Channels
from vivier.operators.reports import LISTED_COLUMNS, publication_desc_order
from vivier.operators.search import filter_offers
from vivier.plans import alerting, bronze, daily, gold, reporting, silver
from vivier.rules import DEFAULT_RULES, Rules
from vivier.session import get_session
from vivier.sources.archive import read_archive
from vivier.sources.snapshots import read_csv_snapshot
from vivier.sources.tables import read_ledger
from vivier.sources.warehouse import Warehouse
from vivier.sources.web import DEFAULT_CLIENT_CONFIG, Client
from vivier.streaming import ingest, loading, monitors
from vivier.streaming.arrivals import await_job, read_inbox_stream
from vivier.streaming.chain import start_chain

STREAMS = (
    "landing",
    "refining",
    "upserts",
    "alerts",
    "skill-demand",
    "tracking",
    "latency",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in :mod:`vivier.queries`, keyed by name."""
    module_names = [info.name for info in pkgutil.iter_modules(queries.__path__)]
    query_modules = [
        name for name in module_names if name != "inputs" and not name.endswith("_sql")
    ]
    return {
        name: function
        for module in (
            import_module(f"{queries.__name__}.{module_name}")
            for module_name in query_modules
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_channels(args: Namespace) -> Channels:
    return Channels(tuple(args.channels), args.chat_id)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def _collect(warehouse: Warehouse, args: Namespace) -> None:
    """Send search requests to the job boards and ingest the responses."""
    requests = warehouse.spark.read.schema(schemas.REQUESTS).json(
        args.requests, mode="FAILFAST"
    )
    client_config = Client(nb_connections=args.connections, pause_seconds=args.pause)
    bronze.collect_offers(warehouse, requests, args.now, args.headers, client_config)


def _bronze(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest captured responses into Bronze and quarantine those that failed."""
    responses = warehouse.spark.read.schema(schemas.RESPONSES).parquet(args.responses)
    bronze.land_responses(warehouse, responses)


def _silver(warehouse: Warehouse, args: Namespace) -> None:
    """Write a Silver snapshot from Bronze records or from a file archive."""
    if getattr(args, "archive", None):
        silver.build_snapshot_from_archive(
            warehouse, args.archive, args.now, args.rules
        )
    else:
        silver.build_snapshot_from_bronze(warehouse, args.now, args.rules)


def _gold(warehouse: Warehouse, args: Namespace) -> None:
    """Load the latest snapshot, queue alerts, rebuild the star schema and show its key checks."""
    daily.update_gold(warehouse, args.now, args.rules, _build_channels(args))
    warehouse.report("key_checks").read().show(truncate=False)


def _daily(warehouse: Warehouse, args: Namespace) -> None:
    """Run the Bronze, Silver and Gold tasks sequentially."""
    for task in (_bronze, _silver, _gold):
        task(warehouse, args)


def _load_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Load an external CSV snapshot and queue alerts for its new offers."""
    snapshot = read_csv_snapshot(warehouse.spark, args.snapshot)
    gold.load_snapshot(warehouse, snapshot, args.now, args.rules)
    alerting.alert_new_offers(warehouse, args.now, _build_channels(args))


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact a file archive into JSON Lines partitioned by source and day."""
    bronze.compact_archive(warehouse, read_archive(warehouse.spark, args.archive))


def _send(warehouse: Warehouse, args: Namespace) -> None:
    """Send undelivered alerts from the outbox and record deliveries in the ledger."""
    client_config = Client(nb_connections=args.connections, pause_seconds=args.pause)
    alerting.send_alerts(warehouse, args.endpoints, client_config, args.max_attempts)


def _receipts(warehouse: Warehouse, args: Namespace) -> None:
    """Update the ledger with alerts delivered by an external sender."""
    receipts = warehouse.spark.read.schema(schemas.RECEIPTS).parquet(args.receipts)
    alerting.record_deliveries(warehouse, receipts)


def _dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the dashboard tables and show the summary metrics."""
    reporting.refresh_dashboard(warehouse).show(truncate=False)


def _search(warehouse: Warehouse, args: Namespace) -> None:
    """List the stored offers that match a search, newest first."""
    matches = filter_offers(
        warehouse.offers.read(), args.zone, args.company, args.keyword, args.regex
    )
    _output_result(
        matches.select(*LISTED_COLUMNS).orderBy(*publication_desc_order()), args
    )


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run SQL on silver_offres, stg_offres, gold_*, fact_offres and dim_*."""
    _output_result(reporting.run_statement(warehouse, args.statement), args)


def _superseded(warehouse: Warehouse, _: Namespace) -> None:
    """List the folders of superseded table versions, which can be expired."""
    for folder in warehouse.superseded():
        print(folder)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive under <inbox>/<table name>."""
    spark = warehouse.spark
    rules = args.rules
    interval = args.interval

    def read_stream(table: str) -> DataFrame:
        return read_inbox_stream(
            spark, f"{args.inbox}/{table}", schemas.INPUT_TABLES[table]
        )

    match args.job:
        case "chain":
            responses = read_stream("api_responses")
            query = start_chain(
                warehouse, responses, rules, _build_channels(args), interval
            )
        case "landing":
            query = ingest.start_landing(
                warehouse, read_stream("api_responses"), interval
            )
        case "refining":
            query = ingest.start_refining(
                warehouse, read_stream("bronze_records"), rules, interval
            )
        case "upserts":
            query = loading.start_upserts(
                warehouse, read_stream("silver_snapshots"), rules, interval
            )
        case "alerts":
            snapshots = read_stream("silver_snapshots")
            query = loading.start_alerts(
                warehouse, snapshots, _build_channels(args), interval
            )
        case "skill-demand":
            observations = read_stream("unified_offers")
            query = monitors.start_skill_demand(
                warehouse, observations, rules, interval
            )
        case "tracking":
            query = monitors.start_offer_tracking(
                warehouse, read_stream("unified_offers"), interval
            )
        case "latency":
            snapshots = read_stream("silver_snapshots")
            receipts = read_stream("delivery_receipts")
            query = monitors.start_delivery_latency(
                warehouse, snapshots, receipts, interval
            )
    await_job(query)


def _build_job_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    options.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(tzinfo=None, microsecond=0),
        help="the run's time in ISO format (default: now, in UTC)",
    )
    options.add_argument(
        "--rules",
        type=lambda path: Rules.from_json(Path(path).read_text(encoding="utf-8")),
        default=DEFAULT_RULES,
        help="a JSON file with term lists that replace the default ones",
    )
    options.add_argument(
        "--offers", help="an existing Parquet offer table to start from"
    )
    options.add_argument(
        "--ledger", help="an existing ledger to start from: Parquet or .json"
    )
    options.add_argument("--snapshots", choices=["parquet", "csv"], default="parquet")
    options.add_argument(
        "--buckets", type=int, help="write the offers in this many buckets"
    )
    options.add_argument("--channels", nargs="*", default=DEFAULT_CHANNELS.names)
    options.add_argument(
        "--chat-id", default=DEFAULT_CHANNELS.chat_id, help="the Telegram chat"
    )
    return options


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="vivier", description=__doc__)
    options = _build_job_options()
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.partition("=")[::2],
        metavar="KEY=VALUE",
        help="a Spark setting, such as spark.master or spark.checkpoint.dir",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, handler: Callable[[Warehouse, Namespace], None]
    ) -> ArgumentParser:
        command = commands.add_parser(name, parents=[options], help=handler.__doc__)
        command.set_defaults(run=handler)
        return command

    add_job("daily", _daily).add_argument("responses")
    add_job("bronze", _bronze).add_argument("responses")
    add_job("silver", _silver).add_argument("--archive", help="a folder of JSON files")
    add_job("gold", _gold)
    add_job("load-csv", _load_csv).add_argument("snapshot")
    add_job("compact", _compact).add_argument("archive")
    add_job("receipts", _receipts).add_argument("receipts")
    add_job("dashboard", _dashboard)
    add_job("superseded", _superseded)

    collect = add_job("collect", _collect)
    send = add_job("send", _send)
    collect.add_argument("requests", help="JSON Lines with request_no, source and url")
    collect.add_argument(
        "--headers", type=_json_file, default={}, help="JSON: headers per board"
    )
    send.add_argument(
        "endpoints", type=_json_file, help="a JSON file with each channel's URL"
    )
    for command in (collect, send):
        command.add_argument(
            "--connections", type=int, default=DEFAULT_CLIENT_CONFIG.nb_connections
        )
        command.add_argument(
            "--pause", type=float, default=DEFAULT_CLIENT_CONFIG.pause_seconds
        )
    send.add_argument(
        "--max-attempts", type=int, help="skip alerts that have failed this often"
    )

    sql = add_job("sql", _sql)
    sql.add_argument("statement")

    search = add_job("search", _search)
    search.add_argument("keyword", nargs="?", default="")
    search.add_argument("--zone", action="append")
    search.add_argument("--company", action="append")
    search.add_argument(
        "--regex", action="store_true", help="read the keyword as a regex"
    )

    stream = add_job("stream", _stream)
    stream.add_argument("job", choices=["chain", *STREAMS])
    stream.add_argument("inbox")
    stream.add_argument(
        "--interval", help='keep running, for instance every "1 minute"'
    )

    commands.add_parser("list", help="List the named queries.")
    query = commands.add_parser(
        "query", help="Run a named query on a folder of input tables."
    )
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("data_dir")
    for command in (query, search, sql):
        command.add_argument(
            "--out", help="a new folder for the whole result, as Parquet"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many to show otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return

    spark = get_session(settings=dict(args.conf))
    if args.command == "query":
        _output_result(get_named_queries()[args.name](spark, args.data_dir), args)
        return

    warehouse = Warehouse(
        spark,
        args.warehouse,
        snapshot_format=args.snapshots,
        offer_buckets=args.buckets,
    )
    if args.offers:
        warehouse = replace(warehouse, initial_offers=spark.read.parquet(args.offers))
    if args.ledger:
        warehouse = replace(warehouse, initial_ledger=read_ledger(spark, args.ledger))
    args.run(warehouse, args)

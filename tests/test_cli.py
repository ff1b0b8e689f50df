"""Test the CLI end to end, covering scheduled jobs and ad hoc analyst queries."""

import shutil

from vivier.cli import STREAMS, main, get_named_queries
from vivier.schemas import INPUT_TABLES
from vivier.streaming import monitors


def test_lists_every_named_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(len(line.split()) > 2 for line in lines)


def test_writes_named_query_as_parquet(spark, sample_dir, tmp_path):
    main(["query", "zone_share", sample_dir, "--out", str(tmp_path / "zones")])
    assert (
        spark.read.parquet(str(tmp_path / "zones")).first().zone_geographique
        == "Île-de-France"
    )


def test_daily_workflow_end_to_end(warehouse, sample_dir, capsys):
    common_args = [
        "--warehouse",
        warehouse.root,
        "--now",
        "2026-07-13T08:00",
        "--snapshots",
        "csv",
    ]
    main(
        [
            "daily",
            f"{sample_dir}/api_responses.parquet",
            *common_args,
            "--channels",
            "discord",
        ]
    )
    main(["receipts", f"{sample_dir}/delivery_receipts.parquet", *common_args])
    main(["dashboard", *common_args])
    main(["search", "python", "--zone", "Lille / Nord", *common_args])
    main(["sql", "SELECT * FROM gold_offres_par_zone", *common_args])
    main(
        [
            "sql",
            "SELECT * FROM fact_offres",
            *common_args,
            "--out",
            f"{warehouse.root}/facts",
        ]
    )
    main(["search", *common_args, "--out", f"{warehouse.root}/hits"])

    for name in ("facts", "hits"):
        output_df = warehouse.spark.read.parquet(f"{warehouse.root}/{name}")
        assert output_df.count() == warehouse.offers.read().count() > 20
    stdout = capsys.readouterr().out
    for expected in (
        "unique_fact_offres_id_offre",
        "top_skill",
        "python",
        "Lille / Nord",
    ):
        assert expected in stdout
    assert warehouse.outbox.read().count() == warehouse.offers.read().count() > 0


def test_imports_csv_snapshot_and_json_ledger(warehouse, tmp_path):
    snapshot = tmp_path / "snapshot.csv"
    ledger = tmp_path / "ledger.json"
    header = "id_offre,titre_poste,localisation"
    snapshot.write_text(f'{header}\r\n007,"Data,\nBI",Lille\r\n008,Data,\r\n')
    ledger.write_text('["008"]')
    main(
        [
            "load-csv",
            str(snapshot),
            "--warehouse",
            warehouse.root,
            "--ledger",
            str(ledger),
        ]
    )

    offers = warehouse.offers.read().select(
        "id_offre", "titre_poste", "zone_geographique"
    )
    assert sorted(offers.collect()) == [
        ("007", "Data,\nBI", "Lille / Nord"),
        ("008", "Data", "Île-de-France"),
    ]
    assert {alert.id_offre for alert in warehouse.outbox.read().collect()} == {"007"}


def test_all_streams_share_input_directory_and_warehouse(
    warehouse, awkward_dir, tmp_path
):
    for name in INPUT_TABLES:
        (tmp_path / name).mkdir()
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path / name)
    for job in STREAMS:
        main(["stream", job, str(tmp_path), "--warehouse", warehouse.root])

    assert warehouse.outbox.read().count() == 2 * warehouse.offers.read().count() > 0
    assert not monitors.get_delivery_latencies_table(warehouse).read().isEmpty()

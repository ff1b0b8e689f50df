"""Tests for table round trips, idempotent writes and recovery from interrupted writes."""

import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.awkward_rows import FILES, JULY_RUN_TIMES
from tests.support import make_arrow_table, make_df, sorted_rows
from vivier import schemas
from vivier.filesystem import exists
from vivier.queries.bronze import source_health
from vivier.scratch import create_scratch_dir, staged
from vivier.session import changed_settings
from vivier.sources.appended import AppendOnlyTable
from vivier.sources.archive import read_archive, restore_archive
from vivier.sources.snapshots import SnapshotStore
from vivier.sources.tables import read_ledger
from vivier.sources.versioned import SUCCESS_MARKER_OPTIONS, VersionedTable

KEY_VALUE_SCHEMA = schemas.columns(key=schemas.TEXT, value=schemas.LONG)
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def make_key_value_df(spark, **values):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": value} for key, value in values.items()],
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a table"), KEY_VALUE_SCHEMA)
    assert sorted_rows(table.read()) == []
    table.write(make_key_value_df(spark, a=1))

    with pytest.raises(SPARK_ERRORS):
        table.write(
            table.read().withColumn("value", F.raise_error("stop").cast("long"))
        )
    assert sorted_rows(table.read()) == [("a", 1)]

    table.write(table.read().withColumn("value", F.col("value") + 1))
    assert sorted_rows(table.read()) == [("a", 2)]
    assert [Path(path).name for path in table.superseded()][0] == "v000000001"


@pytest.mark.parametrize("nb_buckets", [None, 2])
def test_writes_commit_when_session_disables_success_markers(
    spark, tmp_path, nb_buckets
):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", nb_buckets=nb_buckets
    )
    with changed_settings(spark, dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")):
        table.write(make_key_value_df(spark, a=1))
        table.patch(make_key_value_df(spark, b=2))
    assert sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_patches_upsert_rows_and_are_compacted(spark, tmp_path):
    initial = make_key_value_df(spark, a=0, kept=0)
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", initial, max_patches=2
    )
    expected = {"a": 0, "kept": 0}
    for number in range(1, 5):
        changes = {"a": number, f"new{number}": None}
        table.patch(make_key_value_df(spark, **changes))
        expected |= changes
        assert sorted_rows(table.read()) == sorted(expected.items())
    assert len(table.superseded()) == 2


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_append_missing_skips_existing_rows(spark, tmp_path, file_format):
    path = str(tmp_path / "table")
    table = AppendOnlyTable(
        spark, path, KEY_VALUE_SCHEMA, ("key", "value"), ("key",), file_format
    )
    table.append_missing(make_key_value_df(spark, a=1, b=None))
    table.append_missing(make_key_value_df(spark, a=1, b=None, c=3))
    assert sorted_rows(table.read()) == [("a", 1), ("b", None), ("c", 3)]


def test_orphan_files_from_interrupted_append_are_not_committed(spark, tmp_path):
    finished_task_dir = tmp_path / "_temporary/0/task_202607010800_0001_m_000000"
    finished_task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(KEY_VALUE_SCHEMA, [{"key": "a", "value": 1}]),
        finished_task_dir / "part.parquet",
    )

    table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ("key",))
    table.append_missing(make_key_value_df(spark, a=1))
    assert sorted_rows(table.read()) == [("a", 1)]


def test_bucket_count_can_change_between_writes(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path / "l'offre 100%"), KEY_VALUE_SCHEMA, "key"
    )
    values = {f"key{number}": number for number in range(50)}
    table.write(make_key_value_df(spark, **values))
    for requested_buckets, expected_buckets in ((3, 3), (3, 3), (5, 5), (None, 5)):
        replace(table, nb_buckets=requested_buckets).write(table.read())
        assert len(table.read().inputFiles()) == expected_buckets
        assert dict(table.read().collect()) == values
        assert sorted_rows(table.read().filter("key = 'key7'")) == [("key7", 7)]
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_bucket_count_doubles_as_table_grows(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        "key",
        bucket_bytes=20_000,
        max_patches=1,
    )
    assert (
        len(
            table.write(
                make_key_value_df(spark, **{f"key{n}": n for n in range(50)})
            ).inputFiles()
        )
        == 4
    )
    table.patch(spark.range(5000).select(F.md5(F.hex("id")), "id").toDF("key", "value"))
    table.patch(make_key_value_df(spark, key0=-1))
    assert len(table.read().inputFiles()) == 16 and table.read().count() == 5050


def test_reading_and_parsing_leave_session_config_unchanged(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    source_health(session, awkward_dir).collect()
    assert session.conf.getAll == original_conf


def test_staged_table_is_cleaned_up_on_failure(spark):
    with pytest.raises(RuntimeError), staged(
        make_key_value_df(spark, a=1), "test"
    ) as table:
        file = table.inputFiles()[0]
        assert exists(spark, file)
        raise RuntimeError
    assert not exists(spark, file)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_snapshot_round_trip_preserves_special_characters(spark, tmp_path, file_format):
    rng = random.Random(5)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "é",
        "😀",
        "007",
        "nan",
    ]

    def random_text() -> str | None:
        return "".join(rng.choices(tokens, k=rng.randrange(5))) or None

    rows = [
        {
            "run_ts": JULY_RUN_TIMES[1],
            "line_no": n,
            **{name: random_text() for name in schemas.SILVER.names},
        }
        for n in range(500)
    ]
    snapshot = make_df(spark, schemas.SNAPSHOTS, rows)
    store = SnapshotStore(spark, str(tmp_path), file_format)
    store.write(snapshot)
    assert sorted_rows(store.read_latest()) == sorted_rows(snapshot)


def test_read_latest_returns_newest_committed_snapshot_by_run_time(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), "csv")
    for day, offer_id in (
        (1, "first try"),
        (1, "second try"),
        (0, "older"),
        (2, "unfinished"),
    ):
        store.write(
            make_df(
                spark,
                schemas.SNAPSHOTS,
                [{"run_ts": JULY_RUN_TIMES[day], "id_offre": offer_id}],
            )
        )
    (tmp_path / "v000000004" / "_SUCCESS").unlink()

    assert sorted_rows(store.read_latest().select("run_ts", "id_offre")) == [
        (JULY_RUN_TIMES[1], "second try")
    ]
    assert replace(store, path=str(tmp_path / "none")).read_latest().isEmpty()


def test_archive_round_trip_stays_within_target_directory(spark, tmp_path):
    rows = [{"file_path": path, "content": f"é\n{path}\n"} for path in FILES]
    files = make_df(spark, schemas.ARCHIVE_FILES, rows)
    archive_dir = tmp_path / "an archive"
    restore_archive(files, str(archive_dir))

    assert list(tmp_path.iterdir()) == [archive_dir]
    assert (archive_dir / "a" / "adzuna_offres_20260602_080000.json").is_file()
    assert sorted_rows(read_archive(spark, str(archive_dir))) == sorted_rows(files)


def test_read_ledger_handles_missing_file_and_json_array(spark, tmp_path):
    path = tmp_path / "ledger.json"
    assert read_ledger(spark, str(path)).isEmpty()
    path.write_text('[\n  "007",\n  12,\n  "007"\n]')
    assert sorted_rows(read_ledger(spark, str(path))) == [("007",), ("12",)]


# These files are intentionally corrupt.
@pytest.mark.parametrize(
    ("name", "content"),
    [("ids.json", '["007", "0'), ("ids.json", ""), ("ids.parquet", "PAR1")],
)
def test_read_ledger_raises_on_corrupt_file(spark, tmp_path, name, content):
    (tmp_path / name).write_text(content)
    lenient_conf = {"spark.sql.files.ignoreCorruptFiles": "true"}
    with changed_settings(spark, lenient_conf), pytest.raises(
        (*SPARK_ERRORS, ValueError)
    ):
        read_ledger(spark, str(tmp_path / name)).collect()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session, "test")

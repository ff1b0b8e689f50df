"""Test that offer version history handles edge cases and shuffles text columns only once."""

import re
from unittest.mock import patch

import pytest

from tests.awkward_rows import JULY_RUN_TIMES
from tests.support import assert_matches_sql, physical_plan, sorted_rows, write_tables
from vivier.queries import history_sql
from vivier.queries.history import offer_history
from vivier.relational.rows import spread_out


def make_sighting(
    offer_id: str | None, day: int, pos: int | None, title: str | None, **overrides
) -> dict:
    metadata = {"source": "adzuna", "run_ts": JULY_RUN_TIMES[day], "pos": pos}
    return {**metadata, "id": offer_id, "intitule": title, **overrides}


def make_unchanged_offers(count: int) -> list[dict]:
    return [
        make_sighting(f"offer {n}", day, 10_000 + n, "Data")
        for n in range(count)
        for day in (0, 1)
    ]


def test_text_columns_are_scanned_and_shuffled_once(
    spark, tmp_path, as_if_large, capsys
):
    versions = offer_history(
        spark, write_tables(tmp_path, unified_offers=make_unchanged_offers(2000))
    )
    assert len(versions.collect()) == 2000

    versions.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert 4000 <= sum(map(float, shuffle_row_counts)) < 4400
    plan = physical_plan(versions).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*intitule", plan)) == 1
    assert re.search(r"Union\n.* Sort \[id#", plan)


def test_hot_key_is_reduced_to_one_row_per_run_before_repartitioning(
    spark, tmp_path, as_if_large
):
    hot_key_rows = [
        make_sighting("hot", pos % 5, pos, f"title {pos % 3}") for pos in range(1000)
    ]
    data_dir = write_tables(
        tmp_path, unified_offers=hot_key_rows + make_unchanged_offers(2000)
    )
    with patch("vivier.relational.rows.spread_out", wraps=spread_out) as shuffle_spy:
        versions = offer_history(spark, data_dir)

    assert shuffle_spy.call_args.args[0].filter("id = 'hot'").count() == 5
    assert_matches_sql(versions, history_sql.OFFER_HISTORY, data_dir)


@pytest.mark.parametrize("nb_others", [0, 2000], ids=["dominant", "one among many"])
def test_history_handles_nulls_blanks_and_duplicates(
    spark, tmp_path, as_if_large, nb_others
):
    offer_rows = [
        make_sighting("a", 0, 1, "undated", run_ts=None),
        make_sighting("a", 0, 1, None),
        make_sighting("a", 0, None, "no position"),
        make_sighting("a", 1, 1, None),
        make_sighting("a", 1, 2, "no source", source=None),
        make_sighting("a", 2, 9, "earlier source"),
        make_sighting("a", 2, 1, "", source="linkedin"),
        make_sighting("a", 5, 1, None),
        *[
            make_sighting(invalid_id, 0, pos, "no ID")
            for pos, invalid_id in enumerate([None, "", "  "], 2)
        ],
    ]
    data_dir = write_tables(
        tmp_path, unified_offers=offer_rows * 2 + make_unchanged_offers(nb_others)
    )

    versions = offer_history(spark, data_dir)
    assert versions.count() == 4 + nb_others
    periods = versions.filter("id = 'a'")[
        "version_no", "intitule", "valid_to", "nb_runs"
    ]
    assert sorted_rows(periods) == [
        (1, "undated", JULY_RUN_TIMES[0], 1),
        (2, None, JULY_RUN_TIMES[2], 2),
        (3, "", JULY_RUN_TIMES[5], 1),
        (4, None, None, 1),
    ]

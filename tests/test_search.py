"""Tests for offer search and similarity, validated against brute-force pairwise comparison."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    make_df,
    physical_plan,
    sorted_rows,
    run_sql,
    write_tables,
)
from vivier import schemas
from vivier.analytics.similarity import similar_offers
from vivier.operators.search import filter_offers, search_hits
from vivier.queries import dashboard
from vivier.queries.dashboard_sql import SEARCH_HITS
from vivier.queries.market_sql import BEST_SIMILARITIES
from vivier.queries.shared_sql import OFFER_SKILLS
from vivier.relational.lookups import look_up
from vivier.scratch import stage
from vivier.session import changed_settings
from vivier.sources.tables import read_table


def test_search_hits_match_sql_without_broadcast(spark, data_dir):
    offers = read_table(spark, data_dir, "silver_offres")
    searches = read_table(spark, data_dir, "dashboard_searches")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        output_columns = ["id_offre", "titre_poste", "nom_entreprise"]
        hits = search_hits(offers, searches, output_columns, max_broadcast_bytes=-1)
        assert_matches_sql(hits, SEARCH_HITS, data_dir)
    assert "Broadcast" not in physical_plan(hits)


def test_many_searches_do_not_cause_row_explosion(spark, sample_dir, tmp_path):
    offers = read_table(spark, sample_dir, "silver_offres").toArrow().to_pylist()
    keywords = ["python", "r", "data eng", *[f"{number:x}q" for number in range(9997)]]
    searches = [
        {"search_id": n, "keyword": keyword} for n, keyword in enumerate(keywords)
    ]
    tables_dir = write_tables(
        tmp_path, silver_offres=offers, dashboard_searches=searches
    )

    with patch("vivier.operators.search.look_up", wraps=look_up) as lookup_spy:
        assert_matches_sql(
            dashboard.search_offers(spark, tables_dir), SEARCH_HITS, tables_dir
        )
    assert max(call.args[0].count() for call in lookup_spy.call_args_list) <= 12 * len(
        offers
    )


def test_search_first_pages_scans_offers_once(spark, sample_dir):
    with patch("vivier.operators.search.stage", wraps=stage) as stage_spy:
        pages = dashboard.search_first_pages(spark, sample_dir)
    dfs = [pages, *[call.args[0] for call in stage_spy.call_args_list]]
    plan_lines = [line for df in dfs for line in physical_plan(df).splitlines()]
    assert (
        sum("FileScan" in line and "competences_tech" in line for line in plan_lines)
        == 1
    )


def test_filter_offers_matches_sql_for_each_search(spark, awkward_dir):
    offers = read_table(spark, awkward_dir, "silver_offres")
    hits = sorted_rows(run_sql(SEARCH_HITS, awkward_dir))
    for search in read_table(spark, awkward_dir, "dashboard_searches").collect():
        matches = filter_offers(offers, search.zones, search.companies, search.keyword)
        expected = [(hit[1],) for hit in hits if hit[0] == search.search_id]
        assert sorted_rows(matches.select("id_offre")) == expected


def test_regex_keyword_matching_is_opt_in(spark, awkward_dir):
    offers = read_table(spark, awkward_dir, "silver_offres")
    assert filter_offers(offers, keyword=r"^Énergie \d+").isEmpty()
    matches = filter_offers(offers, keyword=r"^Énergie \d+", regex=True)
    assert sorted_rows(matches.select("titre_poste").distinct()) == [("ÉNERGIE 100%",)]


@pytest.mark.parametrize(
    ("nb_skills", "fewest", "most"), [(24, 14, 20), (60, 14, 20), (40, 1, 20)]
)
def test_similar_offers_approximate_brute_force_across_skill_counts(
    spark, nb_skills, fewest, most
):
    rng = random.Random(nb_skills)
    skill_matrix = np.zeros((1500, nb_skills), int)
    for row in skill_matrix:
        row[rng.sample(range(nb_skills), rng.randint(fewest, most))] = 1
    offers = [
        {
            "id_offre": str(n),
            "zone_geographique": "Nord",
            "competences_tech": ",".join(skills),
        }
        for n, skills in enumerate(
            np.flatnonzero(row).astype(str) for row in skill_matrix
        )
    ]
    overlaps = skill_matrix @ skill_matrix.T
    sizes = skill_matrix.sum(axis=1)
    similarities = overlaps / (sizes + sizes[:, None] - overlaps) - np.eye(
        len(skill_matrix)
    )
    best_sums = np.sort(similarities)[:, -5:].sum(axis=1)

    result = similar_offers(make_df(spark, schemas.OFFERS, offers)).collect()
    assert sum(
        row.similarity / best_sums[int(row.id_offre)] for row in result
    ) >= 0.95 * len(offers)


def test_similar_offers_are_near_optimal_with_exact_jaccard_scores(spark, data_dir):
    result = stage(similar_offers(read_table(spark, data_dir, "silver_offres")), "test")
    best_sums_sql = (
        f"SELECT id_offre, sum(similarity) FROM ({BEST_SIMILARITIES}) GROUP BY ALL"
    )
    best_sums = dict(sorted_rows(run_sql(best_sums_sql, data_dir)))
    assert sum(
        row.similarity / best_sums[row.id_offre] for row in result.collect()
    ) >= 0.99 * len(best_sums)

    sql = f"""
        SELECT id_offre, zone_geographique, list(competence_tech)
        FROM {OFFER_SKILLS} GROUP BY ALL"""
    profiles = {
        key: (zone, set(skills))
        for key, zone, skills in sorted_rows(run_sql(sql, data_dir))
    }
    pairs = sorted_rows(result.drop("rang"))
    assert len(set(pairs)) == len(pairs)
    for offer_id, other_id, similarity in pairs:
        (zone, skills), (other_zone, other_skills) = (
            profiles[offer_id],
            profiles[other_id],
        )
        assert offer_id != other_id and zone == other_zone
        assert similarity == len(skills & other_skills) / len(skills | other_skills)

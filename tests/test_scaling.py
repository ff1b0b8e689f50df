"""Tests for distributed operators: correctness across partitions and expected physical plans."""

import random
import re
from contextlib import contextmanager
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, make_df, physical_plan, sorted_rows
from vivier.operators.snapshots import get_latest_snapshot
from vivier.plans.alerting import queue_alerts
from vivier.plans.gold import load_snapshot
from vivier.queries import (
    bronze,
    dashboard,
    dashboard_sql,
    history,
    history_sql,
    loads_sql,
    market,
    marts,
    marts_sql,
    silver,
)
from vivier.queries.inputs import RUN_TS
from vivier.relational.components import group_nodes_by_link
from vivier.relational.lookups import MAX_IN_LIST_KEYS, look_up
from vivier.relational.percentiles import exact_percentiles
from vivier.relational.ranking import add_global_row_number
from vivier.scratch import stage
from vivier.session import changed_settings
from vivier.sources.tables import read_table


def test_global_row_numbers_are_contiguous_across_partitions(spark, as_if_large):
    df = spark.range(5000).withColumn(
        "size", F.when(F.col("id") > 3000, F.col("id") % 7)
    )
    ranked = add_global_row_number(df, [F.desc("size"), "id"])

    assert len(ranked.inputFiles()) > 1
    assert "Exchange" not in physical_plan(ranked)
    ordered_rows = ranked.orderBy(F.desc("size"), "id").collect()
    assert [row.rang for row in ordered_rows] == list(range(1, 5001))


def reference_components(memberships: list[tuple[int, int]]) -> set[frozenset]:
    nodes_by_link, groups = {}, []
    for node, link in memberships:
        nodes_by_link.setdefault(link, set()).add(node)
    for nodes in nodes_by_link.values():
        overlapping = [group for group in groups if group & nodes]
        groups = [group for group in groups if not group & nodes] + [
            nodes.union(*overlapping)
        ]
    return {frozenset(group) for group in groups if len(group) > 1}


@pytest.mark.parametrize("edges_per_task", [20, 100_000])
def test_connected_components_handle_long_chains_and_hubs(
    spark, as_if_large, edges_per_task
):
    rng = random.Random(2)
    chain = [(node + offset, node) for node in range(300) for offset in (0, 1)]
    hub = [(node, 1000) for node in range(1000, 2000)]
    random_edges = [
        (rng.randrange(1900, 2600), rng.randrange(2000, 2500)) for _ in range(700)
    ]
    memberships = chain + hub + random_edges + [(9000, 9000), (9000, 9000)]
    rows = [{"node": node, "link": link} for node, link in memberships]

    components = {}
    df = make_df(spark, "node long, link long", rows)
    for node, component in group_nodes_by_link(df, edges_per_task).collect():
        components.setdefault(component, []).append(node)

    assert {frozenset(nodes) for nodes in components.values()} == reference_components(
        memberships
    )
    assert all(
        root in nodes and len(set(nodes)) == len(nodes)
        for root, nodes in components.items()
    )


def test_exact_percentiles_match_numpy(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        "spread": [rng.uniform(-50, 5000) for _ in range(999)],
        "ties": [1200.0] * 600 + [rng.choice([0.0, 1200.5, 1e12]) for _ in range(400)],
        "pair": [1.0, 2.0, None],
        None: [7.0],
        "no values": [None],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    quantiles = {"lowest": 0.0, "p10": 0.1, "median": 0.5, "p90": 0.9, "highest": 1.0}

    df = make_df(spark, "key string, value double", rows)
    result = exact_percentiles(df, ["key"], "value", quantiles).collect()

    assert len(result) == len(groups)
    for key, row_count, non_null_count, *percentiles in result:
        values = [value for value in groups[key] if value is not None]
        expected = (
            np.quantile(values, list(quantiles.values())) if values else [None] * 5
        )
        assert (row_count, non_null_count) == (len(groups[key]), len(values))
        assert percentiles == pytest.approx(expected)


@pytest.mark.parametrize(("hot_key", "how"), [(7, "inner"), (None, "left")])
def test_skewed_join_key_is_distributed_across_partitions(
    spark, as_if_large, hot_key, how
):
    id_col = F.col("id")
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(id_col % 3 == 0, hot_key).otherwise(id_col)
    )
    lookup_df = stage(
        spark.range(25_000).select(id_col.alias("key"), (-id_col).alias("value")),
        "test",
    )

    with changed_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = look_up(skewed_df, lookup_df, ["key"], "id", how)
        assert sorted_rows(joined) == sorted_rows(skewed_df.join(lookup_df, "key", how))
        partition_sizes = dict(joined.groupBy(F.spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < 3000
    assert "Broadcast" not in physical_plan(joined)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (marts.star_join, marts_sql.STAR_JOIN),
        (history.employer_ranking, history_sql.EMPLOYER_RANKING),
        (dashboard.list_offers, dashboard_sql.OFFER_LIST),
    ],
    ids=["star_join", "employer_ranking", "list_offers"],
)
def test_results_match_sql_with_large_table_settings(
    spark, awkward_dir, as_if_large, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@contextmanager
def plans_written(spark):
    """Capture the physical plan of every DataFrame written within the block."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def write_spy(df):
        plans.append(physical_plan(df))
        return original_write(df)

    untruncated_paths = changed_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    with untruncated_paths, patch.object(df_class, "write", property(write_spy)):
        yield plans


def shuffled_scans(plan: str) -> list[str]:
    """Return the file scans that feed a shuffle with no broadcast exchange in between."""
    scans, ancestor_exchanges = [], []
    for line in plan.splitlines():
        depth = len(line) - len(node := line.lstrip(" :+-"))
        ancestor_exchanges = [
            (level, name) for level, name in ancestor_exchanges if level < depth
        ]
        if (
            node.startswith("FileScan")
            and ancestor_exchanges
            and ancestor_exchanges[-1][1] == "Exchange"
        ):
            scans.append(node)
        if node.startswith(("Exchange", "BroadcastExchange")):
            ancestor_exchanges.append((depth, node.split()[0]))
    return scans


def test_load_writes_only_changed_rows_without_shuffling_existing_rows(
    spark, warehouse, sample_dir, as_if_large
):
    existing = warehouse.offers.write(read_table(spark, sample_dir, "silver_offres"))
    snapshot = get_latest_snapshot(read_table(spark, sample_dir, "silver_snapshots"))
    with plans_written(spark) as plans:
        load_snapshot(warehouse, snapshot, RUN_TS)

    assert any("Bucketed: true" in plan for plan in plans)
    shuffled = "".join(scan for plan in plans for scan in shuffled_scans(plan))
    assert "silver_snapshots" in shuffled and "/offers/" not in shuffled
    loaded = warehouse.offers.read()
    assert_matches_sql(loaded, loads_sql.LOADED_OFFERS, sample_dir)
    written = spark.read.parquet(*set(loaded.inputFiles()) - set(existing.inputFiles()))
    assert written.count() == loaded.subtract(existing).count()

    load_snapshot(warehouse, snapshot, RUN_TS)
    assert set(warehouse.offers.read().inputFiles()) == set(loaded.inputFiles())


def test_existing_rows_are_shuffled_once_on_initial_load_and_not_on_compaction(
    spark, warehouse, sample_dir, as_if_large
):
    existing = read_table(spark, sample_dir, "silver_offres")
    table = replace(warehouse, initial_offers=existing).offers
    with plans_written(spark) as plans:
        for _ in range(2):
            table.merge(make_df(spark, existing.schema, [{"id_offre": "new"}]))

    assert plans[0].count("Exchange") == 1 and not shuffled_scans(plans[1])
    assert table.read().count() == existing.count() + 1


@pytest.mark.parametrize("nb_offers", [3, MAX_IN_LIST_KEYS + 1])
def test_small_alert_batch_prunes_history_before_shuffle(
    spark, warehouse, large_dir, nb_offers
):
    existing = read_table(spark, large_dir, "silver_offres")
    warehouse = replace(
        warehouse, initial_ledger=read_table(spark, large_dir, "notified_ids")
    )
    warehouse.outbox.append(read_table(spark, large_dir, "queued_alerts"))
    offers = make_df(
        spark, existing.schema, [{"id_offre": f"new {n}"} for n in range(nb_offers)]
    )

    low_broadcast_threshold = changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "40k"}
    )
    with low_broadcast_threshold, plans_written(spark) as plans:
        queue_alerts(warehouse, offers, known=existing)

    assert (
        warehouse.outbox.read().filter("id_offre LIKE 'new %'").count() == 2 * nb_offers
    )
    pruning_pattern = (
        r"PushedFilters: \[[^]]*In\(id_offre|BroadcastHashJoin .* LeftSemi"
    )
    assert len(re.findall(pruning_pattern, plans[-1])) >= 3


@pytest.mark.parametrize(
    "query",
    [
        bronze.harmonize_records,
        bronze.bronze_file_audit,
        silver.silver_rows,
        marts.fact_offres,
        marts.offer_skill_bridge,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        history.latest_offer_versions,
        history.offer_history,
        dashboard.search_first_pages,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    plan_lines = physical_plan(query(spark, sample_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


def test_json_is_parsed_once(spark, sample_dir):
    assert (
        physical_plan(bronze.source_health(spark, sample_dir)).count("parseJson") == 1
    )
    assert (
        physical_plan(bronze.harmonize_records(spark, sample_dir)).count("from_json")
        == 1
    )


@pytest.mark.parametrize("query", [market.skill_demand_from_raw, silver.silver_rows])
def test_codegen_methods_stay_within_jit_size_limit(spark, sample_dir, capsys, query):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query(spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods with more than 8000 bytes of bytecode.
    assert max(map(int, method_sizes)) <= 8000


def test_description_column_is_pruned_when_unused(spark, sample_dir):
    for query in (
        silver.school_term_impact,
        history.offer_history,
        history.listing_spells,
    ):
        assert "description" not in physical_plan(query(spark, sample_dir))

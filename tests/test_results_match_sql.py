"""Tests that each deterministic query matches its DuckDB SQL on sample, edge-case and empty data."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, physical_plan
from vivier.queries import (
    alerts,
    alerts_sql,
    bronze,
    bronze_sql,
    daily,
    daily_sql,
    dashboard,
    dashboard_sql,
    history,
    history_sql,
    loads,
    loads_sql,
    market,
    market_sql,
    marts,
    marts_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)
from vivier.session import clone_session

REFERENCE_SQL = {
    daily.daily_run: daily_sql.OFFERS_AFTER_DAILY_RUN,
    daily.scheduled_runs_with_retry: daily_sql.OFFERS_AFTER_TWO_RUNS,
    daily.record_lineage: daily_sql.RECORD_OUTCOMES,
    bronze.bronze_ingest: bronze_sql.BRONZE_INGEST,
    bronze.response_rejects: bronze_sql.RESPONSE_REJECTS,
    bronze.source_health: bronze_sql.SOURCE_HEALTH,
    bronze.bronze_file_audit: bronze_sql.BRONZE_FILE_AUDIT,
    bronze.bronze_file_compaction: bronze_sql.BRONZE_FILE_COMPACTION,
    bronze.bronze_field_profile: bronze_sql.BRONZE_FIELD_PROFILE,
    bronze.harmonize_records: bronze_sql.HARMONIZED_RECORDS,
    silver.silver_refine: silver_sql.REFINED_ARCHIVE,
    silver.silver_csv_round_trip: silver_sql.LATEST_SNAPSHOT_AS_CSV,
    silver.silver_rows: silver_sql.SILVER_ROWS,
    silver.keep_two_year_apprenticeships: silver_sql.TWO_YEAR_APPRENTICESHIPS,
    silver.keep_target_roles_and_places: silver_sql.TARGET_ROLES_AND_PLACES,
    silver.drop_school_offers: silver_sql.DIRECT_EMPLOYER_OFFERS,
    silver.tag_skills: silver_sql.TAGGED_SKILLS,
    silver.resolve_offer_urls: silver_sql.RESOLVED_URLS,
    silver.filter_funnel: silver_sql.FILTER_FUNNEL,
    silver.rejected_offers: silver_sql.REJECTED_OFFERS,
    silver.school_term_impact: silver_sql.SCHOOL_TERM_IMPACT,
    silver.rule_change_backfill: silver_sql.RULE_CHANGE_IMPACT,
    silver.column_completeness: silver_sql.COLUMN_COMPLETENESS,
    loads.gold_load: loads_sql.LOADED_OFFERS,
    loads.snapshot_replay: loads_sql.REPLAYED_OFFERS,
    loads.new_offers: loads_sql.NEW_OFFERS,
    loads.load_stats: loads_sql.LOAD_STATS,
    loads.snapshot_changes: loads_sql.SNAPSHOT_CHANGES,
    loads.snapshot_key_checks: loads_sql.SNAPSHOT_KEY_VIOLATIONS,
    history.latest_offer_versions: history_sql.LATEST_OFFER_VERSIONS,
    history.offer_history: history_sql.OFFER_HISTORY,
    history.listing_spells: history_sql.LISTING_PERIODS,
    history.daily_offer_flow: history_sql.DAILY_OFFER_FLOW,
    history.vacancy_groups: history_sql.VACANCY_GROUPS,
    history.vacancy_catalog: history_sql.VACANCY_CATALOG,
    history.board_overlap: history_sql.BOARD_OVERLAP,
    history.employer_name_groups: history_sql.EMPLOYER_NAME_GROUPS,
    history.employer_ranking: history_sql.EMPLOYER_RANKING,
    history.listing_survival: history_sql.LISTING_SURVIVAL,
    history.collection_anomalies: history_sql.COLLECTION_ANOMALIES,
    marts.star_schema_build: marts_sql.KEY_CHECKS,
    marts.star_schema_sql: marts_sql.SKILLS_BY_COMPANY_AND_ZONE,
    marts.stg_offres: marts_sql.STG_OFFRES,
    marts.fact_offres: marts_sql.FACT_OFFRES,
    marts.dim_entreprises: marts_sql.DIM_ENTREPRISES,
    marts.dim_localisations: marts_sql.DIM_LOCALISATIONS,
    marts.dim_competences: marts_sql.DIM_COMPETENCES,
    marts.offer_skill_bridge: marts_sql.OFFER_SKILL_BRIDGE,
    marts.star_join: marts_sql.STAR_JOIN,
    marts.offer_cube: marts_sql.OFFER_CUBE,
    marts.zone_conflicts: marts_sql.ZONE_CONFLICTS,
    dashboard.gold_views_publish: dashboard_sql.GOLD_VIEW_ROWS,
    dashboard.dashboard_refresh: dashboard_sql.HEADLINE_FIGURES,
    dashboard.skill_demand: dashboard_sql.SKILL_DEMAND,
    dashboard.top_skills: dashboard_sql.TOP_SKILLS,
    dashboard.top_companies: dashboard_sql.TOP_COMPANIES,
    dashboard.zone_share: dashboard_sql.ZONE_SHARE,
    dashboard.facet_values: dashboard_sql.FACET_VALUES,
    dashboard.list_offers: dashboard_sql.OFFER_LIST,
    dashboard.search_offers: dashboard_sql.SEARCH_HITS,
    dashboard.search_first_pages: dashboard_sql.SEARCH_FIRST_PAGES,
    market.skill_demand_from_raw: market_sql.SKILL_DEMAND_FROM_RAW,
    market.top_companies_per_skill: market_sql.TOP_COMPANIES_PER_SKILL,
    market.company_profiles: market_sql.COMPANY_PROFILES,
    market.skill_trend_monthly: market_sql.SKILL_TREND_MONTHLY,
    market.skill_pairs: market_sql.SKILL_PAIRS,
    market.skill_bundles: market_sql.SKILL_BUNDLES,
    market.unlisted_skill_candidates: market_sql.UNLISTED_SKILL_CANDIDATES,
    market.monthly_salaries: market_sql.MONTHLY_SALARIES,
    market.salary_by_skill: market_sql.SALARY_BY_SKILL,
    market.skill_pay_premium: market_sql.SKILL_PAY_PREMIUM,
    market.pay_outliers: market_sql.PAY_OUTLIERS,
    alerts.render_alerts: alerts_sql.RENDERED_ALERTS,
    alerts.alert_outbox: alerts_sql.ALERT_OUTBOX,
    alerts.pending_alerts: alerts_sql.PENDING_ALERTS,
    alerts.ledger_update: alerts_sql.UPDATED_LEDGER,
    alerts.alert_retry_queue: alerts_sql.ALERT_RETRY_QUEUE,
    alerts.ledger_reconciliation: alerts_sql.LEDGER_RECONCILIATION,
    alerts.delivery_daily_stats: alerts_sql.DELIVERY_DAILY_STATS,
    alerts.broken_alerts: alerts_sql.BROKEN_ALERTS,
    alerts.repeated_announcements: alerts_sql.DUPLICATE_ANNOUNCEMENTS,
    alerts.saved_search_matches: alerts_sql.SAVED_SEARCH_MATCHES,
    streams.stream_bronze_landing: streams_sql.STREAMED_RECORDS,
    streams.stream_silver: streams_sql.STREAMED_SILVER,
    streams.stream_upsert: loads_sql.REPLAYED_OFFERS,
    streams.stream_skill_demand: streams_sql.WEEKLY_SKILL_DEMAND,
    streams.stream_offer_expiry: streams_sql.OFFER_STATES,
    streams.stream_delivery_latency: streams_sql.DELIVERY_LATENCIES,
    streams.stream_end_to_end: streams_sql.OFFERS_AFTER_CHAINED_STREAMS,
}


def compare(spark, query, data_dir: str) -> None:
    result = query(spark, data_dir)
    assert_matches_sql(result, REFERENCE_SQL[query], data_dir)
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert forbidden_operator not in physical_plan(result)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently in separate Spark sessions and yield their futures.

    Query planning dominates the runtime, so running them sequentially would leave most cores idle.
    """
    cases = [
        (item.callspec.params["query"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        case
        for case in cases
        if case[1] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    ]
    data_dirs = {folder: request.getfixturevalue(folder) for _, folder in cases}
    pool = ThreadPoolExecutor(5)
    yield {
        (query, folder): pool.submit(
            compare, clone_session(spark), query, data_dirs[folder]
        )
        for query, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_result_matches_sql(comparisons, request, query, folder):
    request.getfixturevalue(folder)
    comparisons[query, folder].result()

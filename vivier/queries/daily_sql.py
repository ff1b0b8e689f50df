"""DuckDB SQL equivalents of the queries in :mod:`vivier.queries.daily`."""

from vivier.queries.bronze_sql import LANDED_RECORDS, RESPONSE_RECORDS, harmonize_sql
from vivier.queries.loads_sql import batch, upsert_sql
from vivier.queries.shared_sql import RUN_TS, screening_checks, is_valid_id
from vivier.queries.silver_sql import silver_rows_sql

_EARLIER_RUN_TS = "TIMESTAMP '2026-07-10 00:00:00'"

_SCREENED_ROWS = silver_rows_sql(
    harmonize_sql(LANDED_RECORDS), "run_ts, source, request_no, item_index"
)


def _offers_after_run_sql(stored_offers: str, predicate: str, run_ts: str) -> str:
    snapshot = f"""(
        FROM survivors WHERE {predicate} AND {is_valid_id("id_offre")}
        QUALIFY row_number() OVER (PARTITION BY id_offre
            ORDER BY run_ts DESC, source DESC, request_no DESC, item_index DESC) = 1)"""
    return upsert_sql(stored_offers, batch(snapshot, run_ts))


EXPECTED_ALERTS = """
    CASE WHEN id_offre IN (SELECT id_offre FROM silver_offres UNION FROM notified_ids)
        THEN 0 ELSE 2 END::BIGINT AS nb_alertes"""

OFFERS_AFTER_DAILY_RUN = f"""
WITH survivors AS {_SCREENED_ROWS} SELECT * FROM {_offers_after_run_sql("silver_offres", "true", RUN_TS)}
"""

OFFERS_AFTER_TWO_RUNS = f"""
WITH survivors AS {_SCREENED_ROWS},
first_run AS {_offers_after_run_sql("silver_offres", f"run_ts < {_EARLIER_RUN_TS}", _EARLIER_RUN_TS)}
SELECT *, {EXPECTED_ALERTS} FROM {_offers_after_run_sql("first_run", "true", RUN_TS)}
"""

_FIRST_FAILED = " ".join(
    f"WHEN NOT ({condition}) THEN '{name}'"
    for name, condition in screening_checks().items()
)

RECORD_OUTCOMES = f"""
WITH judged AS (
    SELECT *, CASE {_FIRST_FAILED} END AS failed,
        row_number() OVER (PARTITION BY source, run_ts, offer_key
            ORDER BY request_no DESC, item_index DESC) AS in_run
    FROM {harmonize_sql(RESPONSE_RECORDS)}
), dropped AS (
    SELECT *, CASE WHEN offer_key IS NULL THEN 'no_key' WHEN in_run > 1 THEN 'duplicate'
        WHEN failed IS NOT NULL THEN 'screened_out'
        WHEN NOT coalesce({is_valid_id("id")}, false) THEN 'no_id' END AS early
    FROM judged
)
SELECT request_no, item_index, source, run_ts, id AS id_offre, CASE
    WHEN early IS NOT NULL THEN early
    WHEN row_number() OVER (PARTITION BY early, id
        ORDER BY run_ts DESC, source DESC, request_no DESC, item_index DESC) > 1 THEN 'superseded'
    WHEN id IN (SELECT id_offre FROM silver_offres) THEN 'updated'
    WHEN id IN (FROM notified_ids) THEN 'inserted_no_alert' ELSE 'inserted_with_alert' END AS fate,
    CASE WHEN early = 'screened_out' THEN failed END AS failed_test
FROM dropped
"""

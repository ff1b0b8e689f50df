"""DuckDB SQL equivalents of the final results of :mod:`vivier.queries.streams`."""

from vivier.queries.alerts_sql import candidate_alerts_sql
from vivier.queries.bronze_sql import (
    HARMONIZED_RECORDS,
    RESPONSE_RECORDS,
    harmonize_sql,
)
from vivier.queries.daily_sql import EXPECTED_ALERTS
from vivier.queries.loads_sql import batch, upsert_sql
from vivier.queries.shared_sql import DELIVERED, FOUND_SKILLS, passes, is_valid_id
from vivier.queries.silver_sql import silver_rows_sql

_SCREENED_ROWS = silver_rows_sql(
    harmonize_sql(RESPONSE_RECORDS), "run_ts, source, request_no, item_index"
)

OFFERS_AFTER_CHAINED_STREAMS = f"""
WITH lines AS (
    FROM {batch(_SCREENED_ROWS, "run_ts")} WHERE {is_valid_id("id_offre")}
    QUALIFY row_number() OVER (
        PARTITION BY id_offre, run_ts ORDER BY source DESC, request_no DESC, item_index DESC) = 1
), oldest AS (FROM lines QUALIFY run_ts = min(run_ts) OVER (PARTITION BY id_offre)),
newest AS (FROM lines QUALIFY run_ts = max(run_ts) OVER (PARTITION BY id_offre))
SELECT *, {EXPECTED_ALERTS} FROM {upsert_sql(upsert_sql("silver_offres", "oldest"), "newest")}
"""

STREAMED_RECORDS = f"""
SELECT request_no, item_index, source, run_ts, len(json_keys(item))::INT AS nb_keys,
    json_normalize(item)::VARCHAR AS item
FROM {RESPONSE_RECORDS}
"""

STREAMED_SILVER = (
    f"SELECT * FROM {silver_rows_sql(f'({HARMONIZED_RECORDS})', 'source, run_ts, pos')}"
)

# The row used for an alert's message depends on arrival order; the outbox holds one candidate per key.
CANDIDATE_ALERTS = f"""
SELECT DISTINCT id_offre, channel, message FROM {candidate_alerts_sql("silver_snapshots")}
"""

WEEKLY_SKILL_DEMAND = f"""
SELECT semaine, competence_tech, count(DISTINCT id) AS nb_offres
FROM (SELECT id, date_trunc('week', run_ts)::DATE AS semaine,
        unnest({FOUND_SKILLS}) AS competence_tech
      FROM unified_offers WHERE {passes()} AND {is_valid_id("id")})
GROUP BY ALL
"""

OFFER_STATES = f"""
SELECT *, last_seen < max(last_seen) OVER () - INTERVAL 168 HOUR AS expired
FROM (SELECT id, min(run_ts) AS first_seen, max(run_ts) AS last_seen,
        count(DISTINCT run_ts) AS nb_runs, last(intitule ORDER BY run_ts, source, pos) AS intitule
      FROM unified_offers WHERE {is_valid_id("id")} GROUP BY id)
"""

DELIVERY_LATENCIES = f"""
SELECT DISTINCT receipt_id, run_ts, id_offre, channel,
    (epoch_us(sent_at) - epoch_us(run_ts)) // 1000000 AS latency_seconds
FROM silver_snapshots JOIN delivery_receipts USING (id_offre)
WHERE {is_valid_id("id_offre")} AND {DELIVERED}
    AND sent_at >= run_ts AND sent_at < run_ts + INTERVAL 24 HOUR
"""

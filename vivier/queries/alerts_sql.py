"""DuckDB SQL equivalents of the queries in :mod:`vivier.queries.alerts`."""

from vivier.functions.links import FRANCE_TRAVAIL_PAGE
from vivier.functions.messages import ALERT_TEMPLATE
from vivier.queries.dashboard_sql import SEARCH_MATCHES
from vivier.queries.loads_sql import batch, deduplicate_lines_sql
from vivier.queries.shared_sql import (
    DELIVERED,
    LATEST_SNAPSHOT,
    link,
    null_if_missing,
    quoted,
    is_valid_id,
)

_DEFAULTS = {
    "id_offre": "id_offre",
    "titre_poste": "'Non renseigné'",
    "nom_entreprise": "'Non renseignée'",
    "localisation": "'Non renseignée'",
    "duree_contrat": f"{null_if_missing('type_contrat')}, '24 mois'",
    "competences_tech": "'Non renseigné'",
    "url_offre": f"'{FRANCE_TRAVAIL_PAGE}' || id_offre",
}

MESSAGE = quoted(ALERT_TEMPLATE).format_map(
    {
        name: f"' || coalesce({null_if_missing(name)}, {value}) || '"
        for name, value in _DEFAULTS.items()
    }
)

RENDERED_ALERTS = f"SELECT id_offre, {MESSAGE} AS message FROM silver_offres"


def candidate_alerts_sql(snapshot: str) -> str:
    """Build SQL for the candidate alerts of new offers, one per snapshot line and channel."""
    return f"""(
        SELECT id_offre, line_no, unnest(['telegram', 'discord']) AS channel,
            unnest([{MESSAGE}, replace({MESSAGE}, '*', '**')]) AS message
        FROM (SELECT DISTINCT * REPLACE ({link("id_offre")} AS url_offre) FROM {snapshot})
        WHERE {is_valid_id("id_offre")}
            AND id_offre NOT IN (SELECT id_offre FROM silver_offres UNION FROM notified_ids))"""


ALERT_OUTBOX = f"""
SELECT id_offre, channel, message, CASE channel
    WHEN 'discord' THEN json_object('content', message)
    ELSE json_object('chat_id', 'demo-chat', 'text', message, 'parse_mode', 'Markdown')
    END::VARCHAR AS payload
FROM {candidate_alerts_sql(LATEST_SNAPSHOT)}
QUALIFY line_no = min(line_no) OVER (PARTITION BY id_offre)
"""

UPDATED_LEDGER = """
SELECT id_offre, false AS added FROM notified_ids
UNION
SELECT id_offre, true FROM delivery_receipts ANTI JOIN notified_ids USING (id_offre)
WHERE channel = 'telegram' AND status = 200
"""

PENDING_ALERTS = f"""
SELECT id_offre, channel, alert_no, message, payload,
    count(DISTINCT receipt_id) AS nb_attempts, max(sent_at) AS last_attempt
FROM (FROM queued_alerts QUALIFY alert_no = min(alert_no) OVER (PARTITION BY id_offre, channel))
LEFT JOIN delivery_receipts USING (id_offre, channel)
WHERE {is_valid_id("id_offre")}
    AND (channel = 'discord' OR (channel = 'telegram' AND id_offre NOT IN (FROM notified_ids)))
GROUP BY ALL HAVING NOT bool_or({DELIVERED})
"""

ALERT_RETRY_QUEUE = f"""
SELECT id_offre, channel, count(DISTINCT receipt_id) AS nb_attempts, min(sent_at) AS first_attempt,
    max(sent_at) AS last_attempt, last(status ORDER BY sent_at, receipt_id) AS last_status
FROM delivery_receipts
WHERE channel = 'discord' OR (channel = 'telegram' AND id_offre NOT IN (FROM notified_ids))
GROUP BY id_offre, channel HAVING NOT bool_or({DELIVERED})
"""

LEDGER_RECONCILIATION = """
WITH deliveries AS (
    SELECT id_offre, count(DISTINCT receipt_id) AS nb FROM delivery_receipts
    WHERE channel = 'telegram' AND status = 200 GROUP BY ALL
), offers AS (
    SELECT id_offre, s.id_offre IS NOT NULL AS is_stored, n.id_offre IS NOT NULL AS recorded,
        coalesce(nb, 0) AS nb_deliveries
    FROM silver_offres s FULL JOIN notified_ids n USING (id_offre)
    FULL JOIN deliveries USING (id_offre)
)
SELECT * FROM (
    SELECT id_offre, unnest([
        CASE WHEN is_stored AND NOT recorded AND nb_deliveries = 0 THEN 'never_announced' END,
        CASE WHEN nb_deliveries > 0 AND NOT recorded THEN 'not_recorded' END,
        CASE WHEN nb_deliveries >= 2 THEN 'announced_twice' END,
        CASE WHEN NOT is_stored THEN 'unknown_offer' END]) AS issue, nb_deliveries
    FROM offers)
WHERE issue IS NOT NULL
"""

DELIVERY_DAILY_STATS = f"""
SELECT channel, sent_at::DATE AS jour, count(*) AS nb_attempts,
    count(*) FILTER (delivered) AS nb_delivered, count(*) - count(status) AS nb_timeouts,
    count(*) FILTER (delivered AND turn > 1) AS nb_duplicates,
    nb_delivered / nb_attempts AS success_rate
FROM (SELECT *, row_number() OVER (
            PARTITION BY id_offre, channel, delivered ORDER BY sent_at, receipt_id) AS turn
      FROM (SELECT DISTINCT *, {DELIVERED} AS delivered FROM delivery_receipts))
GROUP BY 1, 2
"""

BROKEN_ALERTS = rf"""
SELECT id_offre, mark, (SELECT count(DISTINCT receipt_id) FROM delivery_receipts r
    WHERE r.id_offre = alerts.id_offre AND channel = 'telegram' AND status = 400) AS nb_refused
FROM (SELECT id_offre, list_filter(
        regexp_extract_all(message, '(?s)\\[*_`[]|\*.*?\*|_.*?_|`.*?`|\[.*?\]|[*_`[]'),
        lambda entity: length(entity) = 1)[1] AS mark
      FROM ({RENDERED_ALERTS})) AS alerts
WHERE mark IS NOT NULL
"""

SAVED_SEARCH_MATCHES = f"""
SELECT search_id, id_offre, titre_poste, nom_entreprise, url_offre
FROM dashboard_searches JOIN {batch(deduplicate_lines_sql(LATEST_SNAPSHOT))} ON {SEARCH_MATCHES}
WHERE id_offre NOT IN (SELECT id_offre FROM silver_offres)
"""

DUPLICATE_ANNOUNCEMENTS = rf"""
WITH adverts AS (
    SELECT id_offre, date_insertion, lower(trim({null_if_missing("titre_poste")})) AS title,
        lower(trim({null_if_missing("localisation")})) AS place,
        array_to_string(list_filter(
            regexp_extract_all(lower({null_if_missing("nom_entreprise")}), '[\pL\pN]+'),
            lambda run: run NOT IN ('groupe', 'sa', 'sas', 'sarl')), '') AS employer
    FROM silver_offres SEMI JOIN notified_ids USING (id_offre)
)
SELECT id_offre, first(id_offre) OVER alike AS first_id,
    (date_insertion::DATE - first(date_insertion::DATE) OVER alike)::INT AS days_later
FROM adverts WHERE title <> '' AND place <> '' AND employer <> ''
WINDOW alike AS (PARTITION BY title, place, employer ORDER BY date_insertion, id_offre)
QUALIFY id_offre <> first_id
"""

"""DuckDB SQL equivalents of the queries in :mod:`vivier.queries.bronze`."""

from vivier.queries.shared_sql import contains_any
from vivier.rules import DEFAULT_RULES

INSPECTED_RESPONSES = """(
    WITH parsed AS (
        SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
        FROM (SELECT DISTINCT * FROM api_responses)
    ), listed AS (
        SELECT *, CASE
            WHEN source = 'francetravail' THEN nullif(doc -> '$.resultats', 'null')
            WHEN source = 'adzuna' THEN nullif(doc -> '$.results', 'null')
            WHEN json_type(doc) = 'ARRAY' THEN doc
            ELSE coalesce(nullif(doc -> '$.jobs', 'null'), nullif(doc -> '$.data', 'null'),
                          nullif(doc -> '$.items', 'null')) END AS offers
        FROM parsed
    )
    SELECT *, CASE
        WHEN source NOT IN ('francetravail', 'linkedin', 'adzuna') THEN 'unknown_source'
        WHEN status IS NULL THEN 'no_answer'
        WHEN source = 'francetravail' AND status = 204 THEN NULL
        WHEN status <> 200 AND NOT (source = 'francetravail' AND status = 206) THEN 'http_error'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN offers IS NULL AND json_type(doc) <> 'OBJECT' THEN 'bad_shape'
        WHEN json_type(offers) <> 'ARRAY' THEN 'bad_shape' END AS reason
    FROM listed)"""

RESPONSE_RECORDS = f"""(
    SELECT source, run_ts, request_no, e.key::INT AS item_index, e.value AS item,
        nullif(CASE source
            WHEN 'francetravail' THEN e.value ->> '$.id'
            WHEN 'adzuna' THEN coalesce(e.value ->> '$.id', e.value ->> '$.redirect_url')
            ELSE coalesce(e.value ->> '$.jobId', e.value ->> '$.id', e.value ->> '$.url')
        END, '') AS offer_key
    FROM {INSPECTED_RESPONSES} r, json_each(r.offers) e
    WHERE reason IS NULL AND status <> 204 AND e.type = 'OBJECT')"""

LANDED_RECORDS = f"""(
    SELECT * FROM {RESPONSE_RECORDS} WHERE offer_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source, run_ts, offer_key ORDER BY request_no DESC, item_index DESC) = 1)"""

BRONZE_INGEST = f"""
SELECT source, run_ts, offer_key, request_no, item_index, json_normalize(item)::VARCHAR AS item
FROM {LANDED_RECORDS}
"""

RESPONSE_REJECTS = f"""
SELECT request_no, source, run_ts, status, reason, left(body, 200) AS body_start
FROM {INSPECTED_RESPONSES} WHERE reason IS NOT NULL
"""

SOURCE_HEALTH = f"""
WITH requests AS (
    SELECT source, run_ts::DATE AS run_date, count(*) AS nb_requests, count(reason) AS nb_rejected
    FROM {INSPECTED_RESPONSES} GROUP BY ALL
), records AS (
    SELECT source, run_ts::DATE AS run_date, count(*) AS nb_records,
        count(DISTINCT offer_key) AS nb_offres,
        count(DISTINCT offer_key) FILTER (run_ts::DATE = first_day) AS nb_first_seen
    FROM (SELECT *, min(run_ts::DATE) OVER (PARTITION BY source, offer_key) AS first_day
          FROM {RESPONSE_RECORDS})
    GROUP BY ALL
)
SELECT requests.*, coalesce(nb_records, 0) AS nb_records, coalesce(nb_offres, 0) AS nb_offres,
    coalesce(nb_first_seen, 0) AS nb_first_seen
FROM requests LEFT JOIN records USING (source, run_date)
"""

PARSED_FILES = r"""(
    WITH parsed AS (
        SELECT *, split_part(file_path, '/', -1) AS name,
            CASE WHEN ends_with(file_path, '.json') AND json_valid(content)
                THEN content::JSON END AS doc
        FROM bronze_files
    ), listed AS (
        SELECT *, CASE
            WHEN json_type(doc) = 'ARRAY' THEN doc
            WHEN json_type(doc, '$.resultats') = 'ARRAY' THEN doc -> '$.resultats' END AS offers
        FROM parsed
    )
    SELECT file_path, offers,
        CASE WHEN starts_with(name, 'offres_idf_lille_data_') THEN 'francetravail'
             WHEN starts_with(name, 'linkedin_offres_') THEN 'linkedin'
             WHEN starts_with(name, 'adzuna_offres_') THEN 'adzuna' END AS source,
        try_strptime(regexp_extract(file_path, '(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
            AS run_ts,
        CASE WHEN NOT ends_with(file_path, '.json') THEN 'ignored'
             WHEN doc IS NULL THEN 'unreadable'
             WHEN offers IS NULL THEN 'bad_shape'
             WHEN json_array_length(offers) = 0 THEN 'empty' ELSE 'ok' END AS state
    FROM listed)"""

FILE_RECORDS = f"""(
    SELECT file_path, source, run_ts, e.key::INT AS item_index, e.value AS item
    FROM {PARSED_FILES} f, json_each(f.offers) e WHERE e.type = 'OBJECT')"""

BRONZE_FILE_AUDIT = f"""
SELECT file_path, source, run_ts, state, coalesce(nb, 0) AS nb_records,
    coalesce(json_array_length(offers)::BIGINT, 0) - coalesce(nb, 0) AS nb_skipped
FROM {PARSED_FILES}
LEFT JOIN (SELECT file_path, count(*) AS nb FROM {FILE_RECORDS} GROUP BY ALL) USING (file_path)
"""

BRONZE_FILE_COMPACTION = f"""
SELECT file_path, item_index, source, run_ts::DATE AS run_date,
    len(json_keys(item))::INT AS nb_keys, json_normalize(item)::VARCHAR AS item
FROM {FILE_RECORDS}
"""

READABLE_RECORDS = """(
    SELECT * FROM (
        SELECT * REPLACE (CASE WHEN json_valid(item) THEN item::JSON END AS item)
        FROM bronze_records)
    WHERE json_type(item) = 'OBJECT')"""

BRONZE_FIELD_PROFILE = f"""
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS total
    FROM (SELECT DISTINCT * FROM {READABLE_RECORDS})
)
SELECT source, e.key AS field,
    CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN e.type = 'VARCHAR' THEN 'string' ELSE lower(e.type) END AS json_type,
    count(*) AS nb_records, count(*) / any_value(total) AS share,
    min(run_ts) AS first_run, max(run_ts) AS last_run
FROM records, json_each(records.item) e GROUP BY 1, 2, 3
"""


def harmonize_sql(records: str) -> str:
    """Build SQL that flattens the JSON object in a relation's ``item`` into offer columns."""
    is_third_party = (
        "list_has_any(json_keys(item), ['jobTitle', 'title', 'redirect_url'])"
    )
    has_apprenticeship_hint = contains_any(
        "concat(intitule, ' ', description)", DEFAULT_RULES.apprenticeship_hints
    )

    def display_name_sql(json_expr: str) -> str:
        return f"""CASE WHEN json_type({json_expr}) = 'OBJECT'
            THEN ({json_expr}) ->> '$.display_name' ELSE ({json_expr}) ->> '$' END"""

    company = "coalesce(nullif(item -> '$.companyName', 'null'), item -> '$.company')"
    return f"""(
        WITH raw AS MATERIALIZED {records}
        SELECT * EXCLUDE (item), item ->> '$.id' AS id, item ->> '$.intitule' AS intitule,
            item ->> '$.description' AS description,
            CASE WHEN json_type(item, '$.alternance') = 'BOOLEAN'
                THEN (item ->> '$.alternance') = 'true' END AS alternance,
            item ->> '$.entreprise.nom' AS entreprise_nom,
            item ->> '$.lieuTravail.libelle' AS lieu_libelle,
            item ->> '$.typeContrat' AS type_contrat,
            item ->> '$.typeContratLibelle' AS type_contrat_libelle,
            item ->> '$.natureContrat' AS nature_contrat,
            item ->> '$.salaire.libelle' AS salaire_libelle,
            item ->> '$.dateCreation' AS date_creation
        FROM raw WHERE NOT {is_third_party}
        UNION ALL BY NAME
        SELECT * EXCLUDE (item), coalesce(item ->> '$.id', item ->> '$.jobId') AS id,
            coalesce(item ->> '$.jobTitle', item ->> '$.title') AS intitule,
            coalesce(item ->> '$.description', item ->> '$.snippet') AS description,
            {has_apprenticeship_hint} AS alternance,
            CASE WHEN alternance THEN 'CDD - 24 Mois' ELSE 'Autre' END AS type_contrat_libelle,
            {display_name_sql(company)} AS entreprise_nom,
            {display_name_sql("item -> '$.location'")} AS lieu_libelle,
            coalesce(item ->> '$.url', item ->> '$.redirect_url', item ->> '$.link') AS url_offre
        FROM raw WHERE {is_third_party})"""


HARMONIZED_RECORDS = f"SELECT * FROM {harmonize_sql(READABLE_RECORDS)}"

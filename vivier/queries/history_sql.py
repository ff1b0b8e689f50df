"""DuckDB SQL equivalents of the queries in :mod:`vivier.queries.history`."""

from vivier.queries.shared_sql import (
    FOUND_SKILLS,
    LATEST_VERSIONS,
    link,
    passes,
    quoted,
    is_valid_id,
)
from vivier.rules import DEFAULT_RULES

_OBSERVATIONS = f"(SELECT * FROM unified_offers WHERE {is_valid_id('id')})"
_TRACKED_COLUMNS = (
    "intitule, entreprise_nom, lieu_libelle, type_contrat_libelle, salaire_libelle"
)

LATEST_OFFER_VERSIONS = f"SELECT * FROM {LATEST_VERSIONS}"

OFFER_HISTORY = f"""
WITH runs AS (
    FROM {_OBSERVATIONS}
    QUALIFY row_number() OVER (PARTITION BY id, run_ts ORDER BY source DESC, pos DESC) = 1
), marked AS (
    SELECT *, [{_TRACKED_COLUMNS}] IS DISTINCT FROM lag([{_TRACKED_COLUMNS}]) OVER (PARTITION BY id ORDER BY run_ts)
        AS starts
    FROM runs
), versions AS (
    SELECT id, version_no, {_TRACKED_COLUMNS}, min(run_ts) AS valid_from, count(*) AS nb_runs
    FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY id ORDER BY run_ts))::INT AS version_no
          FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (nb_runs),
    lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, nb_runs
FROM versions
"""

LISTING_PERIODS = f"""
WITH days AS (
    SELECT *, coalesce(jour - lag(jour) OVER (PARTITION BY id ORDER BY jour) > 3, true) AS starts
    FROM (SELECT DISTINCT id, run_ts::DATE AS jour FROM {_OBSERVATIONS})
), spells AS (
    SELECT id, spell_no, min(jour) AS first_day, max(jour) AS last_day,
        count(*)::INT AS nb_days_seen
    FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY id ORDER BY jour))::INT AS spell_no
          FROM days)
    GROUP BY ALL
)
SELECT *, (first_day - lag(last_day) OVER (PARTITION BY id ORDER BY spell_no))::INT AS pause_days
FROM spells
"""

DAILY_OFFER_FLOW = f"""
WITH offers AS (
    SELECT source, id, min(run_ts::DATE) AS first_day, max(run_ts::DATE) AS last_day,
        list(DISTINCT run_ts::DATE) AS days
    FROM {_OBSERVATIONS} GROUP BY ALL
), calendar AS (
    SELECT source,
        unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS jour
    FROM offers GROUP BY source
)
SELECT source, jour, count(*) FILTER (list_contains(days, jour)) AS nb_seen,
    count(*) FILTER (first_day = jour) AS nb_new, count(*) FILTER (last_day = jour) AS nb_last,
    count(*) FILTER (jour BETWEEN first_day AND last_day) AS nb_open,
    count(*) FILTER (first_day BETWEEN jour - 6 AND jour) AS nb_new_7_days
FROM calendar JOIN offers USING (source) GROUP BY ALL
"""

# Connected components, labelled by minimum node. Requires symmetric edges(a, b) with self-loops.
_COMPONENTS = """
reach(node, other) AS (
    SELECT a, b FROM edges UNION SELECT node, b FROM reach JOIN edges ON other = a
), components AS (SELECT node, min(other) AS component FROM reach GROUP BY node)"""

_VACANCIES = f"""
WITH RECURSIVE links AS (
    SELECT id, 'id' AS kind, id AS link FROM {_OBSERVATIONS}
    UNION SELECT id, 'text', description FROM {_OBSERVATIONS} WHERE length(description) >= 100
    UNION SELECT id, 'url', regexp_extract(url_offre, '^[^?#]*') FROM {_OBSERVATIONS}
        WHERE starts_with(url_offre, 'http')
), edges AS (
    SELECT DISTINCT x.id AS a, y.id AS b FROM links x JOIN links y USING (kind, link)
), {_COMPONENTS},
vacancies AS (
    SELECT component, count(DISTINCT id) AS nb_ids, list_sort(list(DISTINCT source)) AS boards,
        first(source ORDER BY run_ts, source) AS first_source
    FROM {_OBSERVATIONS} JOIN components ON id = node GROUP BY component
)"""

VACANCY_GROUPS = f"""{_VACANCIES}
SELECT node AS id, component AS group_id, nb_ids, len(boards)::INT AS nb_sources
FROM components JOIN vacancies USING (component)
"""

_MERGED_COLUMNS = (
    "intitule entreprise_nom lieu_libelle nature_contrat salaire_libelle date_creation"
)

_LATEST_NON_EMPTY_VALUES = ", ".join(
    f"""last({name} ORDER BY run_ts, source, pos)
        FILTER ({name} NOT IN ('', 'nan', 'None', 'Non renseigné')) AS {name}"""
    for name in _MERGED_COLUMNS.split()
)

VACANCY_CATALOG = f"""{_VACANCIES}
SELECT component AS group_id, count(*) AS nb_ids,
    last(id ORDER BY run_ts, source, pos) AS latest_id, {_LATEST_NON_EMPTY_VALUES},
    coalesce(array_to_string(list_filter([{", ".join(map(quoted, DEFAULT_RULES.skills))}],
        lambda skill: list_contains(flatten(list(skills)), skill)), ', '), '') AS competences_tech,
    last({link("id")} ORDER BY run_ts, source, pos) AS url_offre, bool_or({passes()}) AS is_target
FROM (SELECT *, {FOUND_SKILLS} AS skills FROM {LATEST_VERSIONS}) JOIN components ON id = node
GROUP BY component
"""

BOARD_OVERLAP = f"""{_VACANCIES}
SELECT array_to_string(boards, '+') AS sources, first_source, count(*) AS nb_vacancies,
    sum(nb_ids)::BIGINT AS nb_ids
FROM vacancies GROUP BY ALL
"""

EMPLOYER_NAME_GROUPS = rf"""
WITH RECURSIVE names AS (
    SELECT entreprise_nom, count(*) AS nb_rows,
        array_to_string(list_filter(regexp_extract_all(lower(entreprise_nom), '[\pL\pN]+'),
            lambda run: run NOT IN ('groupe', 'sa', 'sas', 'sarl')), '') AS form
    FROM unified_offers WHERE entreprise_nom <> 'Non renseigné' GROUP BY entreprise_nom
), forms AS (
    SELECT DISTINCT form, length(form) AS size FROM names WHERE form <> ''
), near AS (
    -- DuckDB counts edits in bytes, and one character has up to four.
    SELECT x.form AS a, y.form AS b FROM forms x JOIN forms y
    ON y.size >= 10 AND x.size - y.size IN (0, 1) AND levenshtein(x.form, y.form) <= 4
    WHERE list_bool_or(list_transform(range(x.size), lambda i:
        left(x.form, i) = left(y.form, i)
        AND right(x.form, x.size - i - 1) = right(y.form, x.size - i - 1)))
), edges AS (
    SELECT a, b FROM near UNION SELECT b, a FROM near UNION SELECT form, form FROM forms
), {_COMPONENTS}
SELECT entreprise_nom,
    first(entreprise_nom) OVER (PARTITION BY component ORDER BY nb_rows DESC, entreprise_nom)
        AS canonical_name,
    nb_rows, count(*) OVER (PARTITION BY component) AS nb_names
FROM names JOIN components ON form = node
"""

EMPLOYER_RANKING = f"""
SELECT canonical_name, nb_names, count(DISTINCT id) AS nb_ids,
    count(DISTINCT group_id) AS nb_vacancies,
    row_number() OVER (ORDER BY count(DISTINCT group_id) DESC, canonical_name) AS rang
FROM unified_offers JOIN ({VACANCY_GROUPS}) USING (id)
JOIN ({EMPLOYER_NAME_GROUPS}) USING (entreprise_nom)
GROUP BY canonical_name, nb_names
"""

LISTING_SURVIVAL = f"""
WITH offers AS (
    SELECT source, max(run_ts::DATE) - min(run_ts::DATE) + 1 AS age,
        max(max(run_ts::DATE)) OVER (PARTITION BY source) - max(run_ts::DATE) > 3 AS closed
    FROM {_OBSERVATIONS} GROUP BY source, id
), ages AS (
    SELECT source, nb_days::INT AS nb_days, count(*) FILTER (age >= nb_days) AS nb_at_risk,
        count(*) FILTER (age = nb_days AND closed) AS nb_closed
    FROM (SELECT DISTINCT source, age AS nb_days FROM offers) JOIN offers USING (source)
    GROUP BY ALL
)
SELECT *, product(1 - nb_closed / nb_at_risk) OVER (PARTITION BY source ORDER BY nb_days)
    AS still_listed
FROM ages
"""

COLLECTION_ANOMALIES = f"""
WITH flow AS ({DAILY_OFFER_FLOW})
SELECT *, CASE WHEN nb_seen = 0 THEN 'no_offers' WHEN nb_seen < nb_usual THEN 'drop'
    ELSE 'surge' END AS anomaly
FROM (SELECT source, jour, nb_seen, (
        SELECT median(nb_seen) FROM flow earlier WHERE earlier.source = flow.source
            AND flow.jour - earlier.jour BETWEEN 1 AND 7) AS nb_usual
      FROM flow)
WHERE nb_seen = 0 OR nb_seen NOT BETWEEN nb_usual / 2 AND nb_usual * 2
"""

"""DuckDB SQL equivalents of the queries in :mod:`vivier.queries.silver`."""

from vivier import schemas
from vivier.analytics.profiling import TEXT_FIELDS
from vivier.queries.bronze_sql import FILE_RECORDS, harmonize_sql
from vivier.queries.shared_sql import (
    FOUND_SKILLS,
    LATEST_VERSIONS,
    LATEST_SNAPSHOT,
    NON_WORD,
    SILVER_COLUMNS,
    link,
    passes,
    quoted,
    screening_checks,
    is_valid_id,
)
from vivier.queries.silver import PROPOSED_RULES
from vivier.rules import DEFAULT_RULES

_CHECKS = screening_checks()
_SKILL_LIST = f"coalesce(array_to_string({FOUND_SKILLS}, ', '), '')"


def silver_rows_sql(offers: str, passthrough_columns: str) -> str:
    """Build SQL that selects ``passthrough_columns`` and the Silver columns from flat offers that pass screening."""
    column_exprs = {
        "titre_poste": "intitule",
        "nom_entreprise": "entreprise_nom",
        "localisation": "lieu_libelle",
        "type_contrat": "type_contrat",
        "duree_contrat": "type_contrat_libelle",
        "nature_contrat": "nature_contrat",
        "salaire": "salaire_libelle",
        "competences_tech": _SKILL_LIST,
        "date_publication": "date_creation",
        "url_offre": link("id"),
    }
    filled_columns = ", ".join(
        f"coalesce(nullif({expr}, ''), 'Non renseigné') AS {name}"
        for name, expr in column_exprs.items()
    )
    return f"(SELECT {passthrough_columns}, id AS id_offre, {filled_columns} FROM {offers} WHERE {passes()})"


SILVER_ROWS = (
    f"SELECT * FROM {silver_rows_sql('unified_offers', 'source, run_ts, pos')}"
)

REFINED_ARCHIVE = f"""
SELECT {SILVER_COLUMNS} FROM {silver_rows_sql(harmonize_sql(FILE_RECORDS), "run_ts, file_path, item_index")}
WHERE {is_valid_id("id_offre")}
QUALIFY row_number() OVER (
    PARTITION BY id_offre ORDER BY run_ts DESC NULLS LAST, file_path DESC, item_index DESC) = 1
"""

LATEST_SNAPSHOT_AS_CSV = f"""
SELECT run_ts, line_no, {", ".join(f"nullif({c}, '') AS {c}" for c in schemas.SILVER.names)}
FROM {LATEST_SNAPSHOT}
"""

TWO_YEAR_APPRENTICESHIPS = f"""
SELECT source, run_ts, pos, id, intitule, alternance, type_contrat_libelle, nature_contrat
FROM unified_offers WHERE {passes("apprenticeship", "permanent", "duration")}
"""

TARGET_ROLES_AND_PLACES = f"""
SELECT source, run_ts, pos, id, intitule, lieu_libelle
FROM unified_offers WHERE {passes("title", "location")}
"""

DIRECT_EMPLOYER_OFFERS = f"""
SELECT source, run_ts, pos, id, entreprise_nom
FROM unified_offers WHERE {passes("employer", "description")}
"""

TAGGED_SKILLS = f"""
SELECT source, run_ts, pos, id, {_SKILL_LIST} AS competences_tech FROM unified_offers
"""

RESOLVED_URLS = (
    f"SELECT source, run_ts, pos, id, {link('id')} AS url_offre FROM unified_offers"
)

FILTER_FUNNEL = (
    "SELECT source, count(*) AS nb_input, {} FROM unified_offers GROUP BY 1".format(
        ", ".join(
            f"count(*) FILTER {passes(*list(_CHECKS)[: index + 1])} AS after_{name}"
            for index, name in enumerate(_CHECKS)
        )
    )
)

_FAILED_CHECKS = ", ".join(
    f"CASE WHEN NOT ({predicate}) THEN '{name}' END"
    for name, predicate in _CHECKS.items()
)

REJECTED_OFFERS = f"""
SELECT id, source, array_to_string(failed, ',') AS reasons, len(failed)::INT AS nb_reasons
FROM (SELECT *, list_filter([{_FAILED_CHECKS}], lambda test: test IS NOT NULL) AS failed
      FROM {LATEST_VERSIONS})
WHERE len(failed) > 0
"""

SCHOOL_TERM_IMPACT = f"""
WITH terms AS (
    SELECT unnest([{", ".join(map(quoted, DEFAULT_RULES.school_employers))}]) AS term
), hits AS (
    SELECT term, id, entreprise_nom, count(*) OVER (PARTITION BY id) AS nb_terms,
        regexp_matches(lower(entreprise_nom), '(^|{NON_WORD})' || term || '($|{NON_WORD})') AS whole
    FROM {LATEST_VERSIONS} JOIN terms ON contains(lower(entreprise_nom), term)
)
SELECT term, count(id) AS nb_offres, count(DISTINCT entreprise_nom) AS nb_entreprises,
    count(id) FILTER (NOT whole) AS nb_inside_word, count(id) FILTER (nb_terms = 1) AS nb_only_term
FROM terms LEFT JOIN hits USING (term) GROUP BY term
"""

RULE_CHANGE_IMPACT = f"""
SELECT id, CASE WHEN was_kept THEN 'lost' ELSE 'gained' END AS change,
    intitule, entreprise_nom, lieu_libelle
FROM (SELECT *, {passes()} AS was_kept, {passes(rules=PROPOSED_RULES)} AS is_kept
      FROM {LATEST_VERSIONS})
WHERE was_kept <> is_kept
"""

COLUMN_COMPLETENESS = f"""
SELECT source, column_name, count(*) FILTER (value IS NULL) AS nb_null,
    count(*) FILTER (value = '') AS nb_empty,
    count(*) FILTER (value IN ('nan', 'None', 'Non renseigné')) AS nb_placeholder,
    count(*) FILTER (present) AS nb_present, count(*) FILTER (present) / count(*) AS fill_rate,
    (max(length(value)) FILTER (present))::INT AS max_length
FROM (SELECT *, value NOT IN ('', 'nan', 'None', 'Non renseigné') AS present FROM unified_offers
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(TEXT_FIELDS)})))
GROUP BY ALL
"""

"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

import re
from collections.abc import Iterable

from vivier import schemas
from vivier.functions.links import FRANCE_TRAVAIL_PAGE, LINKEDIN_PAGE
from vivier.rules import DEFAULT_RULES, Rules

RUN_TS = "TIMESTAMP '2026-07-13 08:00:00'"
NON_WORD = r"[^\p{L}\p{N}_]"
SILVER_COLUMNS = ", ".join(schemas.SILVER.names)


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def is_valid_id(column: str) -> str:
    """Build a predicate checking that the ID is not null, empty or only spaces."""
    return f"trim({column}, ' ') <> ''"


def null_if_missing(column: str) -> str:
    """Build an expression mapping empty strings and the "not provided" placeholder to null."""
    return f"nullif(nullif({column}, ''), 'Non renseigné')"


def contains_any(column: str, terms: Iterable[str]) -> str:
    """Build a predicate checking that the lowercased column contains any of ``terms``."""
    text = f"lower(coalesce({column}, ''))"
    return (
        "(" + " OR ".join(f"contains({text}, {quoted(term)})" for term in terms) + ")"
    )


def contains_word(text: str, term: str) -> str:
    """Build a predicate checking that ``text`` contains ``term`` as a whole word."""
    return f"regexp_matches({text}, '(^|{NON_WORD}){re.escape(term)}($|{NON_WORD})')"


def screening_checks(rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Return the seven screening predicates for a flattened offer, keyed by check name."""
    two_year_pattern = r"'24\s*mois|2\s*ans|24\s*months|2\s*years'"
    has_apprenticeship_nature = contains_any(
        "nature_contrat", rules.apprenticeship_natures
    )
    return {
        "apprenticeship": f"coalesce(alternance, {has_apprenticeship_nature})",
        "permanent": "NOT " + contains_word("lower(coalesce(intitule, ''))", "cdi"),
        "title": contains_any("intitule", rules.titles),
        "employer": "NOT " + contains_any("entreprise_nom", rules.school_employers),
        "description": "NOT " + contains_any("description", rules.school_descriptions),
        "location": contains_any("lieu_libelle", rules.locations),
        "duration": rf"""(regexp_matches(lower(coalesce(type_contrat_libelle, '')), '24\s*mois')
            OR regexp_matches(lower(coalesce(intitule, '')), {two_year_pattern})
            OR regexp_matches(lower(coalesce(description, '')), {two_year_pattern}))""",
    }


def passes(*check_names: str, rules: Rules = DEFAULT_RULES) -> str:
    """Build a predicate requiring a flattened offer to pass the named checks (default: all)."""
    checks = screening_checks(rules)
    return "(" + " AND ".join(checks[name] for name in check_names or checks) + ")"


def link(id_column: str) -> str:
    """Build an expression that regenerates a missing or France Travail URL from the offer ID."""
    return f"""CASE
        WHEN url_offre NOT IN ('', 'nan', 'None', 'Non renseigné')
            AND url_offre NOT ILIKE '%francetravail%' THEN url_offre
        WHEN regexp_full_match({id_column}, '[0-9]{{9,}}') THEN '{LINKEDIN_PAGE}' || {id_column}
        ELSE '{FRANCE_TRAVAIL_PAGE}' || {id_column} END"""


FOUND_SKILLS = "list_filter([{}], lambda skill: skill IS NOT NULL)".format(
    ", ".join(
        "CASE WHEN {} THEN {} END".format(
            contains_word("lower(concat(intitule, ' ', description))", skill),
            quoted(skill),
        )
        for skill in DEFAULT_RULES.skills
    )
)

# DuckDB's one-argument trim strips Unicode space separators.
SKILL_ARRAY = f"list_transform(string_split({null_if_missing('competences_tech')}, ','), lambda piece: trim(piece))"

SKILL_MENTIONS = (
    f"(SELECT *, unnest({SKILL_ARRAY}) AS competence_tech FROM silver_offres)"
)

OFFER_SKILLS = f"(SELECT DISTINCT * FROM {SKILL_MENTIONS} WHERE competence_tech <> '')"

LATEST_VERSIONS = f"""(
    SELECT * FROM unified_offers WHERE {is_valid_id("id")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, source DESC, pos DESC) = 1)"""

LATEST_SNAPSHOT = """(
    SELECT * FROM silver_snapshots WHERE run_ts = (SELECT max(run_ts) FROM silver_snapshots))"""

DELIVERED = "coalesce(status = 200 OR (status = 204 AND channel = 'discord'), false)"

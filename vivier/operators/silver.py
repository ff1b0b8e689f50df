"""Transform flattened offers into Silver rows. Only deduplication requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier import schemas
from vivier.functions.links import application_link
from vivier.functions.skills import SEPARATOR, extract_skills
from vivier.functions.text import is_usable_id, fill_not_provided
from vivier.operators.harmonize import (
    decode_records,
    flatten_records,
    harmonize_records,
)
from vivier.operators.screening import passes, screen_offers
from vivier.relational.rows import dedup_last, with_columns_evaluated_once
from vivier.rules import DEFAULT_RULES, Rules

# Maps flattened offer column names to their Silver names.
SILVER_COLUMN_MAPPING = {
    "id": "id_offre",
    "intitule": "titre_poste",
    "entreprise_nom": "nom_entreprise",
    "lieu_libelle": "localisation",
    "type_contrat_libelle": "duree_contrat",
    "salaire_libelle": "salaire",
    "date_creation": "date_publication",
}


def tag_skills(offers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``competences_tech``: the skills matched as whole words in the title or description."""
    return offers.withColumn(
        "competences_tech", F.array_join(extract_skills(rules), SEPARATOR)
    )


def resolve_urls(offers: DataFrame, id_column: str = "id") -> DataFrame:
    """Set ``url_offre`` to each offer's direct application link."""
    return offers.withColumn("url_offre", application_link("url_offre", id_column))


def to_silver_schema(offers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tag skills, resolve URLs, rename columns and fill missing values in flattened offers.

    Columns outside the offer schema are passed through and placed first.
    """
    passthrough_cols = [
        name for name in offers.columns if name not in schemas.FLAT_OFFER.names
    ]
    key_col, *value_cols = schemas.SILVER.names
    renamed = resolve_urls(tag_skills(offers, rules)).withColumnsRenamed(
        SILVER_COLUMN_MAPPING
    )
    return renamed.select(
        *passthrough_cols,
        key_col,
        *[fill_not_provided(name).alias(name) for name in value_cols],
    )


def build_silver_from_offers(
    offers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build Silver rows from the flattened offers that pass screening."""
    return to_silver_schema(screen_offers(offers, rules), rules)


def build_silver(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build Silver rows from the raw records that pass screening, in batch or streaming mode."""
    return build_silver_from_offers(harmonize_records(records, rules), rules)


def build_silver_with_flags(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`build_silver`, but keep every row and add ``readable`` and ``passed`` flags.

    Intended for jobs that report on rejected rows. Skill tagging never runs on rows that the
    caller filters out.
    """
    is_readable = F.col("record").isNotNull()
    flattened = flatten_records(decode_records(records), rules)
    flagged = with_columns_evaluated_once(
        flattened, readable=is_readable, passed=is_readable & passes(rules)
    )
    return to_silver_schema(flagged.drop("record"), rules)


def deduplicate_offers(offers: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the last Silver row for each usable ``id_offre``, ordered by ``order_by``."""
    return dedup_last(offers.filter(is_usable_id("id_offre")), ["id_offre"], order_by)

"""Normalize records from the different job boards to a common flat offer schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier import schemas
from vivier.functions.text import contains_any, is_usable_id, concat_lower
from vivier.functions.variants import (
    first_non_null,
    is_object,
    member,
    unwrap_json_object,
    parse_wrapped_json,
)
from vivier.relational.rows import dedup_last, with_columns_evaluated_once
from vivier.rules import DEFAULT_RULES, Rules

# Schema of the fields read from a record. A field stays a variant when its meaning depends on its
# JSON type or its presence. IDs are variants too, so a numeric ID casts to the same string
# whether the record was ingested as text or as a variant.
RECORD_FIELDS = """
    id: variant, intitule: string, description: string, alternance: variant, entreprise: variant,
    lieuTravail: variant, typeContrat: string, typeContratLibelle: string, natureContrat: string,
    salaire: variant, dateCreation: string,
    jobId: variant, jobTitle: variant, title: variant, snippet: string, companyName: variant,
    company: variant, location: variant, url: string, redirect_url: variant, link: string
"""

# Keys used only by LinkedIn and Adzuna. Any one marks a third-party record, even with a null value.
THIRD_PARTY_KEYS = ("jobTitle", "title", "redirect_url")

# Contract labels assigned to third-party offers, which do not provide one.
APPRENTICESHIP_LABEL = "CDD - 24 Mois"
OTHER_LABEL = "Autre"


def decode_records(records: DataFrame) -> DataFrame:
    """Parse the known fields of ``item`` (text or variant) into ``record``; null for non-objects."""
    item = F.col("item")
    if records.schema["item"].dataType == schemas.JSON:
        return with_columns_evaluated_once(
            records, record=item.try_cast(f"struct<{RECORD_FIELDS}>")
        )
    parsed = with_columns_evaluated_once(
        records, record=parse_wrapped_json(item, RECORD_FIELDS)
    )
    return parsed.withColumn("record", unwrap_json_object(F.col("record")))


def _france_travail_fields(record: Column) -> dict[str, Column]:
    flag = record["alternance"]
    return {
        "id": record["id"].try_cast("string"),
        "intitule": record["intitule"],
        "description": record["description"],
        "alternance": F.when(
            F.schema_of_variant(flag) == "BOOLEAN", flag.try_cast("boolean")
        ),
        "entreprise_nom": member(record["entreprise"], "nom", "string"),
        "lieu_libelle": member(record["lieuTravail"], "libelle", "string"),
        "type_contrat": record["typeContrat"],
        "type_contrat_libelle": record["typeContratLibelle"],
        "nature_contrat": record["natureContrat"],
        "salaire_libelle": member(record["salaire"], "libelle", "string"),
        "date_creation": record["dateCreation"],
    }


def _display_name(value: Column) -> Column:
    """Extract a company or location name from either a string or an object."""
    display_name = member(value, "display_name", "string")
    return F.when(is_object(value), display_name).otherwise(value.try_cast("string"))


def _third_party_fields(record: Column) -> dict[str, Column]:
    def coalesce_strings(*keys: str) -> Column:
        return F.coalesce(*[record[key].try_cast("string") for key in keys])

    return {
        "id": coalesce_strings("id", "jobId"),
        "intitule": coalesce_strings("jobTitle", "title"),
        "description": coalesce_strings("description", "snippet"),
        "entreprise_nom": _display_name(
            first_non_null(record["companyName"], record["company"])
        ),
        "lieu_libelle": _display_name(record["location"]),
        "url_offre": coalesce_strings("url", "redirect_url", "link"),
    }


def flatten_records(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the flat offer columns for each ``record``.

    A record's format is detected from its keys, not from its declared source. LinkedIn and Adzuna
    have no apprenticeship flag, so it is inferred from keywords in the title and description.
    """
    record = F.col("record")
    inferred_flag = F.col("_hinted")
    france_travail_cols = _france_travail_fields(record)
    third_party_cols = _third_party_fields(record)
    is_third_party = F.coalesce(*[record[key] for key in THIRD_PARTY_KEYS]).isNotNull()
    mapped_cols = {
        name: F.when(is_third_party, third_party_cols.get(name)).otherwise(
            france_travail_cols.get(name)
        )
        for name in schemas.FLAT_OFFER.names
    }

    has_keyword = contains_any(
        concat_lower("intitule", "description"), rules.apprenticeship_hints
    )
    flattened = with_columns_evaluated_once(
        with_columns_evaluated_once(decoded, **mapped_cols),
        _hinted=F.when(is_third_party, has_keyword),
    )
    contract_label = F.when(inferred_flag, APPRENTICESHIP_LABEL).when(
        ~inferred_flag, OTHER_LABEL
    )
    inferred_cols = {
        "alternance": F.coalesce(inferred_flag, "alternance"),
        "type_contrat_libelle": F.coalesce(contract_label, "type_contrat_libelle"),
    }
    return flattened.withColumns(inferred_cols).drop("_hinted")


def harmonize_records(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace ``item`` with the flat offer columns, dropping items that are not JSON objects."""
    decoded = decode_records(records).filter(F.col("record").isNotNull())
    return flatten_records(decoded, rules).drop("item", "record")


def get_latest_versions(observations: DataFrame) -> DataFrame:
    """Return the latest observation of each offer with a valid ID."""
    return dedup_last(
        observations.filter(is_usable_id("id")), ["id"], schemas.OBSERVATION_ORDER
    )

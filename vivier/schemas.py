"""Schemas of the tables that the jobs read and write. Column names are French, like the data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DAY = DateType()
TIME = TimestampNTZType()
JSON = VariantType()


def columns(*parents: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``parents``, followed by the given nullable columns."""
    parent_fields = [field for parent in parents for field in parent]
    return StructType(
        parent_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


REQUESTS = columns(request_no=LONG, source=TEXT, url=TEXT)

RESPONSES = columns(request_no=LONG, source=TEXT, run_ts=TIME, status=INT, body=TEXT)

# A landed record or a quarantined failed response; reason is only set for the latter.
LANDING = columns(RESPONSES, reason=TEXT, offer_key=TEXT, item_index=INT, item=JSON)

ARCHIVE_FILES = columns(file_path=TEXT, content=TEXT)

COMPACTED_RECORDS = columns(
    file_path=TEXT, item_index=INT, run_ts=TIME, item=JSON, source=TEXT, run_date=DAY
)

OBSERVATION = columns(source=TEXT, run_ts=TIME, pos=LONG)

# Sort order for observations of the same offer.
OBSERVATION_ORDER = ("run_ts", "source", "pos")

BRONZE_RECORDS = columns(OBSERVATION, item=TEXT)

FLAT_OFFER = columns(
    id=TEXT,
    intitule=TEXT,
    description=TEXT,
    alternance=FLAG,
    entreprise_nom=TEXT,
    lieu_libelle=TEXT,
    type_contrat=TEXT,
    type_contrat_libelle=TEXT,
    nature_contrat=TEXT,
    salaire_libelle=TEXT,
    date_creation=TEXT,
    url_offre=TEXT,
)

UNIFIED_OFFERS = columns(OBSERVATION, FLAT_OFFER)

SILVER = columns(
    id_offre=TEXT,
    titre_poste=TEXT,
    nom_entreprise=TEXT,
    localisation=TEXT,
    type_contrat=TEXT,
    duree_contrat=TEXT,
    nature_contrat=TEXT,
    salaire=TEXT,
    competences_tech=TEXT,
    date_publication=TEXT,
    url_offre=TEXT,
)

# A Silver row with lineage columns that identify its source record in Bronze.
SCREENED_OFFERS = columns(
    columns(source=TEXT, run_ts=TIME, offer_key=TEXT, request_no=LONG, item_index=INT),
    SILVER,
)

SNAPSHOTS = columns(columns(run_ts=TIME, line_no=LONG), SILVER)

OFFERS = columns(
    SILVER[:4],
    columns(zone_geographique=TEXT),
    SILVER[4:],
    columns(date_insertion=TIME),
)

# Global ordering key for Silver rows. Snapshot rows have no source or item.
SOURCE_POSITION = columns(run_ts=TIME, source=TEXT, line=LONG, item=INT)

# The stored offers table, including the positions of the Silver rows that supplied its values.
TRACKED_OFFERS = columns(
    OFFERS, refreshed_from=SOURCE_POSITION, kept_from=SOURCE_POSITION
)

LEDGER = columns(id_offre=TEXT)

OUTBOX = columns(id_offre=TEXT, channel=TEXT, message=TEXT, payload=TEXT)

QUEUED_ALERTS = columns(columns(alert_no=LONG), OUTBOX)

RECEIPTS = columns(
    receipt_id=LONG, id_offre=TEXT, channel=TEXT, status=INT, sent_at=TIME
)

SEARCHES = columns(
    search_id=LONG, zones=ArrayType(TEXT), companies=ArrayType(TEXT), keyword=TEXT
)

SCREENING_COUNTS = columns(run_ts=TIME, nb_before=LONG, nb_after=LONG)

LOAD_COUNTS = columns(run_ts=TIME, nb_before=LONG, nb_after=LONG, nb_inserted=LONG)

INPUT_TABLES = {
    "api_responses": RESPONSES,
    "bronze_files": ARCHIVE_FILES,
    "bronze_records": BRONZE_RECORDS,
    "unified_offers": UNIFIED_OFFERS,
    "silver_snapshots": SNAPSHOTS,
    "silver_offres": OFFERS,
    "notified_ids": LEDGER,
    "delivery_receipts": RECEIPTS,
    "dashboard_searches": SEARCHES,
    "queued_alerts": QUEUED_ALERTS,
}

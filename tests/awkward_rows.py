"""Small input tables of edge-case rows.

All data is synthetic, and the malformed JSON is intentional.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import cycle, product

from vivier.schemas import SILVER

# This local time does not exist in Paris: DST moves the clocks from 02:00 to 03:00 on this date.
DST_GAP_TS = datetime(2026, 3, 29, 2, 30, 0, 123456)
JULY_RUN_TIMES = [datetime(2026, 7, day, 8) for day in range(1, 13)]


def official(offer_id, title="Data Analyst", **fields) -> dict:
    """Build a France Travail record that passes screening, with ``fields`` as overrides."""
    return {
        "id": offer_id,
        "intitule": title,
        "description": "Python, SQL et C++",
        "alternance": True,
        "entreprise": {"nom": "Atelier Dupré"},
        "lieuTravail": {"libelle": "59 - Lille"},
        "typeContrat": "CDD",
        "typeContratLibelle": "CDD - 24 Mois",
        **fields,
    }


def make_third_party_record(**fields) -> dict:
    """Build a LinkedIn or Adzuna record that passes screening, with ``fields`` as overrides."""
    return {"title": "Alternance Data Engineer", "location": "Paris", **fields}


def make_response(
    request_no: int, body, source="francetravail", status=200, run_ts=JULY_RUN_TIMES[5]
) -> dict:
    """Build an API response row, serializing ``body`` to JSON unless it is a string or None."""
    text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )
    return dict(
        request_no=request_no, source=source, run_ts=run_ts, status=status, body=text
    )


RECORDS = [
    official(
        "007",
        ' Data, "BI" \\ lead\r\nnord\t',
        salaire={"libelle": "Mensuel de 900 Euros"},
    ),
    official(
        7, alternance=None, natureContrat="Contrat APPRENTISSAGE", extra=[1.5, None, {}]
    ),
    official(
        "text flag", alternance="true", entreprise="not an object", lieuTravail=None
    ),
    official("number flag", alternance=1, salaire=[]),
    official(" "),
    official(""),
    official(None),
    official("looks third party", title="Data", redirect_url=None),
    make_third_party_record(
        jobId=123456789, id=None, jobTitle=None, companyName=None, company="Gamma"
    ),
    make_third_party_record(
        jobId="a", id="b", companyName={"name": "no label"}, company="unused", url=""
    ),
    make_third_party_record(
        id=12, company={"display_name": 3}, location={"display_name": "Roubaix, Nord"}
    ),
    make_third_party_record(
        url="https://jobs.example/no-id", snippet="R&D", description=None
    ),
    make_third_party_record(
        id="plain", title="Data Engineer", link="https://FranceTravail.example/1"
    ),
    {"ID": "other case", "": 1, "a.b": {"c": []}, "é": "😀"},
    {},
]

INVALID_RECORDS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    json.dumps([official("in array")]),
    json.dumps(official("cut off"))[:-1],
    '{"id":"cut after object","lieuTravail":{"libelle":"75"}',
    json.dumps(official("trailing")) + " x",
    json.dumps(official("closed twice")) + "}",
    json.dumps(official("doubled")) * 2,
    "{'id': 'single quotes'}",
    '{"id":"more members"},"x":2',
    '{"id":"two"},{"id":"objects"}',
]

RESPONSES = [
    make_response(1, {"resultats": [3, *RECORDS, None]}, run_ts=DST_GAP_TS),
    make_response(
        2,
        {"resultats": [official("A", "Data old"), official("A", "Data last")]},
        status=206,
    ),
    make_response(
        3,
        {"resultats": [official("A", "Data new", typeContrat="MIS")]},
        run_ts=JULY_RUN_TIMES[10],
    ),
    make_response(
        4,
        {"resultats": [official("A", "Comptable"), official("o1")]},
        run_ts=JULY_RUN_TIMES[11],
    ),
    make_response(
        5,
        [
            make_third_party_record(id=12),
            make_third_party_record(id="12", title="Alternant data"),
        ],
        "linkedin",
    ),
    make_response(
        6,
        {
            "jobs": None,
            "data": RECORDS,
            "items": [make_third_party_record(id="hidden")],
        },
        "linkedin",
    ),
    make_response(
        7, {"jobs": {}, "data": [make_third_party_record(id="hidden")]}, "linkedin"
    ),
    make_response(
        8,
        {"results": [make_third_party_record(redirect_url="https://jobs.example/8")]},
        "adzuna",
    ),
    make_response(
        9, {"results": [make_third_party_record(id="partial")]}, "adzuna", status=206
    ),
    make_response(10, [make_third_party_record(id="bare")], "adzuna"),
    make_response(11, {"resultats": [official("no content")]}, status=204),
    make_response(12, "", "linkedin", status=204),
    make_response(13, None, status=None),
    make_response(14, None),
    make_response(15, "404 Not Found"),
    make_response(16, "null", "linkedin"),
    make_response(17, {"resultats": None}),
    make_response(18, {"resultats": "😀" * 300}),
    make_response(19, {"results": [make_third_party_record(id="elsewhere")]}, "Adzuna"),
    make_response(20, {}, "", status=None),
    make_response(
        21, {"resultats": [official("announced")]}, run_ts=JULY_RUN_TIMES[10]
    ),
]

FILES = {
    "a/offres_idf_lille_data_20260329_023000.json": {"resultats": [*RECORDS, None, 3]},
    "a/linkedin_offres_20260601_080000.json": [
        official("A", "Data first"),
        official("A", "Data"),
    ],
    "b/linkedin_offres_20260601_080000.json": [
        official("A", "Data by path"),
        official("B"),
    ],
    "a/adzuna_offres_20260602_080000.json": [official("A", "Comptable")],
    "z/adzuna_offres_20260231_080000.json": [official("B", "Data without a stamp")],
    "adzuna_offres_x/Adzuna_offres_120260603_080000.json": [official("C")],
    "a/adzuna_offres_20260603_080000.json.tmp": [official("leftover")],
    "a/upper.JSON": [official("upper")],
    "_hidden/.dot [1]*+%41:é.json": [official("odd name")],
    "../outside.json": [official("outside")],
    "/rooted//twice.json": [official("rooted")],
    "a/only_scalars.json": [1, None],
    "a/empty_list.json": {"resultats": []},
    "a/other_key.json": {"results": [official("other key")]},
}

LONG_TEXT = "Alternance de 24 mois en Python, SQL, Spark et dbt avec Modelix. " * 2


def _make_sighting(
    offer_id, run_ts=JULY_RUN_TIMES[0], source="francetravail", **fields
) -> dict:
    return {
        "source": source,
        "run_ts": run_ts,
        "id": offer_id,
        "intitule": "Data Analyst",
        "alternance": True,
        "lieu_libelle": "75 - Paris",
        "type_contrat_libelle": "CDD - 24 Mois",
        **fields,
    }


_EMPLOYERS = [
    "Fabrique Dupré",
    "FABRIQUE-DUPRÉ SAS",
    "Groupe Fabrique Dupre",
    "Fabrique Dupres",
    "Xfabrique Dupres",
    "Fabriqeu Dupré",
    "abcdefghi",
    "abcdefghij",
    "abcdefghx",
    "Sasa",
    "S.A.",
    "SA",
    "",
    "nan",
    "Non renseigné",
    "ÉCOLE du Numérique",
    "Studio Lumière",
    "ECE Formation",
    "Data Academy",
]

_SIGHTINGS = [
    _make_sighting("007", DST_GAP_TS, description=LONG_TEXT),
    _make_sighting("7", description=LONG_TEXT, url_offre="https://jobs.example/7?a#b"),
    _make_sighting("é", source="adzuna", url_offre="https://jobs.example/7#c?d"),
    _make_sighting("short 1", description="x" * 99, url_offre="nan"),
    _make_sighting("short 2", description="x" * 99, url_offre="nan"),
    _make_sighting("123456789", url_offre="https://x.FranceTravail.example"),
    _make_sighting("123456789\n", url_offre="None", lieu_libelle="Marseille Nord"),
    _make_sighting(
        "edited",
        JULY_RUN_TIMES[0],
        intitule=None,
        lieu_libelle=None,
        type_contrat_libelle=None,
    ),
    _make_sighting("edited", JULY_RUN_TIMES[3]),
    _make_sighting(
        "edited", JULY_RUN_TIMES[3], "linkedin", intitule="Data 𝐀cdi - C++/R"
    ),
    _make_sighting(
        "edited", JULY_RUN_TIMES[3] + timedelta(hours=5), intitule="Data - CDI"
    ),
    _make_sighting("edited", JULY_RUN_TIMES[7], intitule="Data - CDI"),
    _make_sighting("edited", JULY_RUN_TIMES[11], intitule=None),
    _make_sighting(
        "just live",
        JULY_RUN_TIMES[4],
        type_contrat_libelle="24 mois",
        description="12 ANS",
    ),
    _make_sighting(
        "just expired", JULY_RUN_TIMES[4] - timedelta(microseconds=1), alternance=None
    ),
    _make_sighting("lyon", intitule="Analyste de DONNÉES", lieu_libelle="Lyon"),
    _make_sighting(
        "span", intitule="Data Power", description="BI, c'est JavaScript_sql"
    ),
    _make_sighting(None, source="only blanks", description=LONG_TEXT),
    _make_sighting(" ", JULY_RUN_TIMES[11] + timedelta(days=9), description=LONG_TEXT),
    _make_sighting("", description=""),
    *[
        _make_sighting(f"e{n}", entreprise_nom=name)
        for n, name in enumerate(_EMPLOYERS)
    ],
]
SIGHTINGS = [{**row, "pos": 3 * idx} for idx, row in enumerate(_SIGHTINGS)]

# The list lengths have no common divisor, so cycling through them varies the value combinations.
_OFFER_VALUES = {
    "titre_poste": [
        "Data (C++)",
        " *Data_lead\t ",
        None,
        "",
        "Non renseigné",
        "ÉNERGIE 100%",
    ],
    "nom_entreprise": [
        "Alpha",
        " Alpha ",
        "alpha",
        None,
        "",
        "Non renseigné",
        "😀 & Cie",
    ],
    "localisation": [
        "59 - Lille",
        "LILLE",
        "Paris ",
        "Paris",
        None,
        "",
        " ",
        "Non renseigné",
    ],
    "zone_geographique": ["Île-de-France"] * 6
    + ["Lille / Nord"] * 3
    + [None, "", "Nord ", "x"],
    "type_contrat": ["CDD", None, "Non renseigné"],
    "duree_contrat": ["CDD - 24 Mois", ""],
    "nature_contrat": ["Contrat apprentissage", None, "Contrat apprentissage", ""],
    "salaire": [
        "Mensuel de 1200,50 Euros à 900 Euros sur 12 mois",
        "Annuel de 18000.0 Euros",
        "Horaire de 11.88 Euros à beaucoup",
        "Mensuel de 15600 Euros",
        "Mensuel de 0 Euros",
        "mensuel de 900 Euros",
        " Mensuel de 900 Euros",
        "Mensuel de 1 200 Euros",
        None,
    ],
    "competences_tech": [
        "python, sql",
        "sql,python, python ,",
        "python, sql, spark, git",
        "Python,\tsql",
        "power bi",
        ",",
        " ",
        "",
        None,
        "Non renseigné",
        " Non renseigné, r",
    ],
    "date_publication": [
        "2026-03-29T02:30:00.000Z",
        "2026-03-01T10:20:30+02:00",
        " 2026-03-01 10:20 ",
        "2026-03-01T10:20Z",
        "2026-03-01T10:20:30.1234567",
        "2026-03-01T10",
        "2026-03-01T25:00:00",
        "2026-02-30",
        "2026-3-1",
        "2026-03",
        "2026",
        "2027-01-01",
        "hier",
        "",
        None,
        "Non renseigné",
        "2026-03-01\n",
    ],
    "url_offre": [
        "https://jobs.example/a_b",
        None,
        "",
        "nan",
        "https://francetravail.example/x",
    ],
}


def _make_offers(offer_ids: list[str]) -> list[dict]:
    value_cycles = {name: cycle(choices) for name, choices in _OFFER_VALUES.items()}
    return [
        {
            "id_offre": offer_id,
            **{name: next(values) for name, values in value_cycles.items()},
        }
        for offer_id in offer_ids
    ]


_INSERTION_TIMES = cycle(
    [DST_GAP_TS, datetime(2026, 4, 30, 23, 59), datetime(2026, 6, 1)]
)
OFFERS = [
    {**offer, "date_insertion": next(_INSERTION_TIMES)}
    for offer in _make_offers([f"o{n}" for n in range(70)] + ["007", " ", ""])
]


def _make_snapshot(run_ts: datetime, offer_ids: list[str | None]) -> list[dict]:
    return [
        {
            "run_ts": run_ts,
            "line_no": 2 * idx,
            **{name: offer[name] for name in SILVER.names},
        }
        for idx, offer in enumerate(_make_offers(offer_ids))
    ]


SNAPSHOTS = [
    *_make_snapshot(DST_GAP_TS, ["o0", "returns", "n1", "n1", "gone"]),
    *_make_snapshot(JULY_RUN_TIMES[0], [None, " "]),
    *_make_snapshot(JULY_RUN_TIMES[1], ["o0", "n2", "returns", "n1"]),
    *_make_snapshot(
        JULY_RUN_TIMES[1] + timedelta(microseconds=500),
        [
            "o0",
            "n1",
            "o5",
            "o1",
            "n1",
            "7",
            "123456789",
            "announced",
            None,
            None,
            "",
            "",
            " ",
        ],
    ),
]

_RECEIPTS = [
    ("o0", "telegram", 200, JULY_RUN_TIMES[1]),
    ("o0", "telegram", 200, JULY_RUN_TIMES[1]),
    ("o0", "telegram", 200, JULY_RUN_TIMES[2]),
    ("o0", "discord", 204, JULY_RUN_TIMES[2] - timedelta(microseconds=1)),
    ("o0", "discord", 200, DST_GAP_TS + timedelta(hours=23, minutes=30)),
    ("o1", "telegram", 204, JULY_RUN_TIMES[1]),
    ("o1", "telegram", 400, JULY_RUN_TIMES[2]),
    ("o1", "telegram", None, JULY_RUN_TIMES[2]),
    ("o2", "telegram", 500, JULY_RUN_TIMES[1]),
    ("o2", "discord", None, JULY_RUN_TIMES[1]),
    ("n1", "Telegram", 200, JULY_RUN_TIMES[1] + timedelta(seconds=1)),
    (" ", "telegram", 200, JULY_RUN_TIMES[0]),
    ("unknown", "telegram", 200, JULY_RUN_TIMES[3]),
]
RECEIPTS = [
    dict(
        zip(
            ("receipt_id", "id_offre", "channel", "status", "sent_at"),
            (n, *row),
            strict=True,
        )
    )
    for n, row in enumerate(_RECEIPTS)
]

_QUEUED_IDS = ["o0", "o1", "o2", "n1", "announced", "", " ", "o1"]
_QUEUED_KEYS = product(_QUEUED_IDS, ["telegram", "discord", "sms"])
QUEUED_ALERTS = [
    {
        "alert_no": -n,
        "id_offre": offer_id,
        "channel": channel,
        "message": str(n),
        "payload": "{}",
    }
    for n, (offer_id, channel) in enumerate(_QUEUED_KEYS)
]

_SEARCHES = [
    {},
    {"zones": [], "companies": ["Alpha"]},
    {"zones": [None, "Nord ", "Nord ", ""], "companies": []},
    {"companies": [None]},
    {
        "zones": ["Île-de-France", None],
        "companies": ["Alpha", "Alpha", "", "Non renseigné"],
    },
    *[
        {"keyword": word}
        for word in ("(c++", "%", ".*", "énergie", "renseigné", "😀", " ", "")
    ],
    {"zones": ["Lille / Nord"], "keyword": "SQL"},
    {"keyword": "sql alpha"},
]

TABLES = {
    "api_responses": RESPONSES + RESPONSES[::3],
    "bronze_files": [
        *[
            {
                "file_path": path,
                "content": json.dumps(content, indent=2, ensure_ascii=False),
            }
            for path, content in FILES.items()
        ],
        *[
            {"file_path": f"bad/{n}.json", "content": text}
            for n, text in enumerate(INVALID_RECORDS)
        ],
    ],
    "bronze_records": [
        {
            "source": "linkedin",
            "run_ts": JULY_RUN_TIMES[pos % 3],
            "pos": pos,
            "item": item,
        }
        for pos, item in enumerate([*map(json.dumps, RECORDS), *INVALID_RECORDS])
        for _ in range(1 + (pos % 4 == 0))
    ],
    "unified_offers": SIGHTINGS + SIGHTINGS[::5],
    "silver_snapshots": SNAPSHOTS + SNAPSHOTS[::4],
    "silver_offres": OFFERS,
    "notified_ids": [
        {"id_offre": offer_id} for offer_id in ("o0", "o2", "announced", "nowhere")
    ],
    "delivery_receipts": RECEIPTS + RECEIPTS[::2],
    "dashboard_searches": [
        {"search_id": n, **search} for n, search in enumerate(_SEARCHES)
    ],
    "queued_alerts": QUEUED_ALERTS + QUEUED_ALERTS[::2],
}

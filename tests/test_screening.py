"""Tests for screening checks, configurable rules and JSON parsing edge cases."""

import json
from dataclasses import fields, replace

import pytest

from tests.awkward_rows import JULY_RUN_TIMES, make_response
from tests.support import make_df, sorted_rows
from vivier import schemas
from vivier.analytics.rule_audits import rule_change_impact
from vivier.operators.harmonize import harmonize_records, get_latest_versions
from vivier.operators.responses import unpack_responses
from vivier.operators.harmonize import harmonize_records
from vivier.operators.screening import SCREENING_CHECKS, passes
from vivier.operators.silver import build_silver_from_offers
from vivier.operators.upsert import prepare_batch
from vivier.rules import DEFAULT_RULES, Rules
from vivier.sources.tables import read_table


@pytest.mark.parametrize(
    ("test", "offer", "passes"),
    [
        ("apprenticeship", {"nature_contrat": "Contrat apprentissage"}, True),
        (
            "apprenticeship",
            {"nature_contrat": "Contrat apprentissage", "alternance": False},
            False,
        ),
        ("apprenticeship", {}, False),
        ("permanent", {"intitule": "Data Analyst - CDI"}, False),
        ("permanent", {"intitule": "Data Analyst, pôle CDIX"}, True),
        ("title", {"intitule": "Database Administrator"}, True),
        ("title", {"intitule": "Assistant comptable"}, False),
        ("employer", {}, True),
        ("employer", {"entreprise_nom": "École du Numérique"}, False),
        ("employer", {"entreprise_nom": "Studio Lumière"}, False),
        ("description", {}, True),
        ("description", {"description": "mot " * 50_000 + "Titre RNCP"}, False),
        ("location", {"lieu_libelle": "Massy, Île-de-France"}, True),
        ("location", {"lieu_libelle": "69 - Lyon"}, False),
        ("location", {}, False),
        ("duration", {"description": "Durée : 24MOIS"}, True),
        ("duration", {"description": "24 mois, deux ans"}, False),
        ("duration", {"type_contrat_libelle": "2 ans"}, False),
    ],
)
def test_individual_screening_checks(spark, test, offer, passes):
    offers = make_df(spark, schemas.FLAT_OFFER, [offer])
    assert offers.select(SCREENING_CHECKS[test](DEFAULT_RULES)).first()[0] is passes


# Intentionally duplicates the default terms so that any change to them fails a test.
DEFAULT_TERMS = {
    "skills": """python, sql, spark, pyspark, airflow, docker, snowflake, bigquery, dbt, tableau,
        power bi, powerbi, excel, aws, gcp, azure, git, scala, kafka, r, java, c++, nosql,
        mongodb""",
    "apprenticeship_hints": "alternan, apprentissage, professionnalisation",
    "apprenticeship_natures": "apprentissage, professionnalisation",
    "permanent_words": "cdi",
    "titles": "data, business analyst, qualité et de la performance",
    "school_employers": """adrar, afpa, albert school, audencia, campus, cegos, cesi, cfa, cnam,
        datascientest, devinci, digital school, doranco, ece, ecole, école, edhec, efrei, emlyon,
        epita, epitech, escp, esd, esg, esme, essec, estaca, euridis, formation, grenoble em, greta,
        hec, igsub, iim, imc, insee, ionis, ironhack, iscod, isep, jedha, kaischool, kedge,
        la plateform, le wagon, m2i, mbway, neoma, openclassrooms, pigier, simplon, skema, studi,
        supinfo, tbs, wild code school""",
    "school_descriptions": """cabinet de recrutement, centre de formation,
        dans le cadre d'une formation, ecole de commerce, école de commerce, ecole partenaire,
        école partenaire, organisme de formation, pour le compte d'une école,
        spécialiste de la formation, titre rncp""",
    "locations": """75, 77, 78, 91, 92, 93, 94, 95, île-de-france, ile-de-france, paris, 59, lille,
        villeneuve, roubaix, tourcoing, seclin, nord""",
    "label_durations": "24 mois",
    "text_durations": "24 mois, 2 ans, 24 months, 2 years",
}


@pytest.mark.parametrize("name", DEFAULT_TERMS)
def test_default_rules_match_expected_terms(name):
    assert getattr(DEFAULT_RULES, name) == tuple(
        map(str.strip, DEFAULT_TERMS[name].split(","))
    )


def test_custom_rules_apply_to_screening_skills_and_zones(spark):
    overrides = {"titles": ["Comptable"], "locations": ["lyon"], "skills": ["sage"]}
    rules = Rules.from_json(json.dumps({**overrides, "zones": {"Rhône": ["69"]}}))
    offer = {
        "id": "1",
        "intitule": "Comptable Sage, Excel (2 ans)",
        "alternance": True,
        "lieu_libelle": "69 - Lyon",
    }
    offers = make_df(spark, schemas.FLAT_OFFER, [offer])

    assert build_silver_from_offers(offers).isEmpty()
    row = prepare_batch(
        build_silver_from_offers(offers, rules), JULY_RUN_TIMES[0], rules
    ).first()
    assert (row.competences_tech, row.zone_geographique) == ("sage", "Rhône")


@pytest.mark.parametrize(
    "emptied", [field.name for field in fields(Rules) if field.name != "default_zone"]
)
def test_rule_change_impact_matches_screening_with_both_rule_sets(
    spark, sample_dir, emptied
):
    observations = read_table(spark, sample_dir, "unified_offers")
    new_rules = replace(DEFAULT_RULES, **{emptied: ()})
    changed = get_latest_versions(observations).filter(
        passes(DEFAULT_RULES) != passes(new_rules)
    )

    impact = rule_change_impact(observations, DEFAULT_RULES, new_rules)
    gained = impact.select("id", impact.change == "gained")
    assert sorted_rows(gained) == sorted_rows(changed.select("id", passes(new_rules)))


def test_rules_reject_string_as_term_list():
    with pytest.raises(ValueError, match="titles"):
        Rules.from_json('{"titles": "data"}')


def test_duplicate_json_keys_use_last_value(spark):
    item = '{"id": "first", "id": "last"}'
    responses = make_df(
        spark, schemas.RESPONSES, [make_response(1, f'{{"resultats": [{item}]}}')]
    )
    records = make_df(spark, schemas.BRONZE_RECORDS, [{"item": item}])

    assert unpack_responses(responses).first().offer_key == "last"
    assert harmonize_records(records).first().id == "last"


@pytest.mark.parametrize(
    "item", ['{"id": 12.0}', '{"jobId": 12, "title": null}', '{"id": "12"}']
)
def test_string_and_variant_records_yield_same_id(spark, item):
    string_records = make_df(spark, "item string", [{"item": item}])
    for records in (
        string_records,
        string_records.selectExpr("parse_json(item) AS item"),
    ):
        assert harmonize_records(records).first().id == "12"

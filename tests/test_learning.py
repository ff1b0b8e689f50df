"""Tests for model quality on held-out data and behaviour with sparse or empty training data."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.awkward_rows import JULY_RUN_TIMES
from tests.support import make_df, run_sql
from vivier import schemas
from vivier.learning import text_scores
from vivier.learning.pay_estimates import estimate_pay
from vivier.learning.roles import OTHER_ROLE, role_market_stats, assign_title_roles
from vivier.learning.segments import segment_offers
from vivier.learning.skill_suggestions import suggest_skills
from vivier.learning.themes import NO_THEME, description_themes
from vivier.queries import models
from vivier.queries.shared_sql import LATEST_VERSIONS, OFFER_SKILLS
from vivier.sources.tables import read_table


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def sparse_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_sightings_df(spark, offers: list[dict]):
    rows = [
        {
            "source": "francetravail",
            "run_ts": JULY_RUN_TIMES[0],
            "pos": pos,
            "id": str(pos),
            **offer,
        }
        for pos, offer in enumerate(offers)
    ]
    return make_df(spark, schemas.UNIFIED_OFFERS, rows)


def true_skills(data_dir: str) -> pd.DataFrame:
    return run_sql(
        f"SELECT id_offre, competence_tech FROM {OFFER_SKILLS}", data_dir
    ).to_pandas()


def offer_ids(data_dir: str) -> list[str]:
    return sorted(
        run_sql(f"SELECT id FROM {LATEST_VERSIONS}", data_dir)["id"].to_pylist()
    )


@pytest.mark.parametrize(
    ("examples", "least_area"),
    [(text_scores.school_examples, 0.85), (text_scores.apprenticeship_examples, 0.92)],
)
def test_text_scores_meet_min_held_out_auc(
    spark, warehouse, large_dir, examples, least_area
):
    labelled = examples(read_table(spark, large_dir, "unified_offers"))
    scores = text_scores.score_texts(warehouse, "scores", labelled).toPandas()

    held_out = scores[scores.held_out]
    positive = held_out.label.astype(bool)
    margins = np.subtract.outer(
        held_out.score[positive].values, held_out.score[~positive].values
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= least_area
    metrics = warehouse.report("scores_quality").read().first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.002)

    texts = (
        labelled.select("id", "intitule", "description")
        .toPandas()
        .fillna("")
        .merge(scores)
    )
    assert len(texts) == len(offer_ids(large_dir))
    assert texts.groupby(["intitule", "description"]).score.nunique().max() == 1


@pytest.mark.parametrize(
    "query", [models.school_offer_scores, models.apprenticeship_scores]
)
def test_every_offer_is_scored(spark, sparse_dir, query):
    scores = query(spark, sparse_dir).toPandas()
    assert sorted(scores.id) == offer_ids(sparse_dir)
    assert scores.score.between(0, 1).all()
    assert scores.held_out.notna().all() and scores[scores.held_out].label.notna().all()


def test_held_out_labels_do_not_leak_into_training(spark, warehouse, sample_dir):
    examples = text_scores.apprenticeship_examples(
        read_table(spark, sample_dir, "unified_offers")
    )
    flipped = examples.withColumn("label", examples.label != examples.held_out)
    original_scores, flipped_scores = (
        dict(
            text_scores.score_texts(warehouse, "scores", df)
            .select("id", "score")
            .collect()
        )
        for df in (examples, flipped)
    )
    assert original_scores == pytest.approx(flipped_scores)


def test_saved_model_scores_new_offers(spark, warehouse, sample_dir):
    examples = text_scores.apprenticeship_examples(
        read_table(spark, sample_dir, "unified_offers")
    )
    model_path = warehouse.new_model_path("scores")
    text_scores.score_texts(warehouse, "scores", examples)

    titles = ["Data Analyst senior CDI", "Alternance Data Analyst"]
    new_offers = make_sightings_df(spark, [{"intitule": title} for title in titles])
    scored = text_scores.apply_saved_model(new_offers, model_path)
    assert scored.columns == [*new_offers.columns, "score"]
    assert [row.intitule for row in scored.orderBy("score").collect()] == titles


def test_pay_estimates_beat_median_baseline(spark, warehouse, sample_dir):
    offers = estimate_pay(
        warehouse, read_table(spark, sample_dir, "silver_offres")
    ).toPandas()
    held_out = offers[offers.held_out]
    train_median = offers[~offers.held_out].mensuel.median()
    median_abs_error = (held_out.estimate - held_out.mensuel).abs().median()

    assert median_abs_error <= 0.7 * (train_median - held_out.mensuel).abs().median()
    metrics = warehouse.report("pay_estimates_quality").read().first()
    assert metrics.median_error == pytest.approx(median_abs_error, rel=0.05)


def test_pay_model_fits_rare_employer_despite_high_cardinality(spark, warehouse):
    rng = random.Random(6)
    salaries = [(f"Employeur {n % 1500}", 1000) for n in range(15_000)] + [
        ("Rare", 1500)
    ] * 9
    # Add outliers: annual salaries entered as monthly.
    salaries += [(f"Employeur {n}", 12_000) for n in range(300)]
    offers = [
        {
            "id_offre": str(n),
            "nom_entreprise": employer,
            "salaire": f"Mensuel de {salary * rng.uniform(0.97, 1.03):.0f} Euros",
        }
        for n, (employer, salary) in enumerate(salaries)
    ]
    estimates = estimate_pay(warehouse, make_df(spark, schemas.OFFERS, offers))
    estimates = dict(estimates.select("id_offre", "estimate").collect())
    assert estimates["15000"] == pytest.approx(1500, rel=0.05)
    assert [estimates[str(n)] for n in range(300)] == pytest.approx(
        [1000] * 300, rel=0.05
    )


def test_suggestions_cover_large_skill_vocabulary(spark, warehouse):
    offers = [
        {
            "id_offre": str(n),
            "titre_poste": f"Métier{n % 40}",
            "competences_tech": ", ".join(
                f"outil {3 * (n % 40) + offset}" for offset in range(3)
            ),
        }
        for n in range(2400)
    ]
    suggested = suggest_skills(warehouse, make_df(spark, schemas.OFFERS, offers))
    assert suggested.select("competence_tech").distinct().count() == 120
    assert warehouse.report("skill_suggestions_quality").read().first().precision == 1


def test_every_offer_has_finite_pay_estimate(spark, sparse_dir):
    offers = models.salary_estimates(spark, sparse_dir).toPandas()
    assert len(offers) == read_table(spark, sparse_dir, "silver_offres").count()
    assert np.isfinite(offers.estimate).all()


@pytest.mark.parametrize(
    ("pay", "estimate"), [("Mensuel de 900 Euros", 900), (None, 0)]
)
def test_pay_estimates_handle_identical_offers(spark, warehouse, pay, estimate):
    offers = make_df(
        spark, schemas.OFFERS, [{"id_offre": str(n), "salaire": pay} for n in range(9)]
    )
    estimates = estimate_pay(warehouse, offers).toPandas().estimate
    assert list(estimates) == pytest.approx([estimate] * 9)


def test_suggestions_beat_popularity_baseline(spark, warehouse, large_dir):
    suggested = suggest_skills(
        warehouse, read_table(spark, large_dir, "silver_offres")
    ).toPandas()
    suggested = suggested[suggested.held_out]
    skills = true_skills(large_dir)
    is_held_out = skills.id_offre.isin(suggested.id_offre)
    top_skills = skills[~is_held_out].competence_tech.value_counts().index[:3]

    precision = len(suggested.merge(skills)) / len(suggested)
    baseline = skills[is_held_out].competence_tech.isin(top_skills).sum() / len(
        suggested
    )
    assert precision >= baseline + 0.05
    metrics = warehouse.report("skill_suggestions_quality").read().first()
    assert metrics[1:] == pytest.approx((precision, baseline))


def test_offers_without_skills_get_three_distinct_suggestions(spark, sparse_dir):
    suggested = models.skill_suggestions(spark, sparse_dir).toPandas()
    all_ids = {
        row.id_offre for row in read_table(spark, sparse_dir, "silver_offres").collect()
    }
    ids_without_skills = all_ids - set(true_skills(sparse_dir).id_offre)
    assert set(suggested[~suggested.held_out].id_offre) == ids_without_skills
    assert (suggested.groupby("id_offre").competence_tech.nunique() == 3).all()


def test_segments_have_low_inertia_and_exact_centroid_distances(
    spark, warehouse, data_dir
):
    offers = segment_offers(
        warehouse, read_table(spark, data_dir, "silver_offres")
    ).toPandas()
    skills = true_skills(data_dir)
    assert sorted(offers.id_offre) == sorted(set(skills.id_offre))

    vectors = pd.crosstab(skills.id_offre, skills.competence_tech).loc[offers.id_offre]
    for segment, members in vectors.groupby(offers.segment.values):
        distances = ((members - members.mean()) ** 2).sum(axis=1)
        assert 0 <= segment < 6
        assert list(offers[offers.segment == segment].distance) == pytest.approx(
            list(distances)
        )
    assert (
        offers.distance.sum() <= 0.76 * ((vectors - vectors.mean()) ** 2).values.sum()
    )
    sizes = warehouse.report("segment_profiles").read().select("segment", "nb_offres")
    assert dict(sizes.collect()) == offers.segment.value_counts().to_dict()


TITLES_BY_ROLE = {
    "Data analyst": [
        *["Data Analyst H/F"] * 3,
        "Alternant(e) DATA ANALYST - Finance (24 mois)",
        "Data Analyst Finance",
        "Analyste de données en alternance",
    ],
    "Business analyst": [
        *["Business Analyst"] * 2,
        "Alternance - Business Analyst - Data (f/h/x)",
    ],
    "Chargé d'études": [
        "Chargé d'études",
        "CDI Chargé d'études senior",
        "Chargée d'études RH",
    ],
    OTHER_ROLE: [None, "", "Alternance H/F"],
}


def test_title_variants_map_to_same_role(spark):
    offers = make_sightings_df(
        spark, [{"intitule": t} for titles in TITLES_BY_ROLE.values() for t in titles]
    )
    actual = {row.intitule: row.role for row in assign_title_roles(offers).collect()}
    assert actual == {
        title: role for role, titles in TITLES_BY_ROLE.items() for title in titles
    }


def test_rare_role_is_detected_in_imbalanced_data(spark):
    titles = ["Data Analyst"] * 5000 + [
        "Géomaticien H/F",
        "Apprenti géomaticien",
        "Géomaticien",
    ]
    roles = assign_title_roles(
        make_sightings_df(spark, [{"intitule": title} for title in titles])
    )
    offer_counts = dict(roles.groupBy("role").sum("nb_offres").collect())
    assert offer_counts == {"Data analyst": 5000, "Géomaticien": 3}


def test_demand_and_pay_are_reported_per_role(spark):
    offers = [
        {
            "intitule": title,
            "salaire_libelle": f"Mensuel de {1000 + 100 * n} Euros" if n else None,
        }
        for n, title in enumerate(TITLES_BY_ROLE["Data analyst"])
    ]
    assert role_market_stats(make_sightings_df(spark, offers)).collect() == [
        ("Data analyst", 6, 5, 1200.0, 1300.0, 1400.0)
    ]


def test_roles_cover_every_offer(spark, data_dir):
    titles = models.title_role_groups(spark, data_dir).toPandas()
    assert titles.nb_offres.sum() == len(offer_ids(data_dir))
    assert (
        titles.intitule.is_unique
        and titles.role.notna().all()
        and titles.role.nunique() <= 30
    )


def test_themes_capture_job_tasks_and_ignore_boilerplate(spark, warehouse):
    rng = random.Random(4)
    tasks_by_title = {
        "Data Analyst": [
            "rapports",
            "indicateurs",
            "graphiques",
            "synthèses",
            "enquêtes",
        ],
        "Data Engineer": [
            "flux",
            "entrepôts",
            "chargements",
            "serveurs",
            "sauvegardes",
        ],
    }
    perks = ["mutuelle navette cantine", "télétravail prime vélo"]
    offers = [
        {
            "intitule": title,
            "description": f"{perk} Python {' '.join(rng.sample(tasks, 4))}",
        }
        for (title, tasks), perk, _ in product(tasks_by_title.items(), perks, range(40))
    ]
    offers_df = make_sightings_df(spark, [*offers, {"id": "blank"}])

    theme_weights = description_themes(warehouse, offers_df, nb_themes=2).toPandas()
    top_themes = theme_weights.loc[
        theme_weights.groupby("id").weight.idxmax()
    ].set_index("id")
    assert top_themes.theme["blank"] == NO_THEME
    for i, offer in enumerate(offers):
        assert set(top_themes.label[str(i)].split(", ")) == set(
            tasks_by_title[offer["intitule"]]
        )


def test_themes_are_detected_within_single_role(spark, warehouse):
    texts = ["rapports indicateurs graphiques", "flux entrepôts chargements"]
    offers = [
        {"intitule": "Data Analyst", "description": f"{text} {letter * 3}"}
        for letter, text in product("abcdefghijkl", texts)
    ]
    theme_weights = description_themes(
        warehouse, make_sightings_df(spark, offers), nb_themes=2
    ).toPandas()
    top_themes = (
        theme_weights.loc[theme_weights.groupby("id").weight.idxmax()]
        .set_index("id")
        .theme
    )
    assert top_themes["0"] != top_themes["1"]
    assert all(top_themes[str(i)] == top_themes[str(i % 2)] for i in range(len(offers)))


def test_theme_weights_sum_to_one_for_every_offer(spark, data_dir):
    totals = (
        models.description_themes(spark, data_dir).toPandas().groupby("id").weight.sum()
    )
    assert list(totals.index) == offer_ids(data_dir)
    assert np.allclose(totals, 1)

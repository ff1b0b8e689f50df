"""DuckDB SQL equivalents of the queries in :mod:`vivier.queries.market`."""

from vivier.queries.bronze_sql import HARMONIZED_RECORDS
from vivier.queries.shared_sql import (
    FOUND_SKILLS,
    LATEST_VERSIONS,
    OFFER_SKILLS,
    passes,
    null_if_missing,
    quoted,
    is_valid_id,
)
from vivier.rules import DEFAULT_RULES

_NB_WITH_SKILLS = f"(SELECT count(DISTINCT id_offre) FROM {OFFER_SKILLS})"

SKILL_DEMAND_FROM_RAW = f"""
WITH offers AS (
    SELECT * FROM ({HARMONIZED_RECORDS}) WHERE {passes()} AND {is_valid_id("id")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, source DESC, pos DESC) = 1
)
SELECT competence_tech, count(*) AS nb_demandes, count(*) / (SELECT count(*) FROM offers) AS share,
    row_number() OVER (ORDER BY count(*) DESC, competence_tech) AS rang
FROM (SELECT unnest({FOUND_SKILLS}) AS competence_tech FROM offers) GROUP BY competence_tech
"""

TOP_COMPANIES_PER_SKILL = f"""
SELECT competence_tech, zone_geographique,
    (row_number() OVER (market ORDER BY nb_offres DESC, nom_entreprise))::INT AS rang,
    nom_entreprise, nb_offres, nb_offres / sum(nb_offres) OVER market AS share
FROM (SELECT competence_tech, zone_geographique, nom_entreprise, count(*) AS nb_offres
      FROM {OFFER_SKILLS}
      WHERE {null_if_missing("nom_entreprise")} IS NOT NULL AND {null_if_missing("zone_geographique")} IS NOT NULL
      GROUP BY ALL)
WINDOW market AS (PARTITION BY competence_tech, zone_geographique) QUALIFY rang <= 5
"""

COMPANY_PROFILES = f"""
WITH companies AS (
    SELECT {null_if_missing("trim(nom_entreprise)")} AS name, count(*) AS nb_offres,
        count(DISTINCT {null_if_missing("trim(localisation)")}) AS nb_localisations,
        min(date_insertion) AS first_insertion, max(date_insertion) AS last_insertion
    FROM silver_offres GROUP BY ALL
), skills AS (
    SELECT name, array_to_string(list(competence_tech ORDER BY nb DESC, competence_tech)[:3], ', ')
        AS main_skills
    FROM (SELECT trim(nom_entreprise) AS name, competence_tech, count(*) AS nb
          FROM {OFFER_SKILLS} GROUP BY ALL)
    GROUP BY name
)
SELECT name AS nom_entreprise, * EXCLUDE (name)
FROM companies LEFT JOIN skills USING (name) WHERE name IS NOT NULL
"""

SKILL_TREND_MONTHLY = f"""
WITH months AS (
    SELECT date_trunc('month', date_insertion)::DATE AS mois, count(*) AS total
    FROM silver_offres GROUP BY ALL
), grid AS (
    SELECT competence_tech, mois,
        count(*) FILTER (date_trunc('month', date_insertion) = mois) AS nb_offres,
        nb_offres / any_value(total) AS share
    FROM {OFFER_SKILLS}, months GROUP BY competence_tech, mois
)
SELECT grid.*, previous.share AS previous_share, (row_number() OVER (
    PARTITION BY grid.mois ORDER BY grid.nb_offres DESC, grid.competence_tech))::INT AS rang
FROM grid LEFT JOIN grid previous ON previous.competence_tech = grid.competence_tech
    AND previous.mois = grid.mois - INTERVAL 1 MONTH
"""

SKILL_PAIRS = f"""
WITH skills AS (
    SELECT id_offre, competence_tech AS skill, count(*) OVER (PARTITION BY competence_tech) AS nb
    FROM {OFFER_SKILLS}
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS nb_offres, a.nb AS nb_a, b.nb AS nb_b,
    count(*) * {_NB_WITH_SKILLS} / (a.nb * b.nb) AS lift
FROM skills a JOIN skills b ON a.id_offre = b.id_offre AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.nb, b.nb
"""

SKILL_BUNDLES = f"""
WITH RECURSIVE skills AS (SELECT id_offre, competence_tech AS skill FROM {OFFER_SKILLS}),
subsets AS (
    SELECT id_offre, skill AS bundle, skill AS greatest_skill, 1 AS nb_skills FROM skills
    UNION ALL
    SELECT id_offre, bundle || ', ' || skill, skill, nb_skills + 1
    FROM subsets JOIN skills USING (id_offre) WHERE skill > greatest_skill
)
SELECT bundle, nb_skills, count(*) AS nb_offres, count(*) / {_NB_WITH_SKILLS} AS support
FROM subsets WHERE nb_skills > 1 GROUP BY bundle, nb_skills
HAVING count(*) * 100 >= {_NB_WITH_SKILLS}
"""

UNLISTED_SKILL_CANDIDATES = rf"""
WITH offers AS (SELECT description, len({FOUND_SKILLS}) >= 4 AS rich FROM {LATEST_VERSIONS}),
counts AS (
    SELECT word, count(*) AS nb_offres, count(*) FILTER (rich) AS nb_rich,
        nb_rich / nb_offres AS rich_share
    FROM (SELECT rich,
            unnest(list_distinct(regexp_extract_all(lower(description), '[\pL\pN_]+'))) AS word
          FROM offers)
    WHERE length(word) > 1 AND word NOT IN ({", ".join(map(quoted, DEFAULT_RULES.skills))})
    GROUP BY word HAVING count(*) * 200 >= (SELECT count(*) FROM offers)
)
SELECT *, (row_number() OVER (ORDER BY rich_share DESC, nb_offres DESC, word))::INT AS rang
FROM counts QUALIFY rang <= 50
"""

# Ties between neighbours are broken arbitrarily, so return the scores without neighbour IDs.
BEST_SIMILARITIES = f"""
WITH skills AS (SELECT *, count(*) OVER (PARTITION BY id_offre) AS size FROM {OFFER_SKILLS}),
pairs AS (
    SELECT a.id_offre, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM skills a JOIN skills b USING (zone_geographique, competence_tech)
    WHERE a.id_offre <> b.id_offre GROUP BY a.id_offre, b.id_offre, a.size, b.size
)
SELECT id_offre,
    (row_number() OVER (PARTITION BY id_offre ORDER BY similarity DESC))::INT AS rang, similarity
FROM pairs QUALIFY rang <= 5
"""

MONTHLY_SALARIES = r"""
WITH stated AS (
    SELECT id_offre, unnest(regexp_extract(salaire,
        '^(Mensuel|Annuel|Horaire) de (\d+(?:[.,]\d+)?) Euros(?: à (\d+(?:[.,]\d+)?) Euros)?',
        ['period', 'a', 'b']))
    FROM silver_offres
), monthly AS (
    SELECT id_offre, nullif(period, '') AS periode, list_transform([a, b], lambda amount:
        try_cast(replace(amount, ',', '.') AS DOUBLE)
        * CASE period WHEN 'Horaire' THEN 151.67::DOUBLE ELSE 1 END
        / CASE period WHEN 'Annuel' THEN 12 ELSE 1 END) AS amounts
    FROM stated
)
SELECT id_offre, periode, list_min(amounts) AS mensuel_min, list_max(amounts) AS mensuel_max,
    (mensuel_min + mensuel_max) / 2 AS mensuel
FROM monthly
"""

SALARY_BY_SKILL = f"""
SELECT competence_tech, zone_geographique, count(*) AS nb_offres, count(mensuel) AS nb_with_pay,
    quantile_cont(mensuel, 0.25) AS p25, quantile_cont(mensuel, 0.5) AS median,
    quantile_cont(mensuel, 0.75) AS p75
FROM {OFFER_SKILLS} JOIN ({MONTHLY_SALARIES}) USING (id_offre)
WHERE zone_geographique IS NOT NULL GROUP BY ALL
"""

PAY_OUTLIERS = f"""
SELECT *,
    CASE WHEN mensuel / 12 BETWEEN median / 4 AND median * 4 THEN mensuel / 12 END AS corrected
FROM (SELECT id_offre, coalesce(nullif(nature_contrat, ''), 'Non renseigné') AS nature, salaire,
        mensuel, median(mensuel) OVER (PARTITION BY nature)
      FROM silver_offres JOIN ({MONTHLY_SALARIES}) USING (id_offre)
) AS paid(id_offre, nature_contrat, salaire, mensuel, median)
WHERE mensuel NOT BETWEEN median / 4 AND median * 4
"""

SKILL_PAY_PREMIUM = f"""
WITH paid AS (
    SELECT id_offre, nom_entreprise, ln(mensuel) AS pay
    FROM silver_offres JOIN ({MONTHLY_SALARIES}) USING (id_offre)
    WHERE mensuel > 0 AND {null_if_missing("nom_entreprise")} IS NOT NULL
        AND id_offre NOT IN (SELECT id_offre FROM ({PAY_OUTLIERS}))
), design AS (
    SELECT paid.*, competence_tech, (asked IS NOT NULL)::INT AS asks,
        asks - avg(asks) OVER (PARTITION BY nom_entreprise, competence_tech) AS centred
    FROM paid CROSS JOIN (SELECT DISTINCT competence_tech FROM {OFFER_SKILLS})
    LEFT JOIN (SELECT id_offre, competence_tech, true AS asked FROM {OFFER_SKILLS})
        USING (id_offre, competence_tech)
)
SELECT competence_tech, count(DISTINCT nom_entreprise) AS nb_entreprises,
    sum(asks)::BIGINT AS nb_offres, exp(regr_slope(pay, centred)) AS pay_ratio
FROM design WHERE centred <> 0 GROUP BY ALL
"""

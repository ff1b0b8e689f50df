"""DuckDB SQL equivalents of the queries in :mod:`vivier.queries.marts`."""

from vivier.functions.links import FRANCE_TRAVAIL_PAGE
from vivier.queries.shared_sql import SKILL_MENTIONS, null_if_missing

_PUBLISHED = r"""try_strptime(
    CASE WHEN regexp_full_match(trim(date_publication),
        '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?')
    THEN replace(regexp_extract(trim(date_publication), '^.{10}(.[\d:]+(\.\d{1,6})?)?'), 'T', ' ')
    END, ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])"""

STG_OFFRES = f"""
SELECT id_offre, trim(titre_poste) AS titre_poste,
    coalesce(trim(nom_entreprise), 'Non renseigné') AS nom_entreprise,
    trim(localisation) AS localisation,
    coalesce(trim(zone_geographique), 'Île-de-France') AS zone_geographique,
    type_contrat, duree_contrat, nature_contrat, salaire, competences_tech,
    coalesce(url_offre, '{FRANCE_TRAVAIL_PAGE}' || id_offre) AS url_offre,
    {_PUBLISHED} AS date_publication, date_insertion
FROM silver_offres
"""

FACT_OFFRES = f"""
SELECT id_offre, md5(nom_entreprise) AS id_entreprise, md5(localisation) AS id_localisation,
    * EXCLUDE (id_offre, nom_entreprise, localisation, zone_geographique)
FROM ({STG_OFFRES})
"""

DIM_ENTREPRISES = f"""
SELECT md5(nom_entreprise) AS id_entreprise, nom_entreprise FROM ({STG_OFFRES}) GROUP BY ALL
"""

DIM_LOCALISATIONS = f"""
SELECT md5(localisation) AS id_localisation, localisation, zone_geographique
FROM ({STG_OFFRES}) GROUP BY ALL
"""

DIM_COMPETENCES = f"""
SELECT md5(competence_tech) AS id_competence, competence_tech AS nom_competence
FROM {SKILL_MENTIONS} GROUP BY ALL
"""

OFFER_SKILL_BRIDGE = f"""
SELECT DISTINCT id_offre, md5(competence_tech) AS id_competence FROM {SKILL_MENTIONS}
"""

STAR_JOIN = f"""
SELECT id_offre, titre_poste, nom_entreprise, l.localisation, l.zone_geographique, date_publication
FROM ({STG_OFFRES}) s LEFT JOIN ({DIM_LOCALISATIONS}) l ON s.localisation = l.localisation
"""

OFFER_CUBE = f"""
SELECT grouping(zone_geographique, nature_contrat, mois)::INT AS rolled_up,
    zone_geographique, nature_contrat, mois, count(*) AS nb_offres,
    count(DISTINCT {null_if_missing("nom_entreprise")}) AS nb_entreprises
FROM (SELECT *, date_trunc('month', date_publication)::DATE AS mois FROM ({STG_OFFRES}))
GROUP BY CUBE (zone_geographique, nature_contrat, mois) HAVING count(*) > 0
"""

KEY_CHECKS = "SELECT *, failures = 0 AS passed FROM ({})".format(
    " UNION ALL ".join(
        f"""SELECT 'not_null_{name}_{key}' AS test, count(*) AS nb_rows,
                count(*) - count({key}) AS failures FROM ({table})
            UNION ALL
            SELECT 'unique_{name}_{key}', count(*), count(DISTINCT {key}) FILTER (copies > 1)
            FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS copies FROM ({table}))"""
        for name, key, table in (
            ("fact_offres", "id_offre", FACT_OFFRES),
            ("dim_entreprises", "id_entreprise", DIM_ENTREPRISES),
            ("dim_competences", "id_competence", DIM_COMPETENCES),
        )
    )
)

ZONE_CONFLICTS = f"""
SELECT *, first(zone_geographique) OVER (
        PARTITION BY localisation ORDER BY nb_offres DESC, zone_geographique) AS majority_zone,
    CASE WHEN regexp_matches(localisation, '59|Lille') THEN 'Lille / Nord'
        ELSE 'Île-de-France' END AS rule_zone
FROM (SELECT localisation, zone_geographique, count(*) AS nb_offres FROM ({STG_OFFRES})
      GROUP BY ALL)
QUALIFY count(localisation) OVER (PARTITION BY localisation) > 1
"""

SKILLS_BY_COMPANY_AND_ZONE = f"""
SELECT o.nom_entreprise, o.zone_geographique, competence_tech AS nom_competence,
    count(DISTINCT id_offre) AS nb_offres, max(o.date_publication) AS last_publication
FROM ({STAR_JOIN}) o JOIN {SKILL_MENTIONS} USING (id_offre) GROUP BY ALL
"""

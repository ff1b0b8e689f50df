"""DuckDB SQL equivalents of the queries in :mod:`vivier.queries.dashboard`."""

from vivier.queries.shared_sql import SKILL_MENTIONS, null_if_missing

_ZONES = (
    "(SELECT zone_geographique, count(*) AS nb_offres FROM silver_offres GROUP BY ALL)"
)
_COMPANIES = """(
    SELECT nom_entreprise, count(*) AS nb_offres FROM silver_offres
    GROUP BY ALL HAVING nom_entreprise <> 'Non renseigné')"""
_SKILLS = f"(SELECT competence_tech, count(*) AS nb_demandes FROM {SKILL_MENTIONS} GROUP BY ALL)"
_NEWEST_FIRST = (
    f"ORDER BY {null_if_missing('date_publication')} DESC NULLS LAST, id_offre"
)

GOLD_VIEW_ROWS = f"""
SELECT 'gold_offres_par_zone' AS view_name, zone_geographique AS label, nb_offres AS nb
FROM {_ZONES}
UNION ALL SELECT 'gold_top_entreprises', * FROM {_COMPANIES}
UNION ALL SELECT 'gold_top_competences', * FROM {_SKILLS}
"""

SKILL_DEMAND = f"""
SELECT *, row_number() OVER (ORDER BY nb_demandes DESC, competence_tech) AS rang FROM {_SKILLS}
"""

HEADLINE_FIGURES = f"""
SELECT count(*) AS nb_offres, count(DISTINCT {null_if_missing("nom_entreprise")}) AS nb_entreprises,
    count(DISTINCT {null_if_missing("zone_geographique")}) AS nb_zones,
    coalesce((SELECT upper(competence_tech) FROM ({SKILL_DEMAND}) WHERE rang = 1), 'N/A')
        AS top_skill
FROM silver_offres
"""

TOP_SKILLS = f"""
SELECT scope, zone_geographique, (row_number() OVER (PARTITION BY scope, zone_geographique
        ORDER BY nb_demandes DESC, competence_tech))::INT AS rang, competence_tech, nb_demandes
FROM (SELECT 'zone' AS scope, zone_geographique, competence_tech, count(*) AS nb_demandes
      FROM {SKILL_MENTIONS} GROUP BY ALL
      UNION ALL SELECT 'all', NULL, * FROM {_SKILLS})
QUALIFY rang <= 10
"""

TOP_COMPANIES = f"""
SELECT *, row_number() OVER (ORDER BY nb_offres DESC, nom_entreprise) AS rang FROM {_COMPANIES}
"""

ZONE_SHARE = f"""
SELECT *, nb_offres / (SELECT count(*) FROM silver_offres) AS share,
    row_number() OVER (ORDER BY nb_offres DESC, zone_geographique NULLS LAST) AS rang
FROM {_ZONES}
"""

FACET_VALUES = """
SELECT * FROM (SELECT 'zone' AS facet, zone_geographique AS value FROM silver_offres
               UNION SELECT 'entreprise', nom_entreprise FROM silver_offres)
WHERE value IS NOT NULL
"""

OFFER_LIST = f"""
SELECT row_number() OVER ({_NEWEST_FIRST}) AS rang, id_offre, titre_poste, nom_entreprise,
    localisation, duree_contrat, competences_tech, url_offre, date_publication
FROM silver_offres
"""

SEARCH_MATCHES = """
    (zones IS NULL OR list_contains(zones, zone_geographique))
    AND (coalesce(len(companies), 0) = 0 OR list_contains(companies, nom_entreprise))
    AND (coalesce(keyword, '') = ''
        OR contains(lower(nullif(titre_poste, 'Non renseigné')), lower(keyword))
        OR contains(lower(nullif(competences_tech, 'Non renseigné')), lower(keyword))
        OR contains(lower(nullif(nom_entreprise, 'Non renseigné')), lower(keyword)))"""

SEARCH_HITS = f"""
SELECT search_id, id_offre, titre_poste, nom_entreprise
FROM dashboard_searches JOIN silver_offres ON {SEARCH_MATCHES}
"""

SEARCH_FIRST_PAGES = f"""
SELECT search_id,
    (count(id_offre) OVER (PARTITION BY search_id {_NEWEST_FIRST}))::INT AS rang,
    count(id_offre) OVER (PARTITION BY search_id) AS nb_hits,
    id_offre, titre_poste, url_offre, date_publication
FROM dashboard_searches LEFT JOIN silver_offres ON {SEARCH_MATCHES}
QUALIFY rang <= 20
"""

"""DuckDB SQL for the exact values that :mod:`vivier.queries.estimates` approximates."""

from vivier.queries.marts_sql import STG_OFFRES
from vivier.queries.shared_sql import null_if_missing, is_valid_id

EXACT_DISTINCT_COUNTS = f"""
SELECT source, date_trunc('month', run_ts)::DATE AS mois, count(*) AS nb_rows,
    count(DISTINCT id) FILTER ({is_valid_id("id")}) AS nb_offres,
    count(DISTINCT {null_if_missing("entreprise_nom")}) AS nb_entreprises
FROM unified_offers GROUP BY ROLLUP (source, mois)
"""

EXACT_EMPLOYER_ROWS = f"""
SELECT entreprise_nom, count(*) AS nb_rows FROM unified_offers
WHERE {null_if_missing("entreprise_nom")} IS NOT NULL GROUP BY ALL
"""

SORTED_DETECTION_LAGS = f"""
SELECT zone_geographique, date_trunc('month', date_insertion)::DATE AS mois,
    list_sort(list((epoch_us(date_insertion) - epoch_us(date_publication)) / 3.6e9)) AS hours
FROM ({STG_OFFRES}) WHERE date_publication IS NOT NULL GROUP BY ALL
"""

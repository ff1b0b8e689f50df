"""DuckDB SQL equivalents of the queries in :mod:`vivier.queries.loads`."""

from vivier import schemas
from vivier.queries.shared_sql import RUN_TS, LATEST_SNAPSHOT, link, is_valid_id

_INSERT_ONLY_COLUMNS = (
    "type_contrat",
    "nature_contrat",
    "date_publication",
    "date_insertion",
)
_UPDATABLE_COLUMNS = [
    name for name in schemas.OFFERS.names[1:] if name not in _INSERT_ONLY_COLUMNS
]


def deduplicate_lines_sql(relation: str) -> str:
    """Build a subquery that keeps the last row per snapshot and valid ID."""
    return f"""(
        SELECT * FROM {relation} WHERE {is_valid_id("id_offre")}
        QUALIFY row_number() OVER (PARTITION BY run_ts, id_offre ORDER BY line_no DESC) = 1)"""


def batch(relation: str, inserted_at: str = RUN_TS) -> str:
    """Build a subquery of Silver rows with repaired URLs, a zone and an insertion timestamp."""
    return f"""(
        SELECT * REPLACE ({link("id_offre")} AS url_offre), {inserted_at} AS date_insertion,
            CASE WHEN contains(localisation, '59') OR contains(localisation, 'Lille')
                THEN 'Lille / Nord' ELSE 'Île-de-France' END AS zone_geographique
        FROM {relation})"""


def upsert_sql(target: str, source: str) -> str:
    """Build a subquery of the offer table after an upsert. ``source`` must have one row per ID."""
    select_list = ", ".join(
        (
            f"CASE WHEN s.id_offre IS NULL THEN b.{name} ELSE s.{name} END AS {name}"
            if name in _INSERT_ONLY_COLUMNS
            else f"CASE WHEN b.id_offre IS NULL THEN s.{name} ELSE b.{name} END AS {name}"
        )
        for name in schemas.OFFERS.names
    )
    return f"(SELECT {select_list} FROM {target} s FULL JOIN {source} b ON s.id_offre = b.id_offre)"


_BATCH = batch(deduplicate_lines_sql(LATEST_SNAPSHOT))

LOADED_OFFERS = f"SELECT * FROM {upsert_sql('silver_offres', _BATCH)}"

REPLAYED_OFFERS = f"""
WITH lines AS {batch(deduplicate_lines_sql("silver_snapshots"), "run_ts")},
oldest AS (FROM lines QUALIFY run_ts = min(run_ts) OVER (PARTITION BY id_offre)),
newest AS (FROM lines QUALIFY run_ts = max(run_ts) OVER (PARTITION BY id_offre))
SELECT * FROM {upsert_sql(upsert_sql("silver_offres", "oldest"), "newest")}
"""

NEW_OFFERS = f"""
SELECT id_offre, line_no, titre_poste, nom_entreprise,
    count(*) OVER (PARTITION BY id_offre) AS nb_lines,
    id_offre NOT IN (SELECT id_offre FROM notified_ids) AS to_notify
FROM (SELECT DISTINCT * FROM {LATEST_SNAPSHOT})
WHERE {is_valid_id("id_offre")} AND id_offre NOT IN (SELECT id_offre FROM silver_offres)
QUALIFY line_no = min(line_no) OVER (PARTITION BY id_offre)
"""

LOAD_STATS = f"""
WITH effects AS (
    SELECT s.id_offre IS NULL AS inserted,
        {" OR ".join(f"b.{name} IS DISTINCT FROM s.{name}" for name in _UPDATABLE_COLUMNS)} AS differs
    FROM {_BATCH} b LEFT JOIN silver_offres s ON s.id_offre = b.id_offre
)
SELECT (SELECT count(*) FROM silver_offres) AS nb_before,
    (SELECT count(*) FROM ({LOADED_OFFERS})) AS nb_after,
    count(*) FILTER (inserted) AS nb_inserted,
    count(*) FILTER (NOT inserted AND differs) AS nb_changed,
    count(*) FILTER (NOT inserted AND NOT differs) AS nb_unchanged,
    (SELECT count(DISTINCT line_no) FROM {LATEST_SNAPSHOT}) - count(*) AS nb_dropped
FROM effects
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN earlier.{name} IS DISTINCT FROM later.{name} THEN '{name}' END"
    for name in schemas.SILVER.names[1:]
)

SNAPSHOT_CHANGES = f"""
WITH steps AS (
    SELECT run_ts AS step, lag(run_ts) OVER (ORDER BY run_ts) AS previous
    FROM (SELECT DISTINCT run_ts FROM silver_snapshots) QUALIFY previous IS NOT NULL
), lines AS {deduplicate_lines_sql("silver_snapshots")},
earlier AS (FROM lines JOIN steps ON run_ts = previous),
later AS (FROM lines JOIN steps ON run_ts = step),
compared AS (
    SELECT step AS run_ts, id_offre, concat_ws(',', {_CHANGED_COLUMNS}) AS differing,
        CASE WHEN earlier.line_no IS NULL THEN 'added'
             WHEN later.line_no IS NULL THEN 'removed' ELSE 'edited' END AS change
    FROM earlier FULL JOIN later USING (step, id_offre)
)
SELECT run_ts, id_offre, change, CASE WHEN change = 'edited' THEN differing END AS changed_columns
FROM compared WHERE change <> 'edited' OR differing <> ''
"""

SNAPSHOT_KEY_VIOLATIONS = """
SELECT run_ts, CASE WHEN id_offre IS NULL THEN 'not_null' ELSE 'unique' END AS test, id_offre,
    count(*) AS nb_rows
FROM silver_snapshots GROUP BY run_ts, id_offre HAVING id_offre IS NULL OR count(*) > 1
"""

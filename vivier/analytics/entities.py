"""Entity resolution for vacancies with multiple IDs and employers with multiple spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.functions.text import NOT_PROVIDED, digest, is_usable_id
from vivier.operators.reports import count_desc_order
from vivier.relational.components import group_nodes_by_link
from vivier.relational.lookups import look_up
from vivier.relational.ranking import add_global_row_number
from vivier.relational.rows import spread_out
from vivier.scratch import stage
from vivier.session import run_concurrently

# Shorter descriptions are boilerplate shared by unrelated vacancies.
MIN_LINK_DESCRIPTION_LENGTH = 100

# Words in an employer's name that only state its legal form.
LEGAL_FORMS = ("groupe", "sa", "sas", "sarl")

# In shorter names, a one-character difference indicates a different employer rather than a typo.
MIN_LENGTH_FOR_TYPOS = 10


def _with_component(
    df: DataFrame, node_col: str, salt_col: str, links: DataFrame
) -> DataFrame:
    """Add the connected ``component`` of ``node_col``; ``salt_col`` distinguishes a node's rows."""
    components = group_nodes_by_link(links).withColumnRenamed("node", node_col)
    joined = look_up(df, components, [node_col], salt_col, "left")
    return joined.withColumn("component", F.coalesce("component", node_col))


def vacancy_links(sightings: DataFrame) -> DataFrame:
    """Pair each ID (``node``) with a hash (``link``) of each of its long descriptions and URLs."""
    valid_sightings = sightings.filter(is_usable_id("id"))
    description = F.col("description")
    url = F.col("url_offre")
    page_url = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    match_keys = F.array(
        F.when(
            F.length(description) >= MIN_LINK_DESCRIPTION_LENGTH,
            digest(F.concat(F.lit("text:"), description)),
        ),
        F.when(url.startswith("http"), digest(page_url)),
    )
    links = valid_sightings.select(
        F.col("id").alias("node"), F.explode(match_keys).alias("link")
    )
    return links.dropna().distinct()


def _build_listings(sightings: DataFrame) -> DataFrame:
    """Return one row per ID and job board, with its first run and its vacancy's component."""
    valid_sightings = sightings.filter(is_usable_id("id"))
    listings = valid_sightings.groupBy("id", "source").agg(
        F.min("run_ts").alias("run_ts")
    )
    return _with_component(listings, "id", "source", vacancy_links(sightings))


def _aggregate_vacancies(listings: DataFrame) -> DataFrame:
    return listings.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.count_distinct("id").alias("nb_ids"),
        F.sort_array(F.collect_set("source")).alias("boards"),
        F.min(F.struct("run_ts", "source"))["source"].alias("first_source"),
    )


def vacancy_groups(sightings: DataFrame) -> DataFrame:
    """Map each ID to its vacancy group, identified by the group's smallest ID.

    IDs are grouped if they ever shared a long description or an application URL.
    """
    listings = stage(_build_listings(sightings), "listings")
    vacancies = _aggregate_vacancies(listings).select(
        "component", "group_id", "nb_ids", F.size("boards").alias("nb_sources")
    )
    members = listings.select("id", "component").distinct()
    vacancies = stage(vacancies, "vacancies")
    return look_up(members, vacancies, ["component"], "id", census="nb_ids").drop(
        "component"
    )


def board_overlap(sightings: DataFrame) -> DataFrame:
    """Count vacancies and IDs by job board combination and the board that listed them first."""
    return (
        _aggregate_vacancies(_build_listings(sightings))
        .groupBy(F.array_join("boards", "+").alias("sources"), "first_source")
        .agg(F.count("*").alias("nb_vacancies"), F.sum("nb_ids").alias("nb_ids"))
    )


def normalize_employer_name(name: Column | str) -> Column:
    """Lowercase an employer name and remove punctuation, spaces and legal forms."""
    tokens = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_join(F.filter(tokens, lambda token: ~token.isin(*LEGAL_FORMS)), "")


def _typo_blocking_keys(normalized_names: DataFrame) -> DataFrame:
    """Build blocking keys by substituting or inserting a wildcard at each position of a name.

    Two names share a key if and only if their edit distance is one, so there are no candidate
    pairs to generate and verify. Nearly all keys are unique to one name. These are filtered out by
    counting their hashes, and only the shared keys are passed on as strings.
    """
    name = F.col("form")
    position = F.col("place")
    width = F.col("width")
    pattern = F.concat(
        F.left(name, position), F.lit("?"), F.substr(name, position + width + 1)
    )
    patterns = (
        spread_out(
            normalized_names.filter(F.length(name) >= MIN_LENGTH_FOR_TYPOS),
            F.xxhash64(name),
        )
        .withColumn("width", F.explode(F.lit([0, 1])))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.length(name) - width)))
        .select(
            name.alias("node"), pattern.alias("link"), F.xxhash64(pattern).alias("hash")
        )
    )
    shared_hashes = stage(
        patterns.groupBy("hash").count().filter(F.col("count") > 1), "shared-patterns"
    )
    return look_up(patterns, shared_hashes, ["hash"], "node", census="count").select(
        "node", "link"
    )


def employer_name_groups(sightings: DataFrame) -> DataFrame:
    """Map each spelling of an employer to its canonical name, the most frequent spelling."""
    name_col = "entreprise_nom"
    counts = sightings.filter(F.col(name_col) != NOT_PROVIDED).groupBy(name_col)
    counts = counts.agg(F.count("*").alias("nb_rows")).withColumn(
        "form", normalize_employer_name(name_col)
    )
    spellings = stage(counts, "spellings").filter(F.col("form") != "")
    links = _typo_blocking_keys(spellings.select("form").distinct())
    spellings = _with_component(spellings, "form", name_col, links)
    employers = spellings.groupBy("component").agg(
        F.min(F.struct(-F.col("nb_rows"), name_col))[name_col].alias("canonical_name"),
        F.count("*").alias("nb_names"),
    )
    employers = stage(employers, "employers")
    resolved = look_up(spellings, employers, ["component"], name_col, census="nb_names")
    return resolved.select(name_col, "canonical_name", "nb_rows", "nb_names")


def employer_ranking(sightings: DataFrame) -> DataFrame:
    """Rank employers by vacancy count, merging spellings and deduplicating repostings."""
    spellings, vacancies = run_concurrently(
        sightings.sparkSession,
        lambda: stage(employer_name_groups(sightings), "spellings"),
        lambda: stage(
            _build_listings(sightings).select("id", "component").distinct(), "vacancies"
        ),
    )
    adverts = sightings.select("id", "entreprise_nom").distinct()
    adverts = look_up(
        adverts, vacancies, ["id"], spread_by="entreprise_nom", census=sightings
    )
    adverts = look_up(
        adverts, spellings, ["entreprise_nom"], spread_by="id", census="nb_rows"
    )
    employers = adverts.groupBy("canonical_name", "nb_names").agg(
        F.count_distinct("id").alias("nb_ids"),
        F.count_distinct("component").alias("nb_vacancies"),
    )
    return add_global_row_number(
        employers, count_desc_order("canonical_name", "nb_vacancies")
    )

"""Normalize job title variants into named roles.

Roles are learned from the titles. A title's heading is its first part, with contract, gender and
seniority terms removed. A recurring heading becomes a role, unless it only adds words to a more
frequent one, as "data analyst finance" does. Each title is then assigned its best-matching role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.analytics.pay import QUARTILES, with_monthly_pay
from vivier.functions.text import concat_lower
from vivier.operators.harmonize import get_latest_versions
from vivier.relational.lookups import look_up
from vivier.relational.percentiles import exact_percentiles
from vivier.scratch import stage

OTHER_ROLE = "Autre"

# Minimum offer count for a heading to become a role, regardless of the size of the dataset.
MIN_OFFERS = 2

# Title words unrelated to the role: contract, duration, seniority, gender, urgency.
FILLER_WORDS = """
    alternance alternant alternante apprenti apprentie apprentissage professionnalisation contrat
    stage stagiaire cdi cdd intérim interim freelance en apprentice apprenticeship intern internship
    mois an ans months years junior senior confirmé confirmée débutant h f x m e urgent
""".split()

# Prepositions, articles and conjunctions to drop, and canonical forms of French or feminine words.
LINKING_WORDS = ("de", "du", "des", "d", "la", "le", "l", "et", "of", "and")
SYNONYMS = {
    "donnee": "data",
    "donnees": "data",
    "analyste": "analyst",
    "ingenieur": "engineer",
    "ingenieure": "engineer",
    "developpeur": "developer",
    "developpeuse": "developer",
    "assistante": "assistant",
    "consultante": "consultant",
    "chargee": "charge",
    "cheffe": "chef",
}

_PART_SEPARATOR_PATTERN = r"\p{Zs}[-–—/\\]\p{Zs}|[|()\[\],:;\n]"


def _extract_content_words(text: Column) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+['’]?"), 0)
    return F.filter(tokens, lambda word: ~word.isin(FILLER_WORDS))


def _strip_accents(word: Column) -> Column:
    return F.translate(
        F.regexp_replace(word, r"[\p{M}'’]", ""), "àâçéèêëîïôùû", "aaceeeeiiouu"
    )


def _normalize_word_set(word_list: Column) -> Column:
    """Strip accents, map synonyms, drop linking words, and return the sorted distinct words."""
    synonym_map = F.map_from_arrays(
        F.lit(list(SYNONYMS)), F.lit(list(SYNONYMS.values()))
    )
    unaccented = F.transform(word_list, _strip_accents)
    normalized = F.transform(
        unaccented, lambda word: F.coalesce(F.try_element_at(synonym_map, word), word)
    )
    return F.sort_array(F.array_except(normalized, F.lit(list(LINKING_WORDS))))


def _parse_titles(offers: DataFrame) -> DataFrame:
    parts = F.transform(
        F.split(concat_lower("intitule"), _PART_SEPARATOR_PATTERN),
        _extract_content_words,
    )
    titles = offers.groupBy("intitule").agg(F.count("*").alias("nb_offres"))
    heading = F.get("parts", 0)
    return titles.withColumn(
        "parts", F.filter(parts, lambda part: F.size(part) > 0)
    ).select(
        "intitule",
        "nb_offres",
        F.regexp_replace(F.array_join(heading, " "), "(['’]) ", "$1").alias("heading"),
        _normalize_word_set(heading).alias("heading_words"),
        _normalize_word_set(F.flatten("parts")).alias("all_words"),
    )


def _find_recurring_headings(titles: DataFrame, min_offers: int) -> DataFrame:
    """Return a staged table of recurring headings: ``role``, ``nb``, ``words`` (rarest first)."""
    variants = titles.filter(F.size("heading_words") > 0).groupBy(
        "heading_words", "heading"
    )
    top_variant = F.max(F.struct("nb", "heading"))["heading"]
    role = F.concat(
        F.upper(F.substring(top_variant, 1, 1)), F.substr(top_variant, F.lit(2))
    ).alias("role")
    headings = variants.agg(F.sum("nb_offres").alias("nb")).groupBy("heading_words")
    headings = headings.agg(F.sum("nb").alias("nb"), role).filter(
        F.col("nb") >= min_offers
    )

    title_words = titles.select(F.explode("all_words").alias("word"))
    word_counts = stage(title_words.groupBy("word").count(), "words")
    words = headings.select("role", "nb", F.explode("heading_words").alias("word"))
    words_by_rarity = F.sort_array(F.collect_list(F.struct("count", "word")))[
        "word"
    ].alias("words")
    grouped = look_up(words, word_counts, ["word"], "role", census="count").groupBy(
        "role", "nb"
    )
    return stage(grouped.agg(words_by_rarity), "headings")


def _index_by_rarest_words(headings: DataFrame, num_words: Column | int) -> DataFrame:
    """Use each heading's rarest words as blocking keys, to limit fan-out on words like "data"."""
    return headings.withColumn("word", F.explode(F.slice("words", 1, num_words)))


def _select_roles(headings: DataFrame) -> DataFrame:
    """Drop headings that only add words to a more frequent multi-word heading."""
    base_headings = _index_by_rarest_words(headings.filter(F.size("words") > 1), 1)
    base_headings = base_headings.select(
        "word", F.struct("role", "nb", "words").alias("shorter")
    )
    pairs = look_up(
        _index_by_rarest_words(headings, F.size("words")),
        base_headings,
        ["word"],
        "role",
    )
    base_ranks_higher = F.struct(-F.col("shorter.nb"), "shorter.role") < F.struct(
        -F.col("nb"), "role"
    )
    extensions = pairs.filter(
        base_ranks_higher & (F.size(F.array_except("shorter.words", "words")) == 0)
    )
    return stage(headings.join(extensions, "role", "left_anti"), "roles")


def assign_title_roles(offers: DataFrame, min_offers: int = MIN_OFFERS) -> DataFrame:
    """Return one row per distinct title in ``offers``, with its ``role`` and offer count.

    Prefer a role fully matched in the heading, then one fully matched in the title, then the best
    partial match covering over half the role's words. Any match includes a word from the role's
    rarer half, so only those words are used as join keys.
    """
    titles = stage(_parse_titles(offers), "titles")
    role_size = F.size("words")
    roles = _index_by_rarest_words(
        _select_roles(_find_recurring_headings(titles, min_offers)),
        F.ceil(role_size / 2).cast("int"),
    )
    match_score = F.struct(
        (F.size(F.array_intersect("words", "all_words")) / role_size).alias("in_title"),
        (F.size(F.array_intersect("words", "heading_words")) / role_size).alias(
            "in_heading"
        ),
        role_size.alias("size"),
        "nb",
        "role",
    )
    pairs = look_up(
        titles.withColumn("word", F.explode("all_words")), roles, ["word"], "intitule"
    )
    best_matches = pairs.groupBy("intitule").agg(F.max(match_score).alias("best"))
    role = F.when(F.col("best.in_title") > 0.5, F.col("best.role")).otherwise(
        OTHER_ROLE
    )
    return titles.join(best_matches, "intitule", "left").select(
        "intitule", role.alias("role"), "nb_offres"
    )


def with_role(offers: DataFrame) -> DataFrame:
    """Add each offer's ``role``."""
    roles = stage(assign_title_roles(offers).drop("nb_offres"), "roles")
    return look_up(offers, roles, ["intitule"], "id", "left").fillna(OTHER_ROLE, "role")


def role_market_stats(observations: DataFrame) -> DataFrame:
    """Return the offer count, count with stated pay, and exact monthly pay quartiles per role."""
    offers = with_monthly_pay(
        with_role(get_latest_versions(observations)), "salaire_libelle"
    )
    quartiles = exact_percentiles(offers, ["role"], "mensuel", QUARTILES)
    return quartiles.withColumnsRenamed(
        {"nb_rows": "nb_offres", "nb_values": "nb_with_pay"}
    )

"""Evaluate many dashboard searches in one pass over the offers.

Searches are matched to offers with an equi-join. Each search uses its most selective filter as its
join key (``route``), and each offer is exploded into the keys it could match. The join produces no
duplicate pairs, and the remaining filters are applied after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.functions.text import null_if_not_provided
from vivier.operators.reports import publication_desc_order
from vivier.relational.lookups import build_key_filter, look_up
from vivier.relational.rows import get_top_k_per_group, with_columns_evaluated_once
from vivier.scratch import stage

SEARCHED_COLUMNS = ("titre_poste", "competences_tech", "nom_entreprise")

# Broadcast threshold for searches, large enough for a few hundred of them.
MAX_BROADCAST_BYTES = 32 * 1024

_GRAM_LENGTH = 4


def filter_offers(
    offers: DataFrame,
    zones: list[str] | None = None,
    companies: list[str] | None = None,
    keyword: str = "",
    regex: bool = False,
) -> DataFrame:
    """Run a single search, using filters that can be pushed down to the file scan.

    An empty list of zones matches nothing, whereas an empty list of companies matches everything.
    """
    if zones is not None:
        offers = offers.filter(F.col("zone_geographique").isin(zones))
    if companies:
        offers = offers.filter(F.col("nom_entreprise").isin(companies))
    if not keyword:
        return offers
    text_cols = [F.lower(null_if_not_provided(name)) for name in SEARCHED_COLUMNS]
    if regex:
        return offers.filter(
            F.greatest(*[text.rlike(f"(?iu){keyword}") for text in text_cols])
        )
    return offers.filter(
        F.greatest(*[text.contains(F.lower(F.lit(keyword))) for text in text_cols])
    )


def _with_search_join_keys(searches: DataFrame) -> DataFrame:
    def build_keys(prefix: str, array_col: str) -> Column:
        return F.transform(
            array_col, lambda value: F.concat(F.lit(f"{prefix}:"), value)
        )

    join_keys = (
        F.when(F.size("companies") > 0, build_keys("company", "companies"))
        .when(F.col("zones").isNotNull(), build_keys("zone", "zones"))
        .otherwise(F.array(F.lit("all")))
    )
    keyword = F.lower(F.coalesce("keyword", F.lit(""))).alias("keyword")
    join_key = F.explode(F.array_distinct(join_keys)).alias("route")
    return searches.select("search_id", "zones", keyword, join_key)


def _match_keywords(texts: DataFrame, keyed_searches: DataFrame) -> DataFrame:
    """Materialize a lookup from each distinct matching ``text`` to the keywords ``found`` in it.

    Keywords are indexed by their leading n-gram and compared only with texts that contain it.
    """
    text, keyword = F.col("text"), F.col("keyword")
    keywords = keyed_searches.select(keyword).filter(keyword != "").distinct()
    keywords = stage(
        keywords.withColumn("gram", F.left(keyword, F.lit(_GRAM_LENGTH))), "keywords"
    )
    prefixes = stage(keywords.select("gram").distinct(), "grams")
    lengths = [
        length for (length,) in prefixes.select(F.length("gram")).distinct().collect()
    ]
    ngrams = [
        F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{n}}})).")) for n in lengths
    ]
    ngrams = F.array_distinct(F.concat(F.array().cast("array<string>"), *ngrams))

    text_ngrams = stage(texts.distinct(), "texts").withColumn("gram", F.explode(ngrams))
    matches = look_up(
        build_key_filter(prefixes, "gram")(text_ngrams),
        keywords,
        ["gram"],
        spread_by=text,
    )
    matches = matches.filter(text.contains(keyword)).groupBy(text)
    return stage(
        matches.agg(F.collect_list(keyword).alias("found")), "keywords-by-text"
    )


def _explode_matched_keywords(
    offers: DataFrame, fields: list[str], keyed_searches: DataFrame
) -> DataFrame:
    """Explode each offer into one row per matching ``keyword``, plus one for the empty keyword."""
    offers = staged_offers = stage(offers, "offers")
    keywords_by_text = _match_keywords(
        staged_offers.select(F.explode(F.array(*fields)).alias("text")), keyed_searches
    )
    for field in fields:
        lookup_df = keywords_by_text.toDF(field, "_found")
        offers = look_up(
            offers, lookup_df, [field], "id_offre", "left", census=staged_offers
        )
        offers = offers.withColumn(field, F.coalesce("_found", F.array())).drop(
            "_found"
        )
    keywords = F.array_distinct(F.concat(F.array(F.lit("")), *fields))
    return offers.withColumn("keyword", F.explode(keywords)).drop(*fields)


def search_hits(
    offers: DataFrame,
    searches: DataFrame,
    output_cols: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``search_id`` and ``output_cols`` for each matching search and offer pair.

    If the searches fit within ``max_broadcast_bytes``, they are broadcast to avoid shuffling the
    offers. Otherwise, distinct keywords are first matched against distinct field values and added
    to the join key, so that an offer joins only to searches whose keyword it contains.
    """
    text_cols = {
        f"_{name}": F.lower(null_if_not_provided(name)) for name in SEARCHED_COLUMNS
    }
    required_cols = dict.fromkeys(
        ["id_offre", *output_cols, *SEARCHED_COLUMNS, "zone_geographique"]
    )
    normalized = with_columns_evaluated_once(offers.select(*required_cols), **text_cols)
    join_key = F.explode(
        F.array(
            F.concat(F.lit("company:"), "nom_entreprise"),
            F.concat(F.lit("zone:"), "zone_geographique"),
            F.lit("all"),
        )
    )

    keyed_searches = _with_search_join_keys(searches)
    zones = F.col("zones")
    keyword = F.col("keyword")
    (size_bytes,) = keyed_searches.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    if (size_bytes or 0) <= max_broadcast_bytes:
        has_keyword = keyword == ""
        for name in text_cols:
            has_keyword |= F.col(name).contains(keyword)
        pairs = normalized.withColumn("route", join_key).join(
            F.broadcast(keyed_searches), "route"
        )
        pairs = pairs.filter(has_keyword)
    else:
        keyed_searches = stage(keyed_searches, "searches")
        keyed_offers = _explode_matched_keywords(
            normalized, list(text_cols), keyed_searches
        ).withColumn("route", join_key)
        pairs = look_up(
            keyed_offers, keyed_searches, ["route", "keyword"], spread_by="id_offre"
        )

    in_zone = zones.isNull() | F.array_contains(zones, F.col("zone_geographique"))
    return pairs.filter(in_zone).select("search_id", *output_cols)


def first_pages(
    offers: DataFrame, searches: DataFrame, page_size: int = 20
) -> DataFrame:
    """Return each search's latest hits and hit count, or one row with ``rang`` 0 if it has none."""
    output_cols = ["id_offre", "titre_poste", "url_offre", "date_publication"]
    hits = stage(search_hits(offers, searches, output_cols), "hits")
    pages = get_top_k_per_group(
        hits, ["search_id"], publication_desc_order(), page_size
    )
    searches_and_hits = searches.select("search_id").unionByName(
        hits, allowMissingColumns=True
    )
    totals = searches_and_hits.groupBy("search_id").agg(
        F.count("id_offre").alias("nb_hits")
    )
    return totals.join(pages, "search_id", "left").select(
        "search_id", F.coalesce("rang", F.lit(0)).alias("rang"), "nb_hits", *output_cols
    )

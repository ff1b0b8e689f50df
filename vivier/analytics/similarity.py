"""Approximate nearest neighbour search over offers, by Jaccard similarity of their skills.

Offers with the same zone and skills form one profile, and the search runs per profile. To avoid an
all-pairs comparison, profiles are sorted in several MinHash orderings and each is compared only
with a few adjacent profiles, which share its longest signature prefix; see Bawa, Condie and
Ganesan, "LSH forest" (2005). The number of comparisons per profile is fixed, regardless of its
skill count or how many profiles resemble it. Neighbours may be missed, but similarities are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivier.functions.skills import parse_skill_set
from vivier.relational.lookups import look_up
from vivier.relational.rows import (
    spread_out,
    get_top_k_per_group,
    with_columns_evaluated_once,
)
from vivier.scratch import stage

# More orderings and a wider comparison window improve recall at a proportional cost.
NB_ORDERS, REACH = 24, 4

# Each ordering is split into blocks of 2 ** _BLOCK_BITS profiles, which are processed in parallel.
_BLOCK_BITS = 12

_PROFILE_KEY = ["zone_geographique", "skills"]


def similar_offers(
    offers: DataFrame,
    k: int = 5,
    num_orderings: int = NB_ORDERS,
    window_size: int = REACH,
) -> DataFrame:
    """For each offer, return up to ``k`` other offers in its zone with the most similar skills."""
    offer_skills = with_columns_evaluated_once(
        offers.dropna(subset="zone_geographique"), skills=parse_skill_set()
    )
    offer_skills = offer_skills.filter(F.size("skills") > 0).select(
        "id_offre", *_PROFILE_KEY
    )
    # Keep k + 1 throughout, since an offer appears among its own profile's neighbours.
    max_neighbours = k + 1

    profiles = _build_profiles(offer_skills, max_neighbours)
    candidates = _generate_candidate_pairs(profiles, num_orderings, window_size)
    neighbours = stage(
        _rank_neighbours(candidates, profiles, max_neighbours), "neighbours"
    )

    other_offers = F.filter(
        "neighbours", lambda neighbour: neighbour["similar_id"] != F.col("id_offre")
    )
    top_neighbours = F.posexplode(F.slice(other_offers, 1, k)).alias("place", "other")
    return (
        look_up(offer_skills, neighbours, _PROFILE_KEY, "id_offre")
        .select("id_offre", top_neighbours)
        .select(
            "id_offre",
            (F.col("place") + 1).alias("rang"),
            "other.similar_id",
            "other.similarity",
        )
    )


def _build_profiles(offer_skills: DataFrame, max_neighbours: int) -> DataFrame:
    """Group offers into profiles, each with a unique ID and up to ``max_neighbours`` offer IDs."""
    members = get_top_k_per_group(
        offer_skills, _PROFILE_KEY, [F.desc("id_offre")], max_neighbours
    )
    profiles = members.groupBy(*_PROFILE_KEY).agg(
        F.collect_list("id_offre").alias("ids")
    )
    return stage(
        profiles.withColumn("profile", F.monotonically_increasing_id()), "profiles"
    )


def _jaccard(left: Column | str, right: Column | str) -> Column:
    union_size = F.size(F.array_union(left, right))
    return (F.size(left) + F.size(right) - union_size) / union_size


def _generate_candidate_pairs(
    profiles: DataFrame, num_orderings: int, window_size: int
) -> DataFrame:
    """Return (profile, other, score) in both directions for nearby profiles in any ordering.

    A signature is the skill hashes in descending order, so among profiles with a common prefix,
    those with the fewest additional skills tend to sort first.
    """
    hashes = F.transform("skills", lambda skill: F.hash("order", skill))
    ordering_ids = F.explode(F.lit(list(range(num_orderings))))
    signatures = spread_out(profiles, "profile").withColumn("order", ordering_ids)
    signatures = signatures.select(
        "order",
        "zone_geographique",
        F.sort_array(hashes, asc=False).alias("signature"),
        "profile",
    )
    indexed = signatures.orderBy(*signatures.columns).withColumn(
        "place", F.monotonically_increasing_id()
    )

    block_window = Window.partitionBy(F.shiftright("place", _BLOCK_BITS)).orderBy(
        "place"
    )
    entry = F.struct("zone_geographique", "signature", "profile")
    next_entries = F.array(
        *[
            F.lead(entry, offset).over(block_window)
            for offset in range(1, window_size + 1)
        ]
    )
    pairs = indexed.withColumn("next", next_entries).withColumn(
        "next", F.explode("next")
    )
    pairs = pairs.filter(F.col("next.zone_geographique") == F.col("zone_geographique"))
    pairs = with_columns_evaluated_once(
        pairs, score=_jaccard("signature", "next.signature")
    )
    symmetric_pairs = F.stack(
        F.lit(2), "profile", "next.profile", "next.profile", "profile"
    )
    return pairs.filter(F.col("score") > 0).select(
        symmetric_pairs.alias("profile", "other"), "score"
    )


def _rank_neighbours(
    candidates: DataFrame, profiles: DataFrame, max_neighbours: int
) -> DataFrame:
    """Return each profile's top ``max_neighbours`` offers by descending exact skill similarity."""
    scored = candidates.union(profiles.select("profile", "profile", F.lit(1.0)))
    # A pair found by several orderings gets one dense rank, so the limit still applies before the shuffle.
    rank = F.dense_rank().over(
        Window.partitionBy("profile").orderBy(F.desc("score"), "other")
    )
    nearest = scored.withColumn("place", rank).filter(F.col("place") <= max_neighbours)
    nearest = nearest.select("profile", "other").distinct()
    other_profiles = profiles.select("profile", "skills", "ids").toDF(
        "other", "other_skills", "other_ids"
    )
    similarity = _jaccard("skills", "other_skills").alias("similarity")
    offers = (
        look_up(nearest, other_profiles, ["other"], "profile", census=other_profiles)
        .join(profiles, "profile")
        .select(*_PROFILE_KEY, similarity, F.explode("other_ids").alias("similar_id"))
        .filter(F.col("similarity") > 0)
    )
    sorted_neighbours = F.sort_array(
        F.collect_list(F.struct("similarity", "similar_id")), asc=False
    )
    return offers.groupBy(*_PROFILE_KEY).agg(
        F.slice(sorted_neighbours, 1, max_neighbours).alias("neighbours")
    )

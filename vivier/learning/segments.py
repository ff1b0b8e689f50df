"""Cluster offers into segments by their required skills."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivier.analytics.demand import skill_set_counts
from vivier.functions.skills import parse_skill_set
from vivier.learning.common import token_hasher
from vivier.relational.lookups import look_up
from vivier.relational.ranking import get_top_k
from vivier.relational.rows import with_columns_evaluated_once
from vivier.scratch import stage
from vivier.session import run_concurrently
from vivier.sources.warehouse import Warehouse

# Skills are hashed into this many dimensions to fit the centroids. Reported distances are exact.
NB_DIMENSIONS = 2**14

# k-means can converge to a poor local optimum, so fit once per seed and keep the best model.
SEEDS = (1, 2, 3)


def segment_offers(
    warehouse: Warehouse, offers: DataFrame, num_segments: int = 6
) -> DataFrame:
    """Assign each offer with skills a ``segment`` and its squared ``distance`` to the centroid.

    k-means runs on distinct skill sets weighted by offer count, which gives the same centroids from
    far fewer points. Segment sizes and skill shares are written to the ``segment_profiles`` report.
    """
    skill_sets = _assign_clusters(
        stage(skill_set_counts(offers), "skill-sets"), num_segments
    )
    exploded_skills = skill_sets.withColumn("competence_tech", F.explode("skills"))
    sizes = skill_sets.groupBy("segment").agg(F.sum("nb").alias("nb_offres"))
    counts = exploded_skills.groupBy("segment", "competence_tech").agg(
        F.sum("nb").alias("nb")
    )
    share = (F.col("nb") / F.col("nb_offres")).alias("share")
    profiles = counts.join(sizes, "segment").select(
        *sizes.columns, "competence_tech", share
    )
    profiles = warehouse.report("segment_profiles").write(profiles)

    # For a binary vector x, |x - mean|² is |mean|² plus 1 - 2 * share for each skill in x.
    norms = profiles.groupBy("segment").agg(F.sum(F.col("share") ** 2).alias("norm"))
    shares = look_up(
        exploded_skills, profiles, ["segment", "competence_tech"], "skills"
    )
    skill_terms = shares.groupBy("segment", "skills").agg(
        F.sum(1 - 2 * F.col("share")).alias("own")
    )
    distance = F.greatest(F.col("norm") + F.col("own"), F.lit(0.0)).alias("distance")
    distances = stage(
        skill_terms.join(norms, "segment").select("skills", "segment", distance),
        "distances",
    )

    offers_with_skills = with_columns_evaluated_once(
        offers, skills=parse_skill_set()
    ).filter(F.size("skills") > 0)
    return look_up(offers_with_skills, distances, ["skills"], "id_offre").select(
        "id_offre", F.size("skills").alias("nb_skills"), "segment", "distance"
    )


def _assign_clusters(skill_sets: DataFrame, num_segments: int) -> DataFrame:
    if len(skill_sets.take(num_segments + 1)) <= num_segments:
        singletons = get_top_k(skill_sets, ["skills"], num_segments)
        return singletons.withColumn("segment", F.col("rang") - 1).drop("rang")
    points = token_hasher("skills", NB_DIMENSIONS).transform(skill_sets)
    k_means = partial(
        KMeans, k=num_segments, weightCol="nb", predictionCol="segment", tol=0.01
    )
    fit_jobs = [partial(k_means(seed=seed).fit, points) for seed in SEEDS]
    best_model = min(
        run_concurrently(skill_sets.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points).drop("features")

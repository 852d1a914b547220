"""User segmentation by k-means clustering of preference vectors."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import distance, safe_divide
from shelfrank.operators.ranking import top_k
from shelfrank.operators.ratings import SEED
from shelfrank.operators.vectors import sum_vectors
from shelfrank.scratch import materialize, materialize_with_count

NUM_SEGMENTS = 20


@dataclass(frozen=True)
class Segmentation:
    """``members`` are rows ``(user_id, segment, distance)``; ``means`` are ``(segment, n_users, features)``."""

    members: DataFrame
    means: DataFrame


def _fill_empty_segments(assignments: DataFrame, k: int) -> DataFrame:
    """Fill each empty k-means segment by reassigning one distinct vector from a segment that has several."""
    used_segments = {
        row.segment for row in assignments.select("segment").distinct().collect()
    }
    empty_segments = sorted(set(range(k)) - used_segments)
    if not empty_segments:
        return assignments
    distinct_vectors = assignments.select("segment", "features").distinct()
    reassignable = top_k(
        distinct_vectors, ["segment"], len(empty_segments) + 1, [F.col("features")]
    ).filter(F.col("rank") > 1)
    segment = F.col("segment")
    for segment_id, row in zip(
        empty_segments,
        reassignable.orderBy("rank", "segment").take(len(empty_segments)),
    ):
        segment = F.when(
            F.col("features") == F.lit(row.features), segment_id
        ).otherwise(segment)
    return assignments.withColumn("segment", segment)


def segment_users(
    user_vectors: DataFrame, k: int = NUM_SEGMENTS, seed: int = SEED
) -> Segmentation:
    """Cluster users into ``k`` non-empty segments, or one per distinct vector if there are fewer.

    Duplicate vectors are fitted as a single weighted point, so that the same vector cannot be
    chosen for several initial centroids.
    """
    point = array_to_vector("features").alias("point")
    distinct_vectors, n_distinct = materialize_with_count(
        user_vectors.groupBy("features").count()
    )
    if min(k, n_distinct) > 1:
        kmeans = KMeans(
            k=k,
            seed=seed,
            featuresCol="point",
            predictionCol="segment",
            weightCol="count",
        )
        assignments = kmeans.fit(distinct_vectors.select(point, "count")).transform(
            user_vectors.select("*", point)
        )
    else:
        assignments = user_vectors.withColumn("segment", F.lit(0))
    assignments = _fill_empty_segments(
        materialize(assignments.select("user_id", "segment", "features")), k
    )

    sizes = assignments.groupBy("segment").agg(F.count("*").alias("n_users"))
    sums = sizes.join(sum_vectors(assignments, ["segment"]), "segment")
    centroids = materialize(
        sums.withColumn("features", safe_divide("features", F.col("n_users")))
    )
    with_centroids = assignments.join(
        F.broadcast(centroids.select("segment", F.col("features").alias("mean"))),
        "segment",
    )
    return Segmentation(
        with_centroids.select(
            "user_id", "segment", distance("features", "mean").alias("distance")
        ),
        centroids,
    )

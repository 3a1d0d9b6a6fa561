"""User segmentation by clustering latent factor vectors."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.vectors import mean_vector, squared_distance
from reelrank.operators.joins import attach
from reelrank.sources.workspace import materialize


@dataclass(frozen=True)
class Segmentation:
    """Clustering result: `members` (user_id, segment, distance) and `segments` (segment, n_users, centre)."""

    members: DataFrame
    segments: DataFrame


def segment_users(
    users: DataFrame, rank: int, n_segments: int = 8, seed: int = defaults.MODEL_SEED
) -> Segmentation:
    """Cluster user vectors with k-means. Each segment is identified by its smallest user id."""
    if users.isEmpty():
        clustered = users.withColumn("cluster", F.lit(0))
    else:
        points = users.withColumn("point", array_to_vector("features"))
        # The default solver fails when there are fewer distinct vectors than segments.
        k_means = KMeans(
            k=n_segments,
            seed=seed,
            solver="row",
            featuresCol="point",
            predictionCol="cluster",
        )
        clustered = k_means.fit(points).transform(points).drop("point")
    segments = materialize(
        clustered.groupBy("cluster").agg(
            F.min("user_id").alias("segment"),
            F.count("*").alias("n_users"),
            mean_vector("features", rank).alias("centre"),
        )
    )
    distance = F.sqrt(squared_distance("features", "centre", rank))
    members = attach(clustered, segments, "cluster").select(
        "user_id", "segment", distance.alias("distance")
    )
    return Segmentation(members, segments.drop("cluster"))

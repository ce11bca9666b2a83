"""User segmentation with k-means on L2-normalized user factor vectors."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    lit,
    when,
)

from earshot.functions.vectors import distance, norm, l2_normalize
from earshot.operators.model import FactorModel
from earshot.operators.sampling import DEFAULT_SEED
from earshot.plans.concurrency import map_concurrently
from earshot.plans.scratch import materialize, materialize_with_metrics, working_data


def cluster_listeners(
    model: FactorModel,
    n_segments: int = 10,
    n_starts: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each user's ``segment``, ``distance`` to its centroid and the centroid's top artist.

    Users with a zero vector cannot be normalized and are excluded. K-means can converge to a poor
    local optimum, so it is fitted ``n_starts`` times and the lowest-cost model is used.
    """
    spark, rank = model.users.sparkSession, model.rank
    with working_data(spark) as save_result:
        users = model.users.filter(norm("features", rank) > 0)
        users, n_users = materialize_with_metrics(
            users.select("user_id", l2_normalize("features", rank).alias("taste")),
            count("*"),
        )
        assignments = users.withColumn("segment", lit(0))
        if n_users:
            assignments = _cluster(users, n_segments, n_starts, seed)
        assignments = _fill_empty_segments(assignments, n_segments, rank)
        centroids = materialize(_compute_centroids(assignments, rank))
        top_artists = (
            model.index()
            .search(centroids, 1)
            .selectExpr("segment", "artist_id AS top_artist_id")
        )
        distances = _with_distance(
            assignments, centroids.join(top_artists, "segment", "left"), rank
        )
        return save_result(
            distances.select("user_id", "segment", "distance", "top_artist_id")
        )


def _cluster(users: DataFrame, n_segments: int, n_starts: int, seed: int) -> DataFrame:
    points = users.withColumn("features", array_to_vector("taste"))

    def fit(seed_offset: int) -> KMeansModel:
        # MLlib's block solver fails when there are fewer distinct points than segments.
        estimator = KMeans(
            k=n_segments, seed=seed + seed_offset, predictionCol="segment", solver="row"
        )
        return estimator.fit(points)

    models = map_concurrently(users.sparkSession, fit, range(n_starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def _fill_empty_segments(
    assignments: DataFrame, n_segments: int, rank: int
) -> DataFrame:
    """Fill each empty segment with the users whose vector is farthest from its centroid.

    Users are only taken from segments that contain more than one distinct vector.
    """
    while True:
        assignments, used_segments = materialize_with_metrics(
            assignments, collect_set("segment")
        )
        empty_segments = set(range(n_segments)) - set(used_segments)
        if not empty_segments:
            return assignments
        segment_flags = assignments.groupBy("segment").agg(
            (F.min("taste") != F.max("taste")).alias("is_mixed")
        )
        centroids = _compute_centroids(assignments, rank).join(
            segment_flags.filter("is_mixed"), "segment"
        )
        distances = _with_distance(assignments, centroids, rank)
        outlier = distances.orderBy(desc("distance"), "user_id").first()
        if outlier is None:
            return assignments
        new_segment = when(col("taste") == lit(outlier.taste), min(empty_segments))
        assignments = assignments.withColumn(
            "segment", new_segment.otherwise(col("segment"))
        )


def _compute_centroids(assignments: DataFrame, rank: int) -> DataFrame:
    centroid = array(*[avg(col("taste")[i]) for i in range(rank)])
    return assignments.groupBy("segment").agg(centroid.alias("features"))


def _with_distance(
    assignments: DataFrame, centroids: DataFrame, rank: int
) -> DataFrame:
    # Safe to broadcast: there is only one centroid per segment.
    joined = assignments.join(broadcast(centroids), "segment")
    return joined.withColumn("distance", distance("taste", "features", rank))

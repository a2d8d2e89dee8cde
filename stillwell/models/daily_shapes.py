"""Cluster series by daily profile. An outlier among series of the same type is mislabelled or has a clock error."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    lit,
    nanvl,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from stillwell.analytics.measurements import SERIES_KEY, TOLERANCE
from stillwell.operators.joins import join_lookup
from stillwell.storage.scratch import materialize

HOURS = 24


def compute_daily_profiles(points: DataFrame) -> DataFrame:
    """Compute standardized hour-of-day means and the ``amplitude`` of each non-constant series covering all hours."""
    profiles = (
        points.groupBy("series_id", F.hour("ts").alias("hour"))
        .agg(avg("value").alias("level"))
        .groupBy(SERIES_KEY)
        .agg(
            sort_array(collect_list(struct("hour", "level"))).level.alias("profile"),
            avg("level").alias("mean"),
            stddev_pop("level").alias("deviation"),
            (F.max("level") - F.min("level")).alias("amplitude"),
        )
        .filter((size("profile") == HOURS) & (col("deviation") > TOLERANCE))
    )
    z_scores = transform(
        "profile",
        lambda level: nanvl((level - col("mean")) / col("deviation"), lit(0.0)),
    )
    return profiles.select("series_id", "amplitude", z_scores.alias("shape"))


def cluster_profiles(profiles: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Assign each series a k-means ``cluster`` and compute the ``distance`` from its profile to the centroid."""
    profiles = materialize(profiles)
    k = profiles.select("shape").distinct().limit(k).count()
    if k < 2:
        return profiles.select(
            "series_id",
            "amplitude",
            lit(0).alias("cluster"),
            lit(0.0).alias("distance"),
        )
    vectors = profiles.withColumn("features", array_to_vector(col("shape")))
    # The fit fails if initialization finds too few centroids. Each initialization step finds at least one more.
    k_means = KMeans(k=k, initSteps=k, seed=seed, predictionCol="cluster")
    # Every iteration that moves a centroid lowers the cost, so the fit converges without an iteration limit.
    k_means.setMaxIter(2**31 - 1).setTol(TOLERANCE)
    assigned = k_means.fit(vectors).transform(vectors).drop("features")

    # Recompute the centroids, because the model's own predate the final assignment.
    centroid = array(*[avg(col("shape")[hour]) for hour in range(HOURS)])
    centroids = assigned.groupBy("cluster").agg(centroid.alias("center"))
    squared_diffs = zip_with("shape", "center", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    with_centroids = join_lookup(assigned, centroids, ["cluster"])
    return with_centroids.select(
        "series_id", "amplitude", "cluster", distance.alias("distance")
    )

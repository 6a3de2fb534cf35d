"""Cluster locations with similar indicator values."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portal_lake.concurrency import run_concurrently
from portal_lake.operators.indicators import SERIES_KEY, observations
from portal_lake.operators.joins import Lookup
from portal_lake.workspace import materialize


def cluster_peer_groups(
    df: DataFrame, num_clusters: int = 5, restarts: int = 3
) -> DataFrame:
    """Return each location's ``cluster_no`` and distance to its centroid, using the best of several k-means runs."""
    profiles = materialize(build_location_profiles(df))
    assignments = materialize(_assign_clusters(profiles, num_clusters, restarts))
    centroids = (
        assignments.select("cluster_no", F.posexplode("profile").alias("axis", "value"))
        .groupBy("cluster_no", "axis")
        .agg(F.avg("value").alias("value"))
        .groupBy("cluster_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "mean"
            )
        )
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        Lookup.of(centroids, ["cluster_no"])
        .attach(assignments)
        .select("location_code", "measures", "cluster_no", distance.alias("distance"))
    )


def build_location_profiles(df: DataFrame) -> DataFrame:
    """Build each location's feature vector of per-measure medians, z-scored across locations (0 if missing)."""
    medians = materialize(
        observations(df).groupBy(*SERIES_KEY).agg(F.median("data_value").alias("value"))
    )
    # This unpartitioned window covers only one row per measure, i.e. per feature.
    feature_window = Window.orderBy("measure_id")
    stddev = F.when(F.min("value") < F.max("value"), F.stddev_pop("value"))
    feature_stats = (
        medians.groupBy("measure_id")
        .agg(F.avg("value").alias("mean"), stddev.alias("spread"))
        .withColumn("axis", F.row_number().over(feature_window))
        .withColumn("axes", F.count("*").over(Window.partitionBy()).cast("int"))
    )
    z_score = F.try_divide(F.col("value") - F.col("mean"), "spread")
    z_scores = F.map_from_entries(F.collect_list(F.struct("axis", z_score)))
    profile = F.transform(
        F.sequence(F.lit(1), "axes"),
        lambda axis: F.coalesce(F.col("scores")[axis], F.lit(0.0)),
    )
    return (
        Lookup.of(feature_stats, ["measure_id"])
        .attach(medians)
        .groupBy("location_code", "axes")
        .agg(F.count("*").alias("measures"), z_scores.alias("scores"))
        .select("location_code", "measures", profile.alias("profile"))
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, restarts: int
) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    estimators = (
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no")
        for seed in range(restarts)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )

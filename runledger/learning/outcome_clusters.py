"""Cluster runs by their F1 trajectory: first, best and final score."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.plans.scores import scored_runs
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import materialize

_F1_TRAJECTORY_FEATURES = ["first_f1", "best_f1", "final_f1"]


def run_outcome_clusters(registry: Registry, num_clusters: int = 6) -> DataFrame:
    """Apply k-means to the completed runs whose first, best and final F1 are all in [0, 1].

    Clusters are numbered from 0 in ascending order of their centroid's final F1.
    """
    in_range = " AND ".join(
        f"{column} BETWEEN 0 AND 1" for column in _F1_TRAJECTORY_FEATURES
    )
    trajectories = materialize(
        scored_runs(registry).select("run_id", *_F1_TRAJECTORY_FEATURES).where(in_range)
    )
    if trajectories.isEmpty():
        return trajectories.withColumn("cluster_id", F.lit(0))
    feature_array = F.array(*_F1_TRAJECTORY_FEATURES).cast("array<double>")
    points = trajectories.withColumn("features", array_to_vector(feature_array))
    model = KMeans(k=num_clusters, seed=0, maxIter=40, tol=2e-3).fit(points)

    centroids = model.clusterCenters()
    indices_by_final_f1 = sorted(
        range(len(centroids)), key=lambda index: tuple(reversed(centroids[index]))
    )
    cluster_ids = F.lit(
        [indices_by_final_f1.index(index) for index in range(len(centroids))]
    )
    return model.transform(points).select(
        *trajectories.columns, cluster_ids[F.col("prediction")].alias("cluster_id")
    )


def run_outcome_clusters_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Group completed runs into six clusters by their F1 trajectory."""
    return run_outcome_clusters(load_registry(spark, registry_dir))

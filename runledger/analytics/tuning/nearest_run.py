"""Find the completed run most similar to a failed run, as a starting point for debugging."""

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.nearest_set import find_nearest_sets
from runledger.plans.runs import get_completed_or_failed_runs
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry


def nearest_completed_run(registry: Registry, min_similarity: float = 0.5) -> DataFrame:
    """Match each failed run that has hyperparameters to its model's most similar completed run.

    Similarity is the Jaccard index of the (name, value) pairs. The reported similarity is exact,
    but the search is approximate: the match is nearly always the best or within 0.05 of it. The
    match is null if no completed run is found with a similarity of at least `min_similarity`.
    """
    runs = get_completed_or_failed_runs(registry).selectExpr(
        "run_id AS owner", "model_id AS block", "failed AS is_probe"
    )
    hyperparameters = registry.hyperparameter.selectExpr(
        "run_id AS owner", "struct(parameter_name, value) AS member"
    )
    matches = find_nearest_sets(runs, hyperparameters, min_similarity)
    return matches.toDF("run_id", "model_id", "match_run_id", "similarity")


def nearest_completed_run_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Match each failed run to the completed run with the most similar hyperparameters."""
    return nearest_completed_run(load_registry(spark, registry_dir))

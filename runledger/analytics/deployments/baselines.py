"""Baseline chains, in which each deployment references the one it was compared with."""

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.chains import resolve_roots
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry


def baseline_chain_roots(registry: Registry) -> DataFrame:
    """Resolve the root of each deployment's baseline chain.

    A root is a deployment whose baseline is null or does not exist. `model_switches` counts the
    edges between different models. If a chain reaches a cycle, `loops` is true and the other
    computed columns are null.
    """
    deployments = registry.deployment
    baselines = deployments.selectExpr(
        "deployment_id AS compared_with", "model_id AS other_model"
    )
    edges = deployments.join(baselines, "compared_with", "left").selectExpr(
        "deployment_id AS node",
        "if(other_model IS NULL, NULL, compared_with) AS parent",
        "int(model_id <> other_model) AS cost",
    )
    return resolve_roots(edges).toDF(
        "deployment_id", "root_id", "depth", "model_switches", "loops"
    )


def baseline_chain_roots_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Trace each deployment's baseline chain to its root deployment and detect cycles."""
    return baseline_chain_roots(load_registry(spark, registry_dir))

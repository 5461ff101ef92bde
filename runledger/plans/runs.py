"""Training run filters and joins to model and version attributes."""

from pyspark.sql import DataFrame

from runledger.schema import VERSION_KEY
from runledger.sources.registry import Registry


def get_completed_runs(registry: Registry) -> DataFrame:
    """Return the runs whose status is exactly 'Completed'."""
    return registry.training_run.where("status = 'Completed'")


def get_completed_or_failed_runs(registry: Registry) -> DataFrame:
    """Return the runs that completed or failed, with a `failed` flag."""
    runs = registry.training_run.where("status IN ('Completed', 'Failed')")
    return runs.selectExpr("*", "status = 'Failed' AS failed")


def with_algorithm(df: DataFrame, registry: Registry, how: str = "inner") -> DataFrame:
    """Add the algorithm of each row's model version. Drops unmatched rows by default."""
    versions = registry.model_version.select(*VERSION_KEY, "algorithm")
    return df.join(versions, list(VERSION_KEY), how)


def with_model(df: DataFrame, registry: Registry, how: str = "inner") -> DataFrame:
    """Add each row's model name, category and problem type. Drops unmatched rows by default."""
    models = registry.model.select("model_id", "model_name", "category", "problem_type")
    return df.join(models, "model_id", how)


def get_deployments_with_version_key(registry: Registry) -> DataFrame:
    """Return the deployments with the version column renamed to match the other tables."""
    return registry.deployment.withColumnRenamed("version_number", "version_no")

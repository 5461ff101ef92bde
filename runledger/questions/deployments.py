"""Queries on deployments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.plans.runs import get_deployments_with_version_key
from runledger.reports.deployment_ab import get_deployment_scores
from runledger.schema import VERSION_KEY
from runledger.sources.location import AnyPath
from runledger.sources.registry import load_registry


def live_deployments_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List the deployments that are live in the production environment."""
    is_live = (F.col("status") == "Production") & (F.col("environment") == "Production")
    live_deployments = load_registry(spark, registry_dir).deployment.where(is_live)
    return live_deployments.select(
        "deployment_id", "model_id", "version_number", "deployed_at"
    )


def deployment_log_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List all deployments by environment, newest first."""
    deployments = load_registry(spark, registry_dir).deployment
    log = deployments.select(
        "environment", "deployed_at", "deployment_id", "model_id", "status"
    )
    return log.orderBy("environment", F.desc("deployed_at"), "deployment_id")


def deployed_versions_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List the model versions that have been deployed at least once."""
    registry = load_registry(spark, registry_dir)
    versions = registry.model_version.select(*VERSION_KEY, "algorithm", "status")
    deployed_keys = (
        get_deployments_with_version_key(registry).select(*VERSION_KEY).distinct()
    )
    return versions.join(deployed_keys, list(VERSION_KEY), "left_semi")


def cross_model_challengers_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """List the deployments whose baseline is a deployment of another model."""
    deployments = load_registry(spark, registry_dir).deployment
    is_baseline = F.expr("baseline.deployment_id = own.compared_with")
    pairs = deployments.alias("own").join(deployments.alias("baseline"), is_baseline)
    return pairs.where("own.model_id <> baseline.model_id").selectExpr(
        "own.deployment_id",
        "own.model_id",
        "baseline.deployment_id AS baseline_id",
        "baseline.model_id AS baseline_model_id",
    )


def deployment_expected_f1_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Return the mean F1 of each deployment's version, falling back to its model's mean F1."""
    scores = get_deployment_scores(load_registry(spark, registry_dir))
    return scores.selectExpr("deployment_id", "avg_f1 AS expected_f1")

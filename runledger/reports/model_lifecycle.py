"""Lifecycle summary per model: datasets, best scores, latest deployment and overall status."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.joins import lookup
from runledger.operators.top import first_per_group
from runledger.plans.runs import get_completed_runs, with_algorithm
from runledger.plans.scores import scored_runs
from runledger.reports.export import export_report
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry

# Lifecycle statuses, in the report's sort order.
LIFECYCLE_STATUSES = (
    "LIVE & HIGH PERFORMING",
    "LIVE - NEEDS ATTENTION",
    "TRAINED - NOT DEPLOYED",
    "NO COMPLETED RUNS",
)


def model_lifecycle(registry: Registry, high_f1: str = "0.80") -> DataFrame:
    """Return one row per model, sorted by lifecycle status and then by descending best F1.

    A model is live if its latest deployment has the status 'Production', and high performing if
    its best F1 is at least `high_f1`. The best version may differ from the deployed version.
    """
    is_live = F.col("deploy_status") == "Production"
    best_f1 = F.col("best_f1")
    status_index = F.when(
        is_live, F.when(best_f1 >= Decimal(high_f1), 0).otherwise(1)
    ).otherwise(F.when(best_f1.isNotNull(), 2).otherwise(3))
    models = registry.model.select(
        "model_id",
        "model_name",
        "category",
        "problem_type",
        "license_type",
        "is_public",
    )
    for details in (
        _get_best_snapshots(registry),
        collect_dataset_names(registry),
        get_latest_deployments(registry),
    ):
        models = models.join(details, "model_id", "left")
    return (
        models.withColumn(
            "lifecycle_status", F.lit(list(LIFECYCLE_STATUSES))[status_index]
        )
        .orderBy(status_index, best_f1.desc_nulls_last(), "model_id")
        .drop("model_id")
    )


def _get_best_snapshots(registry: Registry) -> DataFrame:
    """Return each model's highest-F1 snapshot, breaking ties by lowest run and snapshot id."""
    best_runs = first_per_group(
        scored_runs(registry), ["model_id"], [F.desc("best_f1"), "run_id"]
    )
    return with_algorithm(best_runs, registry, "left").selectExpr(
        "model_id",
        "version_no AS best_version",
        "algorithm AS best_algorithm",
        "best_f1",
        "best_accuracy",
        "best_vloss",
    )


def collect_dataset_names(registry: Registry) -> DataFrame:
    """Collect the sorted names of the datasets used by each model's completed runs in any split."""
    dataset_names = registry.dataset_version.select(
        "dataset_id", "dataset_name"
    ).distinct()
    concatenated_names = F.array_join(
        F.sort_array(F.collect_set("dataset_name")), " | "
    )
    return (
        registry.dataset_used.join(get_completed_runs(registry), "run_id")
        .select("model_id", "dataset_id")
        .distinct()
        .transform(lookup, dataset_names, ["dataset_id"])
        .groupBy("model_id")
        .agg(concatenated_names.alias("datasets_used"))
    )


def get_latest_deployments(registry: Registry) -> DataFrame:
    """Return each model's latest deployment of any status, breaking ties by lowest id."""
    newest_first = [F.desc("deployed_at"), "deployment_id"]
    return first_per_group(registry.deployment, ["model_id"], newest_first).selectExpr(
        "model_id",
        "status AS deploy_status",
        "environment AS deploy_env",
        "server_info AS deploy_server",
        "deployed_at",
    )


def model_lifecycle_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Summarise each model's lifecycle and export the report as CSV."""
    return export_report(
        spark, "model_lifecycle", model_lifecycle, registry_dir, output_dir
    )

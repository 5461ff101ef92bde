"""Reproducibility manifests, one per production deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.joins import lookup
from runledger.operators.top import first_per_group
from runledger.plans.runs import get_deployments_with_version_key
from runledger.plans.scores import scored_runs
from runledger.schema import DATASET_VERSION_KEY, VERSION_KEY
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import ScratchScope, materialize, resolve_output_folder
from runledger.sources.versioned import replace_table


def deployment_manifests(registry: Registry) -> DataFrame:
    """Return each 'Production' deployment with its owners and its version's best completed run.

    Ties go to the lowest run_id. The run includes its hyperparameters, datasets and artifacts.
    All arrays are complete and sorted, and empty rather than null.
    """
    production_deployments = get_deployments_with_version_key(registry).where(
        "status = 'Production'"
    )
    runs = lookup(
        scored_runs(registry),
        production_deployments.select(*VERSION_KEY).distinct(),
        VERSION_KEY,
        "left_semi",
    )
    best_runs = first_per_group(runs, VERSION_KEY, [F.desc("best_f1"), "run_id"])
    best_runs = materialize(best_runs.select(*VERSION_KEY, "run_id", "best_f1"))

    def filter_to_best_runs(df: DataFrame) -> DataFrame:
        return df.join(best_runs, "run_id", "left_semi")

    def collect_per_run(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.groupBy("run_id").agg(
            F.sort_array(F.collect_list(F.struct(*columns))).alias(name)
        )

    hyperparameters = filter_to_best_runs(registry.hyperparameter)
    artifacts = filter_to_best_runs(registry.model_artifact)
    inputs = filter_to_best_runs(registry.dataset_used)
    inputs = inputs.join(registry.dataset_version, list(DATASET_VERSION_KEY), "left")
    run_details = best_runs
    for collected_df in (
        collect_per_run(
            hyperparameters, "settings", "parameter_name", "data_type", "value"
        ),
        collect_per_run(
            inputs, "datasets", *DATASET_VERSION_KEY, "split_type", "dataset_name"
        ),
        collect_per_run(
            artifacts, "artifacts", "artifact_id", "file_path", "file_size"
        ),
    ):
        run_details = run_details.join(collected_df, "run_id", "left")

    owners = (
        registry.user_link.where("object_type = 'deployment' AND role = 'Owner'")
        .join(registry.users.select("user_id", "email"), "user_id")
        .groupBy(F.col("object_id").alias("deployment_id"))
        .agg(F.sort_array(F.collect_set("email")).alias("owners"))
    )
    array_columns = ("settings", "datasets", "artifacts", "owners")
    deployments_with_owners = production_deployments.join(
        owners, "deployment_id", "left"
    )
    return lookup(deployments_with_owners, run_details, VERSION_KEY, "left").selectExpr(
        "deployment_id",
        "model_id",
        "version_no AS version_number",
        "run_id",
        "best_f1",
        *(f"ifnull({name}, array()) AS {name}" for name in array_columns),
    )


def deployment_manifests_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Export a JSON Lines manifest of each production deployment and its best run."""
    target = resolve_output_folder(spark, output_dir) / "deployment_manifests"
    with ScratchScope():
        return replace_table(
            target, deployment_manifests(load_registry(spark, registry_dir)), "json"
        )

"""The run summary table, with one row per training run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import seconds_between
from runledger.plans.artifacts import artifacts_per_run
from runledger.plans.scores import aggregate_run_scores
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import resolve_output_folder
from runledger.sources.versioned import replace_table

_COUNT_COLUMNS = [
    "snapshots",
    "parameters",
    "dataset_versions",
    "artifacts",
    "artifact_bytes",
]


def run_summary(registry: Registry) -> DataFrame:
    """Summarize the duration, final and best scores, inputs and outputs of runs of any status.

    Each child table is pre-aggregated to one row per run, which avoids join fan-out and lets all
    four joins share the same partitioning.
    """
    runs = registry.training_run
    for run_aggregates in (
        aggregate_run_scores(registry.evaluation_metric),
        registry.hyperparameter.groupBy("run_id").agg(F.count("*").alias("parameters")),
        registry.dataset_used.groupBy("run_id").agg(
            F.count("*").alias("dataset_versions")
        ),
        artifacts_per_run(registry),
    ):
        runs = runs.join(run_aggregates, "run_id", "left")
    return runs.fillna(0, _COUNT_COLUMNS).select(
        "run_id",
        "model_id",
        "version_no",
        "status",
        seconds_between("start_time", "end_time")
        .cast("double")
        .alias("duration_seconds"),
        "snapshots",
        "final_f1",
        "final_vloss",
        "best_f1",
        "best_snapshot_id",
        "parameters",
        "dataset_versions",
        "artifacts",
        "artifact_bytes",
    )


def run_summary_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Publish one row per run with its scores, inputs and outputs; a rerun replaces the table."""
    summary = run_summary(load_registry(spark, registry_dir))
    return replace_table(
        resolve_output_folder(spark, output_dir) / "run_summary", summary
    )

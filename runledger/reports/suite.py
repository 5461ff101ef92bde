"""A resumable job that exports all ten reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.joins import union_all
from runledger.plans.scores import materialize_scored_runs
from runledger.reports.category_statistics import category_statistics
from runledger.reports.dataset_size_performance import dataset_size_performance
from runledger.reports.deployment_ab import deployment_ab
from runledger.reports.learning_rate_sensitivity import (
    learning_rate_sensitivity,
    quarantine_invalid_rates,
)
from runledger.reports.model_leaderboard import model_leaderboard
from runledger.reports.model_lifecycle import model_lifecycle
from runledger.reports.monthly_activity import monthly_activity
from runledger.reports.problem_type_champions import problem_type_champions
from runledger.reports.user_scorecard import export_storage_overflows, user_scorecard
from runledger.reports.version_deltas import version_deltas
from runledger.session import run_concurrently
from runledger.sources.csv_files import export_csv, import_csv
from runledger.sources.location import AnyPath
from runledger.sources.publish import publish_once
from runledger.sources.registry import Registry, fingerprint, load_registry
from runledger.sources.scratch import ScratchScope, resolve_output_folder

REPORTS: dict[str, Callable[[Registry], DataFrame]] = {
    "model_leaderboard": model_leaderboard,
    "version_deltas": version_deltas,
    "dataset_size_performance": dataset_size_performance,
    "user_scorecard": lambda registry: user_scorecard(registry).drop("user_id"),
    "category_statistics": category_statistics,
    "deployment_ab": lambda registry: deployment_ab(registry).drop("deployment_id"),
    "monthly_activity": monthly_activity,
    "problem_type_champions": problem_type_champions,
    "learning_rate_sensitivity": learning_rate_sensitivity,
    "model_lifecycle": model_lifecycle,
}


def report_suite_export_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Export all ten reports as CSV, then read each back and return its header and row count.

    A report's folder is published only once it is complete. When rerun with the same output
    folder, the job skips the completed reports and computes only the missing ones.
    """
    registry = load_registry(spark, registry_dir)
    output = resolve_output_folder(spark, output_dir)
    source_fingerprint = fingerprint(spark, registry_dir)

    def export_and_summarise(name: str) -> DataFrame:
        target = output / name
        publish_once(
            target,
            source_fingerprint,
            lambda folder: export_csv(REPORTS[name](registry), folder),
        )
        exported_df = import_csv(spark, target)
        if name == "user_scorecard":
            export_storage_overflows(registry, exported_df, output, source_fingerprint)
        return exported_df.agg(
            F.lit(name).alias("report_name"),
            F.lit(",".join(exported_df.columns)).alias("header"),
            F.count("*").alias("row_count"),
        )

    quarantine_invalid_rates(registry, output, source_fingerprint)
    with ScratchScope():
        if sum(not (output / name).exists() for name in REPORTS) > 1:
            materialize_scored_runs(registry)
        return union_all(run_concurrently(spark, export_and_summarise, REPORTS))

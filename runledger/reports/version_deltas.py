"""Retraining impact report: each model version's mean scores compared with the previous version."""

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.scan import previous, with_window_calculations
from runledger.plans.runs import with_algorithm, with_model
from runledger.plans.scores import aggregate_version_totals, with_mean_scores
from runledger.reports.export import export_report
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry


def version_deltas(registry: Registry) -> DataFrame:
    """Return mean scores per model version, with deltas from the previous version's rounded means.

    Versions sort lexicographically, so v1.10.0 comes before v1.2.0; `version_regressions` compares
    them in numeric order. Versions without snapshots of completed runs are skipped.
    """
    versions_df = with_mean_scores(
        with_algorithm(aggregate_version_totals(registry), registry)
    )
    lag_columns = {
        "previous_f1": previous("avg_f1"),
        "previous_vloss": previous("avg_vloss"),
    }
    max_rows = registry.row_count("model_version")
    lagged_df = with_window_calculations(
        versions_df, ["model_id"], ["version_no"], lag_columns, max_rows
    )
    return (
        with_model(lagged_df, registry)
        .orderBy("model_name", "version_no", "model_id")
        .selectExpr(
            "model_name",
            "version_no",
            "algorithm",
            "avg_f1",
            "avg_acc",
            "avg_vloss",
            "run_count",
            "avg_f1 - previous_f1 AS f1_delta_vs_prev",
            "avg_vloss - previous_vloss AS loss_delta_vs_prev",
        )
    )


def version_deltas_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Compare each model version with the previous one and export the report as CSV."""
    return export_report(
        spark, "version_deltas", version_deltas, registry_dir, output_dir
    )

"""Models ranked by their best F1 score."""

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.joins import selective_lookup
from runledger.operators.ranks import with_score_rank
from runledger.operators.top import top_with_ties
from runledger.plans.runs import with_algorithm, with_model
from runledger.plans.scores import scored_runs
from runledger.reports.export import export_report
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry
from runledger.sources.scratch import materialize


def model_leaderboard(registry: Registry) -> DataFrame:
    """Return each model's highest-F1 snapshots from completed runs, including ties, in rank order.

    All four scores in a row come from the same snapshot. Ties share a rank and leave a gap, as in
    SQL RANK.
    """
    return (
        with_score_rank(
            materialize(_get_peak_snapshots(registry)), "best_f1", "global_rank"
        )
        .orderBy("global_rank", "model_name", "tie_break")
        .select(
            "model_name",
            "category",
            "problem_type",
            "best_version",
            "best_algorithm",
            "best_f1",
            "best_accuracy",
            "best_precision",
            "best_recall",
            "global_rank",
        )
    )


def _get_peak_snapshots(registry: Registry) -> DataFrame:
    """Aggregate to find each model's top runs, then look up only the snapshots with the best F1."""
    runs = with_algorithm(scored_runs(registry), registry).selectExpr(
        "model_id",
        "run_id",
        "version_no AS best_version",
        "algorithm AS best_algorithm",
        "best_f1",
    )
    top_runs = with_model(top_with_ties(runs, ["model_id"], "best_f1"), registry)
    snapshots = registry.evaluation_metric.selectExpr(
        "run_id",
        "f1_score AS best_f1",
        "accuracy AS best_accuracy",
        "precision_score AS best_precision",
        "recall AS best_recall",
        # Salt the sort key so the final sort can spread identical rows across partitions.
        "hash(run_id, snapshot_id) AS tie_break",
    )
    return selective_lookup(snapshots, top_runs, ["run_id", "best_f1"])


def model_leaderboard_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Rank models by their best F1 score and export the report as CSV."""
    return export_report(
        spark, "model_leaderboard", model_leaderboard, registry_dir, output_dir
    )

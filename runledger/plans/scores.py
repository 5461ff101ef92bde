"""Score aggregates per run and per version.

The snapshot table is by far the largest and can be heavily skewed towards one run. It is reduced
to one row per run with map-side aggregation before any join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.decimals import loss_total, mean_loss, mean_score, sum_scores
from runledger.plans.runs import get_completed_runs
from runledger.schema import VERSION_KEY
from runledger.sources.registry import Registry
from runledger.sources.scratch import materialize

# Additive per-run metrics, which can be summed over any set of runs.
TOTAL_COLUMNS = ("run_count", "snapshots", "f1_total", "accuracy_total", "loss_total")

_SCORED_RUNS_CACHE_KEY = "scored_runs"


def aggregate_run_scores(snapshots: DataFrame) -> DataFrame:
    """Return `TOTAL_COLUMNS` and the first, best and final scores of each run with snapshots.

    First and final are ordered by `snapshot_id`, and the best snapshot is the earliest with the
    highest F1. Spark prunes any columns that the downstream query does not use.
    """
    best_snapshot = F.min(
        F.struct(-F.col("f1_score"), "snapshot_id", "accuracy", "validation_loss")
    )
    return snapshots.groupBy("run_id").agg(
        F.lit(1).cast("bigint").alias("run_count"),
        F.count("*").alias("snapshots"),
        sum_scores("f1_score").alias("f1_total"),
        sum_scores("accuracy").alias("accuracy_total"),
        loss_total("validation_loss").alias("loss_total"),
        F.min_by("f1_score", "snapshot_id").alias("first_f1"),
        F.max("f1_score").alias("best_f1"),
        best_snapshot["snapshot_id"].alias("best_snapshot_id"),
        best_snapshot["accuracy"].alias("best_accuracy"),
        best_snapshot["validation_loss"].alias("best_vloss"),
        F.max_by("f1_score", "snapshot_id").alias("final_f1"),
        F.max_by("accuracy", "snapshot_id").alias("final_accuracy"),
        F.max_by("validation_loss", "snapshot_id").alias("final_vloss"),
    )


def scored_runs(registry: Registry) -> DataFrame:
    """Return the completed runs that have snapshots, joined with `aggregate_run_scores`."""
    if _SCORED_RUNS_CACHE_KEY in registry.derived:
        return registry.derived[_SCORED_RUNS_CACHE_KEY]
    return get_completed_runs(registry).join(
        aggregate_run_scores(registry.evaluation_metric), "run_id"
    )


def materialize_scored_runs(registry: Registry) -> None:
    """Materialize `scored_runs` so that subsequent queries share one scan of the snapshots."""
    registry.derived[_SCORED_RUNS_CACHE_KEY] = materialize(scored_runs(registry))


def with_final_f1(runs: DataFrame, registry: Registry) -> DataFrame:
    """Add `final_f1`, which is null unless the run completed and has a snapshot."""
    final_scores = aggregate_run_scores(registry.evaluation_metric).select(
        "run_id", "final_f1"
    )
    f1_if_completed = F.when(F.col("status") == "Completed", F.col("final_f1"))
    return runs.join(final_scores, "run_id", "left").withColumn(
        "final_f1", f1_if_completed
    )


def build_total_aggregates() -> list[Column]:
    """Return a sum expression for each of `TOTAL_COLUMNS`, aliased to the same name."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def roll_up_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up `TOTAL_COLUMNS` to a coarser grain."""
    return totals.groupBy(*by).agg(*build_total_aggregates())


def aggregate_version_totals(registry: Registry) -> DataFrame:
    """Sum `TOTAL_COLUMNS` over completed runs per model and version.

    Includes runs whose model or version is missing from the registry.
    """
    return roll_up_totals(scored_runs(registry), VERSION_KEY)


def with_mean_scores(totals: DataFrame) -> DataFrame:
    """Add `avg_f1`, `avg_acc` and `avg_vloss`, averaged over snapshots rather than runs."""
    return totals.withColumns(
        {
            "avg_f1": mean_score("f1_total", "snapshots"),
            "avg_acc": mean_score("accuracy_total", "snapshots"),
            "avg_vloss": mean_loss("loss_total", "snapshots"),
        }
    )

"""Learning curves over each run's snapshots, ordered by snapshot_id. Long runs span many tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.decimals import mean_loss
from runledger.operators.scan import (
    moving_sum,
    position,
    previous,
    running_max,
    running_min,
    with_window_calculations,
)
from runledger.plans.runs import get_completed_runs
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry


def learning_curves(registry: Registry, smoothing: int = 5) -> DataFrame:
    """Return each snapshot with its F1 change, running maximum F1 and moving average loss."""
    curves = with_window_calculations(
        registry.evaluation_metric,
        ["run_id"],
        ["snapshot_id"],
        {
            "position": position(),
            "previous_f1": previous("f1_score"),
            "best_f1_so_far": running_max("f1_score"),
            "recent_loss": moving_sum("validation_loss", smoothing),
        },
    )
    return curves.select(
        "run_id",
        "snapshot_id",
        "position",
        "f1_score",
        (F.col("f1_score") - F.col("previous_f1")).alias("f1_change"),
        "best_f1_so_far",
        mean_loss("recent_loss", F.least("position", F.lit(smoothing))).alias(
            "smoothed_loss"
        ),
    )


def early_stopping_points(registry: Registry, patience: int = 3) -> DataFrame:
    """Simulate early stopping for each completed run and return its stop and best snapshots.

    A run stops after `patience` consecutive snapshots without a new minimum loss. This is the
    first snapshot whose running minimum loss occurred exactly `patience` snapshots earlier, so a
    single ordered pass finds it. A run that never stops keeps its overall minimum-loss snapshot.
    """
    curves = with_window_calculations(
        registry.evaluation_metric,
        ["run_id"],
        ["snapshot_id"],
        {
            "position": position(),
            "lowest": running_min(
                F.struct("validation_loss", "snapshot_id", "f1_score")
            ),
            "waiting_since": previous("snapshot_id", patience),
        },
        only=get_completed_runs(registry),
    )
    stop_position = F.expr("if(lowest.snapshot_id = waiting_since, position, NULL)")

    def get_best_snapshot_value(column: str) -> Column:
        field_path = f"lowest.{column}"
        return F.coalesce(
            F.min_by(field_path, stop_position), F.max_by(field_path, "position")
        )

    return curves.groupBy("run_id").agg(
        F.count("*").alias("snapshots"),
        F.min_by("snapshot_id", stop_position).alias("stop_snapshot_id"),
        get_best_snapshot_value("snapshot_id").alias("kept_snapshot_id"),
        get_best_snapshot_value("f1_score").alias("kept_f1"),
        F.max_by("f1_score", "position").alias("final_f1"),
        F.zeroifnull(F.count("*") - F.min(stop_position)).alias("snapshots_after_stop"),
    )


def learning_curves_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Compute each run's learning curve: F1 change, running best F1 and smoothed loss."""
    return learning_curves(load_registry(spark, registry_dir))


def early_stopping_points_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find each completed run's early stopping point and count the snapshots after it."""
    return early_stopping_points(load_registry(spark, registry_dir))

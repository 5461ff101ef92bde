"""Queries on metric snapshots, hyperparameters and per-run scores."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from runledger.functions.text_forms import parse_value
from runledger.operators.ranks import with_score_rank
from runledger.operators.top import top_with_ties
from runledger.plans.scores import scored_runs
from runledger.schema import SNAPSHOT_KEY, VERSION_KEY, ValueType
from runledger.sources.location import AnyPath
from runledger.sources.registry import load_registry
from runledger.sources.scratch import materialize


def failed_run_snapshots_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List the metric snapshots logged by failed runs."""
    registry = load_registry(spark, registry_dir)
    failed_runs = registry.training_run.where("status = 'Failed'")
    snapshots = registry.evaluation_metric.join(failed_runs, "run_id")
    return snapshots.select(*SNAPSHOT_KEY, *VERSION_KEY, "f1_score", "validation_loss")


def lopsided_snapshots_job(
    spark: SparkSession, registry_dir: AnyPath, target: str = "0.80"
) -> DataFrame:
    """List the snapshots with precision at or above `target` and recall below it."""
    precision = F.col("precision_score")
    recall = F.col("recall")
    threshold = Decimal(target)
    snapshots = load_registry(spark, registry_dir).evaluation_metric
    low_recall_snapshots = snapshots.where(
        precision.between(threshold, 1) & (recall >= 0) & (recall < threshold)
    )
    return low_recall_snapshots.select(*SNAPSHOT_KEY, "precision_score", "recall")


def precision_recall_gaps_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Compute the maximum absolute difference between precision and recall for each run."""
    gap = F.abs(F.col("precision_score") - F.col("recall"))
    snapshots = load_registry(spark, registry_dir).evaluation_metric
    return snapshots.groupBy("run_id").agg(F.max(gap).alias("widest_gap"))


def run_score_gains_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Compute each completed run's F1 gain, in total and per 100 snapshots."""
    gain = F.col("final_f1") - F.col("first_f1")
    gain_rate = F.round(gain * 100 / F.col("snapshots"), 4).cast("decimal(8,4)")
    runs = scored_runs(load_registry(spark, registry_dir))
    return runs.select(
        "run_id", gain.alias("f1_gain"), gain_rate.alias("gain_per_100_snapshots")
    )


def final_scores_in_percent_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Return each completed run's final F1 and accuracy as percentages, rounded half-up."""
    percentage_columns = (
        F.round(F.col(score) * 100, 1).cast("decimal(5,1)").alias(f"{score}_pct")
        for score in ("final_f1", "final_accuracy")
    )
    return scored_runs(load_registry(spark, registry_dir)).select(
        "run_id", *percentage_columns
    )


def run_ranking_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Rank all completed runs by final F1; ties share a rank and leave a gap, as in SQL RANK."""
    runs = scored_runs(load_registry(spark, registry_dir)).select(
        "run_id", "model_id", "final_f1"
    )
    return with_score_rank(materialize(runs), "final_f1", "overall_rank")


def best_runs_per_version_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List the completed runs with the highest final F1 per model version, including ties."""
    runs = scored_runs(load_registry(spark, registry_dir))
    return top_with_ties(
        runs.select(*VERSION_KEY, "run_id", "final_f1"), VERSION_KEY, "final_f1"
    )


def numeric_settings_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Parse int and float hyperparameters as decimals; unparseable values become null."""
    parsed_value = parse_value("value", ValueType(DecimalType(38, 18))).alias("number")
    hyperparameters = load_registry(spark, registry_dir).hyperparameter
    numeric_hyperparameters = hyperparameters.where("data_type IN ('int', 'float')")
    return numeric_hyperparameters.select(
        "run_id", "parameter_name", "value", parsed_value
    )

"""Queries on models, model versions and algorithms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.decimals import (
    from_score_units,
    sample_variance,
    to_score_units,
    sum_large_integers,
)
from runledger.operators.joins import lookup
from runledger.operators.ranks import with_score_rank
from runledger.operators.top import first_per_group
from runledger.plans.runs import with_algorithm, with_model
from runledger.plans.scores import (
    roll_up_totals,
    scored_runs,
    aggregate_version_totals,
    with_mean_scores,
)
from runledger.schema import VERSION_KEY
from runledger.sources.location import AnyPath
from runledger.sources.registry import load_registry
from runledger.sources.scratch import materialize


def model_directory_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List the models without their long descriptions."""
    return load_registry(spark, registry_dir).model.select(
        "model_id",
        F.col("model_name").alias("name"),
        F.col("problem_type").alias("task"),
        F.col("license_type").alias("license"),
        "is_public",
    )


def model_run_outcomes_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Count the total, completed, failed and cancelled runs for each model that has runs."""
    status_counts = (
        F.count_if(F.col("status") == status).alias(status.lower())
        for status in ("Completed", "Failed", "Cancelled")
    )
    runs = load_registry(spark, registry_dir).training_run
    return runs.groupBy("model_id").agg(F.count("*").alias("runs"), *status_counts)


def failures_per_success_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Compute the ratio of failed to completed runs per version; null if none completed."""
    failed, completed = (
        F.count_if(F.col("status") == status) for status in ("Failed", "Completed")
    )
    runs = load_registry(spark, registry_dir).training_run
    ratio = F.try_divide(failed, completed).alias("failures_per_success")
    return runs.groupBy(*VERSION_KEY).agg(ratio)


def latest_model_versions_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Return each model's most recently created version, breaking ties by highest `version_no`."""
    versions = load_registry(spark, registry_dir).model_version.drop("description")
    return first_per_group(
        versions, ["model_id"], [F.desc("created_at"), F.desc("version_no")]
    )


def above_average_versions_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List the versions whose mean F1 exceeds their model's overall mean F1."""
    versions = materialize(aggregate_version_totals(load_registry(spark, registry_dir)))
    models = with_mean_scores(roll_up_totals(versions, ["model_id"]))
    model_means = models.selectExpr("model_id", "avg_f1 AS model_avg_f1")
    above_average = lookup(with_mean_scores(versions), model_means, ["model_id"]).where(
        "avg_f1 > model_avg_f1"
    )
    return above_average.select(*VERSION_KEY, "avg_f1", "model_avg_f1")


def version_ranks_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Rank each model's versions by mean F1."""
    versions = with_mean_scores(
        aggregate_version_totals(load_registry(spark, registry_dir))
    )
    means = materialize(versions.select(*VERSION_KEY, "avg_f1"))
    return with_score_rank(means, "avg_f1", "version_rank", by=["model_id"])


def version_f1_stability_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Compute the sample standard deviation of final F1 over each version's completed runs."""
    f1_units = to_score_units("final_f1")
    run_count = F.count("*")
    std_dev = F.sqrt(
        sample_variance(
            run_count,
            sum_large_integers(f1_units),
            sum_large_integers(f1_units * f1_units),
        )
    )
    runs_by_version = scored_runs(load_registry(spark, registry_dir)).groupBy(
        *VERSION_KEY
    )
    return runs_by_version.agg(
        run_count.alias("runs"),
        from_score_units(std_dev).cast("decimal(6,4)").alias("f1_std_dev"),
    )


def algorithm_mean_scores_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Compute each algorithm's mean F1, accuracy and loss over snapshots of completed runs."""
    registry = load_registry(spark, registry_dir)
    totals = roll_up_totals(
        with_algorithm(aggregate_version_totals(registry), registry), ["algorithm"]
    )
    return with_mean_scores(totals).select(
        "algorithm", "snapshots", "avg_f1", "avg_acc", "avg_vloss"
    )


def algorithm_ranks_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Rank the algorithms within each problem type by mean F1."""
    registry = load_registry(spark, registry_dir)
    group_columns = ["problem_type", "algorithm"]
    versions = with_model(
        with_algorithm(aggregate_version_totals(registry), registry), registry
    )
    means = materialize(
        with_mean_scores(roll_up_totals(versions, group_columns)).select(
            *group_columns, "avg_f1"
        )
    )
    return with_score_rank(means, "avg_f1", "algorithm_rank", by=["problem_type"])

"""Queries on training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import day_of, seconds_between
from runledger.operators.ranks import exact_median
from runledger.schema import VERSION_KEY
from runledger.sources.location import AnyPath
from runledger.sources.registry import load_registry


def unfinished_runs_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List the runs that are still pending or running."""
    runs = load_registry(spark, registry_dir).training_run
    unfinished_runs = runs.where(F.col("status").isin("Pending", "Running"))
    return unfinished_runs.select(
        "run_id", "status", "start_time", "user_id", *VERSION_KEY
    )


def incomplete_run_records_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List the completed runs with a null `end_time` or `user_id`."""
    runs = load_registry(spark, registry_dir).training_run.where("status = 'Completed'")
    end_time = F.col("end_time")
    user_id = F.col("user_id")
    return runs.where(end_time.isNull() | user_id.isNull()).select(
        "run_id",
        end_time.isNotNull().alias("has_end_time"),
        user_id.isNotNull().alias("has_user"),
    )


def run_duration_bands_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Bucket each run by duration: minutes, hours, days or unknown."""
    hours = seconds_between("start_time", "end_time") / 3600
    band = (
        F.when(hours >= 24, "days")
        .when(hours >= 1, "hours")
        .when(hours >= 0, "minutes")
    )
    runs = load_registry(spark, registry_dir).training_run
    return runs.select(
        "run_id", "status", band.otherwise("unknown").alias("duration_band")
    )


def longest_runs_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List all runs by descending duration; runs without an end time sort last."""
    duration = seconds_between("start_time", "end_time")
    runs = load_registry(spark, registry_dir).training_run
    return runs.orderBy(duration.desc_nulls_last(), "run_id").select(
        "run_id", "status", "start_time", "end_time"
    )


def median_run_durations_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Compute the exact median run duration per status."""
    registry = load_registry(spark, registry_dir)
    ended_runs = registry.training_run.where("end_time >= start_time")
    durations = ended_runs.withColumn(
        "seconds", seconds_between("start_time", "end_time").cast("double")
    )
    max_rows = registry.row_count("training_run")
    return exact_median(durations, ["status"], "seconds", "median_seconds", max_rows)


def runs_by_weekday_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Count runs by start weekday and status."""
    runs = load_registry(spark, registry_dir).training_run
    weekday = F.dayname(day_of("start_time")).alias("weekday")
    return runs.groupBy(weekday, "status").agg(F.count("*").alias("runs"))


def runs_on_shelved_versions_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """List the runs whose model version is archived or deprecated."""
    registry = load_registry(spark, registry_dir)
    inactive_versions = registry.model_version.where(
        "status IN ('Archived', 'Deprecated')"
    )
    version_stages = inactive_versions.selectExpr(*VERSION_KEY, "status AS stage")
    runs = registry.training_run.join(version_stages, list(VERSION_KEY))
    return runs.select("run_id", "status", *VERSION_KEY, "stage")


def run_logging_spans_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Return each run's first and last snapshot timestamps and its min and max validation loss."""
    snapshots = load_registry(spark, registry_dir).evaluation_metric
    return snapshots.groupBy("run_id").agg(
        F.min("recorded_at").alias("first_logged_at"),
        F.max("recorded_at").alias("last_logged_at"),
        F.min("validation_loss").alias("min_vloss"),
        F.max("validation_loss").alias("max_vloss"),
    )


def run_last_activity_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Return each run's last activity time: end time, else last snapshot time, else start time."""
    registry = load_registry(spark, registry_dir)
    last_snapshot_times = registry.evaluation_metric.groupBy("run_id").agg(
        F.max("recorded_at").alias("logged")
    )
    last_active_at = F.coalesce("end_time", "logged", "start_time").alias(
        "last_active_at"
    )
    runs = registry.training_run.join(last_snapshot_times, "run_id", "left")
    return runs.select("run_id", "status", last_active_at)

"""Queries on datasets and artifacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import month_label
from runledger.functions.decimals import sum_large_integers
from runledger.operators.scan import previous, with_window_calculations
from runledger.reports.model_lifecycle import collect_dataset_names
from runledger.schema import DATASET_VERSION_KEY
from runledger.sources.location import AnyPath
from runledger.sources.registry import load_registry


def dataset_audiences_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Count the distinct runs, models and users that read each dataset."""
    registry = load_registry(spark, registry_dir)
    usage = registry.dataset_used.join(registry.training_run, "run_id")
    counts = (
        F.count_distinct(f"{entity}_id").alias(f"{entity}s")
        for entity in ("run", "model", "user")
    )
    return usage.groupBy("dataset_id").agg(*counts)


def dataset_growth_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Compute each dataset version's change in row count from the previously created version."""
    versions = load_registry(spark, registry_dir).dataset_version
    order_by = ["created_at", "version_no"]
    calculations = {"rows_before": previous("num_rows")}
    return with_window_calculations(
        versions, ["dataset_id"], order_by, calculations
    ).selectExpr(
        *DATASET_VERSION_KEY,
        "num_rows",
        "CAST(num_rows AS DECIMAL(38,0)) - rows_before AS added",
    )


def model_data_sources_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List the distinct sources of the datasets read by each model's runs."""
    registry = load_registry(spark, registry_dir)
    usage = registry.dataset_used.join(
        registry.dataset_version, list(DATASET_VERSION_KEY)
    )
    return (
        usage.join(registry.training_run, "run_id")
        .select("model_id", "source")
        .distinct()
    )


def model_dataset_lists_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Return one row per model with the names of the datasets read by its completed runs."""
    return collect_dataset_names(load_registry(spark, registry_dir))


def monthly_upload_volume_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Sum the bytes of the artifacts uploaded in each month."""
    artifacts = load_registry(spark, registry_dir).model_artifact
    by_month = artifacts.groupBy(month_label("uploaded_at").alias("year_month"))
    return by_month.agg(sum_large_integers("file_size").alias("uploaded_bytes"))

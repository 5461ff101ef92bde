"""Lineage checks for train/test leakage and for public models trained on private data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.plans.runs import get_completed_runs
from runledger.schema import DATASET_VERSION_KEY
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry

# Split types that count as training on a dataset.
TRAINING_SPLITS = ("Train", "Full")


def _get_completed_dataset_usage(registry: Registry) -> DataFrame:
    runs = get_completed_runs(registry).withColumnRenamed("version_no", "model_version")
    usage = registry.dataset_used.join(runs, "run_id")
    return usage.withColumn("learns", F.col("split_type").isin(*TRAINING_SPLITS))


def train_test_overlap(registry: Registry) -> DataFrame:
    """Return model versions trained on a dataset version in one run and tested on it in another.

    Only completed runs are included. The scores of the test runs are likely to be inflated.
    """
    return (
        _get_completed_dataset_usage(registry)
        .groupBy("model_id", "model_version", *DATASET_VERSION_KEY)
        .agg(
            F.count_if("learns").alias("training_runs"),
            F.count_if(F.col("split_type") == "Test").alias("testing_runs"),
        )
        .where("training_runs > 0 AND testing_runs > 0")
    )


def private_data_exposure(registry: Registry) -> DataFrame:
    """Pair each public model with the private dataset versions its completed runs trained on."""
    dataset_version_key = list(DATASET_VERSION_KEY)
    training_usage = (
        _get_completed_dataset_usage(registry)
        .where("learns")
        .groupBy("model_id", *dataset_version_key)
        .agg(F.count("*").alias("runs"), F.min("start_time").alias("first_trained_at"))
    )
    public_models = registry.model.where("is_public").select("model_id", "model_name")
    private_datasets = registry.dataset_version.where("NOT is_public").select(
        *dataset_version_key, "dataset_name"
    )
    exposures = training_usage.join(public_models, "model_id").join(
        private_datasets, dataset_version_key
    )
    return exposures.select(
        *public_models.columns, *private_datasets.columns, "runs", "first_trained_at"
    )


def train_test_overlap_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find model versions that were tested on a dataset version they were also trained on."""
    return train_test_overlap(load_registry(spark, registry_dir))


def private_data_exposure_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find public models that were trained on private datasets."""
    return private_data_exposure(load_registry(spark, registry_dir))

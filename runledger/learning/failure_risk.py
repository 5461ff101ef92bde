"""Predict a run's failure probability from features available at its start time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import timestamp_literal
from runledger.learning.fitting import (
    SETTING_FEATURES,
    TRAINING_CUTOFF,
    clamped_log10_ratio,
    load_or_fit_pipeline,
    with_setting_features,
)
from runledger.plans.runs import get_completed_or_failed_runs, with_algorithm
from runledger.schema import DATASET_VERSION_KEY
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, fingerprint, load_registry
from runledger.sources.scratch import materialize, resolve_output_folder

FEATURES = [*SETTING_FEATURES, "algorithm", "input_rows"]
NUM_HASHED_FEATURES = 2_048
TYPICAL_INPUT_ROWS = 100_000


def start_features(registry: Registry) -> DataFrame:
    """Return completed and failed runs with the `failed` label and the nullable `FEATURES`."""
    input_sizes = (
        registry.dataset_used.join(registry.dataset_version, list(DATASET_VERSION_KEY))
        .groupBy("run_id")
        .agg(F.max("num_rows").alias("input_rows"))
    )
    runs = with_algorithm(get_completed_or_failed_runs(registry), registry, "left")
    return (
        with_setting_features(runs.join(input_sizes, "run_id", "left"), registry)
        .withColumn("input_rows", clamped_log10_ratio("input_rows", TYPICAL_INPUT_ROWS))
        .select("run_id", "start_time", "failed", *FEATURES)
    )


def fit_failure_model(training_runs: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Feature hashing lets it score unseen algorithms and optimizers."""
    # One synthetic row per class, with null features, acts as a prior, so even an empty or
    # single-class training set yields a usable model.
    prior = training_runs.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS failed"
    )
    examples = training_runs.unionByName(prior, allowMissingColumns=True)
    stages = [
        FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
        ),
        LogisticRegression(family="binomial", regParam=0.005, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        examples.selectExpr("*", "double(failed) AS label")
    )


def score_failure_risk(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """Return each run's predicted failure probability with its actual outcome."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(runs).select("run_id", "failed", risk.alias("failure_risk"))


def run_failure_risk_job(
    spark: SparkSession,
    registry_dir: AnyPath,
    output_dir: AnyPath | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a failure risk model on runs before the cutoff date, and score later runs."""
    runs = materialize(start_features(load_registry(spark, registry_dir)))
    is_before_cutoff = F.col("start_time") < timestamp_literal(cutoff)
    model = load_or_fit_pipeline(
        resolve_output_folder(spark, output_dir) / "failure_risk_model",
        fingerprint(spark, registry_dir) + cutoff,
        lambda: fit_failure_model(runs.where(is_before_cutoff)),
    )
    return score_failure_risk(model, runs.where(~is_before_cutoff))

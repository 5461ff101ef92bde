"""Predict a run's final F1 from its first three snapshots."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import timestamp_literal
from runledger.learning.fitting import (
    SETTING_FEATURES,
    TRAINING_CUTOFF,
    clamp,
    load_or_fit_pipeline,
    with_setting_features,
)
from runledger.operators.top import top_n_per_group
from runledger.plans.scores import scored_runs
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, fingerprint, load_registry
from runledger.sources.scratch import materialize, resolve_output_folder

CURVE_FEATURES = [
    "level",
    "first_rise",
    "second_rise",
    "still_rising",
    "loss_trend",
    "is_flat",
]
FEATURES = [*CURVE_FEATURES, *SETTING_FEATURES]
NUM_HASHED_FEATURES = 256

REWEIGHTING_ITERATIONS = 2
# Residuals below this are weighted equally, so a near-zero residual cannot produce a huge weight.
RESIDUAL_FLOOR = 0.01


def _extract_early_curve_features(snapshots: DataFrame) -> DataFrame:
    """Return `third_f1` and `CURVE_FEATURES` per run. Features treat out-of-range F1 as null."""
    first_three = top_n_per_group(snapshots, ["run_id"], ["snapshot_id"], 3)

    def value_at(position: int, column: str, condition: str = "true") -> Column:
        return F.expr(
            f"max({column}) FILTER (WHERE position = {position} AND {condition})"
        )

    in_range = "f1_score BETWEEN 0 AND 1"
    first, second, third = (
        value_at(position, "double(f1_score)", in_range) for position in (1, 2, 3)
    )
    loss_trend = value_at(3, "ln(validation_loss)") - value_at(2, "ln(validation_loss)")
    return first_three.groupBy("run_id").agg(
        value_at(3, "f1_score").alias("third_f1"),
        F.coalesce(third, second, first, F.lit(0.5)).alias("level"),
        (second - first).alias("first_rise"),
        (third - second).alias("second_rise"),
        F.greatest(third - second, F.lit(0)).alias("still_rising"),
        clamp(loss_trend, -1.0, 1.0).alias("loss_trend"),
        ((first == second) & (second == third)).cast("double").alias("is_flat"),
    )


def early_features(registry: Registry) -> DataFrame:
    """Return `final_f1` and the `FEATURES` for completed runs with more than three snapshots."""
    runs = scored_runs(registry).where("snapshots > 3")
    curve_features = runs.join(
        _extract_early_curve_features(registry.evaluation_metric), "run_id"
    )
    return with_setting_features(curve_features, registry).select(
        "run_id", "start_time", "third_f1", "final_f1", *FEATURES
    )


def fit_forecast_model(training_runs: DataFrame) -> PipelineModel:
    """Fit a linear model of a run's remaining F1 gain.

    Some runs collapse late and unpredictably, and these outliers would bias an ordinary
    least-squares fit downwards. Iteratively reweighted least squares (IRLS) with inverse-residual
    weights approximates the median gain instead. Each fit is a single pass over the runs.
    """
    labeled_runs = training_runs.where("final_f1 BETWEEN 0 AND 1").selectExpr(
        "*", "final_f1 - level AS label"
    )
    # One synthetic row with null features and zero gain acts as a prior, so an empty training set
    # still yields a model.
    prior = training_runs.sparkSession.range(1, numPartitions=1).selectExpr(
        "0D AS label"
    )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    examples = hasher.transform(
        labeled_runs.unionByName(prior, allowMissingColumns=True)
    )

    regression = LinearRegression(solver="normal", regParam=0.0005, weightCol="weight")
    model = regression.fit(examples.withColumn("weight", F.lit(1.0)))
    weight = F.expr(f"1 / greatest(abs(label - prediction), {RESIDUAL_FLOOR})")
    for _ in range(REWEIGHTING_ITERATIONS):
        reweighted = model.transform(examples).select(
            "features", "label", weight.alias("weight")
        )
        model = regression.fit(reweighted)
    return PipelineModel([hasher, model])


def forecast_final_f1(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """Return each run's predicted final F1 with its third-snapshot and actual final F1."""
    predicted = clamp(F.col("level") + F.col("prediction"), 0.0, 1.0).alias(
        "predicted_f1"
    )
    return model.transform(runs).select("run_id", "third_f1", "final_f1", predicted)


def final_f1_forecast_job(
    spark: SparkSession,
    registry_dir: AnyPath,
    output_dir: AnyPath | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a final F1 model on runs before the cutoff date, and forecast later runs."""
    runs = materialize(early_features(load_registry(spark, registry_dir)))
    is_before_cutoff = F.col("start_time") < timestamp_literal(cutoff)
    model = load_or_fit_pipeline(
        resolve_output_folder(spark, output_dir) / "f1_forecast_model",
        fingerprint(spark, registry_dir) + cutoff,
        lambda: fit_forecast_model(runs.where(is_before_cutoff)),
    )
    return forecast_final_f1(model, runs.where(~is_before_cutoff))

"""Approximate aggregations using bounded-size sketches, for when exact results are too costly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import day_of
from runledger.operators.joins import lookup
from runledger.plans.runs import get_completed_runs, with_model
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import resolve_output_folder
from runledger.sources.versioned import replace_table

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error below 1%.
REGISTER_BITS = 14
_DISTINCT_COUNT_COLUMNS = {"runs": "run_id", "models": "model_id", "users": "user_id"}

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 5_000

# A frequent-items sketch of this size has a count error of at most 0.05% of the row count.
MAX_TRACKED_SETTINGS = 5_000
SKETCH_MERGE_TASKS = 64


def daily_activity_sketches(registry: Registry) -> DataFrame:
    """Return daily snapshot counts and HyperLogLog sketches of runs, models and users.

    Snapshots that reference a missing run are excluded.
    """
    grouped_snapshots = registry.evaluation_metric.groupBy(
        "run_id", day_of("recorded_at").alias("day")
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketches = (
        F.hll_sketch_agg(
            F.nvl2(column, F.xxhash64(column), F.lit(None)), REGISTER_BITS
        ).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    daily_run_activity = grouped_snapshots.count().join(registry.training_run, "run_id")
    return daily_run_activity.groupBy("day").agg(
        F.sum("count").alias("snapshots"), *sketches
    )


def approx_active_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct runs, models and users per day, per month and overall from the sketches."""
    periods = daily_sketches.selectExpr(
        "*",
        """explode(map('day', string(day), 'month', date_format(day, 'yyyy-MM'), 'all', 'all'))
           AS (grain, period)""",
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _DISTINCT_COUNT_COLUMNS
    )
    return periods.groupBy("grain", "period").agg(
        F.sum("snapshots").alias("snapshots"), *estimates
    )


def approx_score_quantiles(registry: Registry) -> DataFrame:
    """Estimate `QUANTILES` of F1 and loss over completed runs' snapshots, without interpolation."""
    group_cols = ["category", "problem_type"]
    metrics = ["f1_score", "validation_loss"]
    probabilities = list(QUANTILES.values())
    estimates = (
        F.percentile_approx(
            F.col(metric).cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias(metric)
        for metric in metrics
    )
    quantile_exprs = (
        f"CAST(values[{i}] AS DECIMAL(10,4)) AS {name}"
        for i, name in enumerate(QUANTILES)
    )
    runs = with_model(get_completed_runs(registry), registry)
    return (
        lookup(registry.evaluation_metric, runs, ["run_id"])
        .groupBy(*group_cols)
        .agg(F.count("*").alias("snapshots"), *estimates)
        .unpivot([*group_cols, "snapshots"], metrics, "metric", "values")
        .selectExpr(*group_cols, "metric", "snapshots", *quantile_exprs)
    )


def approx_frequent_settings(
    registry: Registry, min_share: float = 0.0045
) -> DataFrame:
    """Return hyperparameter name-value pairs with an estimated share of at least `min_share`.

    Each map task builds one frequent-items sketch, so the long tail of rare values is never
    shuffled. The sketches are merged in two stages to keep the final task small.
    """
    partial_sketches = (
        registry.hyperparameter.withColumn(
            "part", F.spark_partition_id() % SKETCH_MERGE_TASKS
        )
        .withColumn(
            "setting",
            F.expr("length(parameter_name) || ':' || parameter_name || value"),
        )
        .groupBy("part")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(setting, {MAX_TRACKED_SETTINGS}) AS sketch"
            ),
            F.count("*").alias("settings"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_SETTINGS}) AS sketch"),
        F.sum("settings").alias("total"),
    )
    top_k = min(int(1 / min_share) + 1, MAX_TRACKED_SETTINGS)
    return (
        merged_sketch.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .where(F.col("count") >= min_share * F.col("total"))
        .selectExpr(
            "*",
            "int(substring_index(item, ':', 1)) AS name_length",
            "substr(item, instr(item, ':') + 1) AS text",
        )
        .selectExpr(
            "left(text, name_length) AS parameter_name",
            "substr(text, name_length + 1) AS value",
            "count AS approx_count",
            "total AS total_settings",
        )
    )


def approx_active_counts_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Save daily sketches of metric logging activity and estimate distinct counts from them."""
    sketches = daily_activity_sketches(load_registry(spark, registry_dir))
    saved_sketches = replace_table(
        resolve_output_folder(spark, output_dir) / "daily_activity_sketches", sketches
    )
    return approx_active_counts(saved_sketches)


def approx_score_quantiles_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Estimate the median and tail quantiles of F1 and loss per category and problem type."""
    return approx_score_quantiles(load_registry(spark, registry_dir))


def approx_frequent_settings_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Find the most frequent hyperparameter settings across all runs."""
    return approx_frequent_settings(load_registry(spark, registry_dir))

"""Score distribution statistics by model category and problem type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.decimals import (
    from_score_units,
    loss_total,
    sample_variance,
    sum_scores,
    to_score_units,
)
from runledger.operators.joins import lookup
from runledger.plans.runs import get_completed_runs, with_algorithm, with_model
from runledger.plans.scores import with_mean_scores
from runledger.reports.export import export_report
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry
from runledger.sources.scratch import materialize

_GROUP_COLUMNS = ["category", "problem_type"]


def category_statistics(registry: Registry) -> DataFrame:
    """Compute mean scores and F1 statistics over completed runs' snapshots, best mean F1 first."""
    runs = with_model(with_algorithm(get_completed_runs(registry), registry), registry)
    snapshots = lookup(registry.evaluation_metric, runs, ["run_id"])
    # Aggregate both grains in one pass: per F1 value for the statistics, and per run for the counts.
    grouping_sets = [
        [*_GROUP_COLUMNS, "f1_score"],
        [*_GROUP_COLUMNS, "model_id", "run_id"],
    ]
    counts = materialize(
        snapshots.groupingSets(
            grouping_sets, *_GROUP_COLUMNS, "f1_score", "model_id", "run_id"
        ).agg(
            F.count("*").alias("count"),
            sum_scores("accuracy").alias("accuracy_total"),
            loss_total("validation_loss").alias("loss_total"),
        )
    )
    count_aggregates = F.count("*").alias("total_runs"), F.count_distinct(
        "model_id"
    ).alias("model_count")
    return (
        with_mean_scores(
            compute_score_statistics(counts.where("run_id IS NULL"), _GROUP_COLUMNS)
        )
        .join(
            counts.where("run_id IS NOT NULL")
            .groupBy(*_GROUP_COLUMNS)
            .agg(*count_aggregates),
            _GROUP_COLUMNS,
        )
        .selectExpr(
            *_GROUP_COLUMNS,
            "total_runs",
            "model_count",
            "avg_acc AS avg_accuracy",
            "avg_f1",
            "avg_vloss",
            "f1_std_dev",
            "min_f1",
            "max_f1",
            "median_f1",
        )
        .orderBy(F.desc("avg_f1"), *_GROUP_COLUMNS)
    )


def compute_score_statistics(histogram: DataFrame, by: list[str]) -> DataFrame:
    """Compute per-group totals and the sample standard deviation, min, max and exact median of F1.

    `histogram` holds a `count` and totals per distinct score. A score has at most 199,999 distinct
    values, which bounds the median's aggregation state regardless of group size. Scores are scaled
    to integer units of 0.0001, so midpoints are represented exactly.
    """
    f1_units = to_score_units("f1_score")
    weight = F.col("count").cast("decimal(14,0)")
    variance = sample_variance(
        F.sum("count"), F.sum(weight * f1_units), F.sum(weight * f1_units * f1_units)
    )
    median = F.percentile(f1_units, 0.5, F.col("count"))
    return histogram.groupBy(*by).agg(
        F.sum("count").alias("snapshots"),
        F.sum(weight * F.col("f1_score")).alias("f1_total"),
        F.sum("accuracy_total").alias("accuracy_total"),
        F.sum("loss_total").alias("loss_total"),
        from_score_units(F.sqrt(variance)).cast("decimal(6,4)").alias("f1_std_dev"),
        F.min("f1_score").alias("min_f1"),
        F.max("f1_score").alias("max_f1"),
        from_score_units(median).cast("decimal(5,4)").alias("median_f1"),
    )


def category_statistics_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Compute score statistics per category and problem type and export the report as CSV."""
    return export_report(
        spark, "category_statistics", category_statistics, registry_dir, output_dir
    )

"""Model performance by training set size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.joins import lookup
from runledger.plans.runs import with_algorithm, with_model
from runledger.plans.scores import scored_runs, build_total_aggregates, with_mean_scores
from runledger.reports.export import export_report
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry

_GROUP_COLUMNS = (
    "dataset_name",
    "dataset_version",
    "num_rows",
    "num_features",
    "split_type",
    "model_name",
    "algorithm",
)


def dataset_size_performance(registry: Registry, split: str = "Train") -> DataFrame:
    """Compute mean scores per dataset version, model and algorithm, largest datasets first.

    Rows are grouped by name rather than id, so datasets or models with the same name are merged.
    A run that used two datasets in the given split is counted under both.
    """
    usage = registry.dataset_used.where(F.col("split_type") == split)
    usage_with_sizes = usage.join(
        registry.dataset_version, ["dataset_id", "version_no"]
    ).selectExpr(
        "run_id",
        "dataset_name",
        "version_no AS dataset_version",
        "num_rows",
        "num_features",
        "split_type",
    )
    runs = with_model(with_algorithm(scored_runs(registry), registry), registry)
    totals = (
        lookup(usage_with_sizes, runs, ["run_id"])
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            *build_total_aggregates(),
            F.count_distinct("run_id").alias("runs_using_this_dataset")
        )
    )
    return (
        with_mean_scores(totals)
        .withColumnRenamed("avg_acc", "avg_accuracy")
        .select(
            *_GROUP_COLUMNS,
            "avg_f1",
            "avg_accuracy",
            "avg_vloss",
            "runs_using_this_dataset"
        )
        .orderBy(F.desc("num_rows"), *_GROUP_COLUMNS)
    )


def dataset_size_performance_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """List training set sizes with their mean scores and export the report as CSV."""
    return export_report(
        spark,
        "dataset_size_performance",
        dataset_size_performance,
        registry_dir,
        output_dir,
    )

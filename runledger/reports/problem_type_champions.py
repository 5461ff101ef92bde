"""The best model version for each problem type."""

from pyspark.sql import DataFrame, SparkSession

from runledger.functions.decimals import precise_mean_score
from runledger.operators.top import top_with_ties
from runledger.plans.runs import with_algorithm, with_model
from runledger.plans.scores import (
    roll_up_totals,
    aggregate_version_totals,
    with_mean_scores,
)
from runledger.reports.export import export_report
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry

_GROUP_COLUMNS = ("problem_type", "model_name", "version_no", "algorithm")


def problem_type_champions(registry: Registry) -> DataFrame:
    """Return the versions with the highest mean F1 for each problem type.

    Models with the same name are merged. Means are compared unrounded: exact ties are all kept,
    but a version that ties only after rounding is excluded.
    """
    versions = with_model(
        with_algorithm(aggregate_version_totals(registry), registry), registry
    )
    mean_f1 = precise_mean_score("f1_total", "snapshots")
    candidates = with_mean_scores(roll_up_totals(versions, _GROUP_COLUMNS)).withColumn(
        "mean_f1", mean_f1
    )
    return (
        top_with_ties(candidates, ["problem_type"], "mean_f1")
        .select(*_GROUP_COLUMNS, "avg_f1", "avg_acc", "avg_vloss", "run_count")
        .orderBy(*_GROUP_COLUMNS)
    )


def problem_type_champions_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Find the best model version per problem type and export the report as CSV."""
    return export_report(
        spark,
        "problem_type_champions",
        problem_type_champions,
        registry_dir,
        output_dir,
    )

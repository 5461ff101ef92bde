"""A/B comparison of challenger deployments against their baselines."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.joins import lookup, lookup_with_fallback
from runledger.plans.runs import get_deployments_with_version_key, with_model
from runledger.plans.scores import scored_runs, build_total_aggregates, with_mean_scores
from runledger.reports.export import export_report
from runledger.schema import VERSION_KEY
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import materialize

_MEAN_COLUMNS = ("avg_f1", "avg_acc", "avg_vloss")

# The F1, accuracy and loss imputed for a variant whose model has no scores.
IMPUTED_SCORES = {
    "challenger": ("0.85", "0.86", "0.12"),
    "baseline": ("0.72", "0.74", "0.65"),
}


def get_deployment_scores(registry: Registry) -> DataFrame:
    """Return each deployment with its version's mean scores, falling back to its model's."""
    grouping_sets = [list(VERSION_KEY), ["model_id"]]
    totals = (
        scored_runs(registry)
        .groupingSets(grouping_sets, *VERSION_KEY)
        .agg(*build_total_aggregates())
    )
    means = materialize(with_mean_scores(totals).select(*VERSION_KEY, *_MEAN_COLUMNS))
    lookup_levels = [
        (means, VERSION_KEY),
        (means.where("version_no IS NULL"), ["model_id"]),
    ]
    deployments = get_deployments_with_version_key(registry).select(
        "deployment_id", *VERSION_KEY, "status", "environment", "compared_with"
    )
    return lookup_with_fallback(deployments, lookup_levels, _MEAN_COLUMNS).select(
        *deployments.columns, *_MEAN_COLUMNS
    )


def deployment_ab(
    registry: Registry, threshold: str = "0.02", impute: bool = True
) -> DataFrame:
    """Compare each challenger with its baseline, sorted by descending absolute F1 difference.

    A variant wins if its F1 is higher by more than `threshold`. With `impute`, a variant without
    scores uses `IMPUTED_SCORES`, which favour the challenger. Otherwise, such a pair has null
    metrics and the verdict 'insufficient_data'. For a significance test, which this report does
    not perform, see `deployment_ab_significance`.
    """
    scores = get_deployment_scores(registry)
    challengers = with_model(
        _build_variant_scores(scores, "challenger", impute), registry
    )
    baselines = _build_variant_scores(scores, "baseline", impute).selectExpr(
        "deployment_id AS compared_with", "version_no AS baseline_version", "baseline"
    )
    f1_delta = F.col("f1_improvement")
    margin = Decimal(threshold)
    verdict = (
        F.when(f1_delta.isNull(), "insufficient_data")
        .when(F.abs(f1_delta) <= margin, "no_significant_diff")
        .when(f1_delta > 0, "challenger_wins")
        .otherwise("baseline_wins")
    )
    return (
        lookup(challengers, baselines, ["compared_with"])
        .selectExpr(
            "deployment_id",
            "model_name",
            "version_no AS challenger_version",
            "status AS challenger_status",
            "environment",
            "challenger.avg_f1 AS challenger_f1",
            "baseline_version",
            "baseline.avg_f1 AS baseline_f1",
            "challenger.avg_f1 - baseline.avg_f1 AS f1_improvement",
            "challenger.avg_acc - baseline.avg_acc AS acc_improvement",
            "baseline.avg_vloss - challenger.avg_vloss AS vloss_reduction",
        )
        .withColumn("ab_verdict", verdict)
        .orderBy(F.abs(f1_delta).desc_nulls_last(), "deployment_id")
    )


def _build_variant_scores(scores: DataFrame, variant: str, impute: bool) -> DataFrame:
    """Add a struct column of mean scores named after `variant`, optionally imputing nulls."""
    means = [
        F.coalesce(name, F.lit(Decimal(imputed_value) if impute else None)).alias(name)
        for name, imputed_value in zip(_MEAN_COLUMNS, IMPUTED_SCORES[variant])
    ]
    return scores.withColumn(variant, F.struct(*means))


def deployment_ab_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Compare challengers with baselines, imputing missing scores, and export the report as CSV."""

    def build_report(registry: Registry) -> DataFrame:
        return deployment_ab(registry).drop("deployment_id")

    return export_report(spark, "deployment_ab", build_report, registry_dir, output_dir)


def deployment_ab_observed_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Compare challengers with their baselines on observed scores only."""
    return deployment_ab(load_registry(spark, registry_dir), impute=False)

"""Point-in-time scores and A/B significance tests for deployments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import day_of
from runledger.functions.decimals import (
    SCORE_UNITS,
    mean_score,
    sample_variance,
    sum_scores,
    to_score_units,
    sum_large_integers,
)
from runledger.operators.as_of import with_as_of_totals
from runledger.operators.joins import lookup, selective_lookup
from runledger.operators.scan import running_max, running_sum
from runledger.plans.runs import get_completed_runs, get_deployments_with_version_key
from runledger.plans.scores import scored_runs
from runledger.schema import VERSION_KEY
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import materialize


def deployment_scores_as_of(registry: Registry) -> DataFrame:
    """Return F1 statistics for each deployment's version and model as of its deployment time.

    Only completed runs are used. Snapshots recorded exactly at `deployed_at` are included.
    """
    deployments = get_deployments_with_version_key(registry).select(
        "deployment_id", *VERSION_KEY, "deployed_at"
    )
    f1_timeline = materialize(_build_f1_timeline(registry))
    totals_by_key = {
        VERSION_KEY: {
            "known_snapshots": running_sum("snapshots"),
            "known_total": running_sum("f1_total"),
            "version_best_f1": running_max("best_f1"),
        },
        ("model_id",): {"model_best_f1": running_max("best_f1")},
    }
    max_rows = f1_timeline.select().union(deployments.select()).count()
    return with_as_of_totals(
        deployments, "deployed_at", f1_timeline, "known_at", totals_by_key, max_rows
    ).select(
        "deployment_id",
        "model_id",
        F.col("version_no").alias("version_number"),
        "deployed_at",
        F.zeroifnull("known_snapshots").alias("version_snapshots"),
        mean_score("known_total", "known_snapshots").alias("version_avg_f1"),
        "version_best_f1",
        "model_best_f1",
    )


def _build_f1_timeline(registry: Registry) -> DataFrame:
    """Return F1 aggregates per model version, with the time at which each became available.

    Snapshots are pre-aggregated to one row per run and day, unless a deployment may fall between
    that day's snapshots. Only those days are read back at snapshot granularity.
    """
    snapshots = registry.evaluation_metric.withColumn("day", day_of("recorded_at"))
    aggregates = {
        "snapshots": F.count("*"),
        "f1_total": sum_scores("f1_score"),
        "best_f1": F.max("f1_score"),
    }
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    run_days = snapshots.groupBy("run_id", "day").agg(
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("known_at"),
        *agg_exprs,
    )
    deployment_days = registry.deployment.groupBy(
        "model_id", day_of("deployed_at").alias("day")
    ).agg(
        F.min("deployed_at").alias("first_rollout"),
        F.max("deployed_at").alias("last_rollout"),
    )
    run_days = run_days.join(
        get_completed_runs(registry).select("run_id", *VERSION_KEY), "run_id"
    )
    run_days = materialize(
        lookup(run_days, deployment_days, ["model_id", "day"], "left")
    )

    overlaps_deployment = F.expr(
        "(first_rollout < known_at AND last_rollout >= first_at) IS TRUE"
    )
    overlapping_days = run_days.where(overlaps_deployment).select(
        "run_id", "day", *VERSION_KEY
    )
    per_timestamp = selective_lookup(snapshots, overlapping_days, ["run_id", "day"])
    per_timestamp = per_timestamp.groupBy(
        *VERSION_KEY, F.col("recorded_at").alias("known_at")
    ).agg(*agg_exprs)
    return (
        run_days.where(~overlaps_deployment)
        .select(*VERSION_KEY, "known_at", *aggregates)
        .union(per_timestamp)
    )


def deployment_ab_significance(registry: Registry) -> DataFrame:
    """Run Welch's t-test for each challenger against its baseline, using each run's final F1.

    The test statistics are null if either sample has fewer than two runs or both have zero
    variance.
    """
    f1_units = to_score_units("final_f1")
    run_count = F.count("*")
    f1_sum = sum_large_integers(f1_units)
    sample_stats = F.struct(
        run_count.alias("runs"),
        f1_sum.alias("total"),
        (
            sample_variance(run_count, f1_sum, sum_large_integers(f1_units * f1_units))
            / run_count
        ).alias("mean_variance"),
    )
    version_stats = (
        scored_runs(registry).groupBy(*VERSION_KEY).agg(sample_stats.alias("sample"))
    )
    deployments = lookup(
        get_deployments_with_version_key(registry), version_stats, VERSION_KEY, "left"
    )
    challengers = deployments.withColumnsRenamed(
        {"compared_with": "baseline_id", "sample": "a"}
    )
    baselines = deployments.selectExpr("deployment_id AS baseline_id", "sample AS b")
    pairs = challengers.join(baselines, "baseline_id").selectExpr(
        "*",
        # Compute the numerator in exact arithmetic so that equal means differ by exactly zero.
        "double(a.total * b.runs - b.total * a.runs) / a.runs / b.runs AS difference",
        "nullif(a.mean_variance + b.mean_variance, 0) AS variance",
    )
    return pairs.selectExpr(
        "deployment_id",
        "baseline_id",
        "ifnull(a.runs, 0) AS challenger_runs",
        "ifnull(b.runs, 0) AS baseline_runs",
        f"difference / {SCORE_UNITS} AS mean_difference",
        "difference / sqrt(variance) AS t_statistic",
        """CASE WHEN variance IS NOT NULL THEN pow(variance, 2)
               / (pow(a.mean_variance, 2) / (a.runs - 1) + pow(b.mean_variance, 2) / (b.runs - 1))
           END AS degrees_of_freedom""",
    )


def deployment_scores_as_of_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Report each deployed version's F1 scores as of its deployment time."""
    return deployment_scores_as_of(load_registry(spark, registry_dir))


def deployment_ab_significance_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Compute Welch's t-statistic for each challenger deployment against its baseline."""
    return deployment_ab_significance(load_registry(spark, registry_dir))

"""Dataset usage analytics: deprecation impact, staleness, co-usage and size-score correlation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.decimals import sum_large_integers
from runledger.operators.as_of import with_as_of_totals
from runledger.operators.joins import lookup
from runledger.operators.ranks import with_average_rank
from runledger.operators.scan import running_max, running_sum
from runledger.operators.sets import count_co_occurrences
from runledger.plans.artifacts import artifacts_per_run
from runledger.plans.runs import get_completed_runs, with_model
from runledger.plans.scores import scored_runs
from runledger.schema import DATASET_VERSION_KEY
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import materialize

_DATASET_VERSION_KEY_COLUMNS = list(DATASET_VERSION_KEY)


def deprecated_dataset_impact(registry: Registry) -> DataFrame:
    """Summarize the completed runs and downstream assets of each deprecated dataset version."""
    model_version_key = ["model_id", "version_number"]
    deprecated_versions = registry.dataset_version.where("status = 'Deprecated'")
    runs = get_completed_runs(registry).selectExpr(
        "run_id", "model_id", "version_no AS version_number"
    )
    live_deployment_counts = (
        registry.deployment.where("status = 'Production'")
        .groupBy(*model_version_key)
        .count()
    )
    # Aggregate by model version first so its deployments are not counted once per run.
    per_model_version = (
        registry.dataset_used.join(
            deprecated_versions, _DATASET_VERSION_KEY_COLUMNS, "left_semi"
        )
        .join(runs, "run_id")
        .transform(lookup, artifacts_per_run(registry), ["run_id"], "left")
        .groupBy(*_DATASET_VERSION_KEY_COLUMNS, *model_version_key)
        .agg(
            F.count("*").alias("runs"),
            F.sum("artifacts").alias("artifacts"),
            sum_large_integers("artifact_bytes").alias("artifact_bytes"),
        )
    )
    impact = (
        lookup(per_model_version, live_deployment_counts, model_version_key, "left")
        .groupBy(*_DATASET_VERSION_KEY_COLUMNS)
        .agg(
            F.sum("runs").alias("runs"),
            F.count_distinct("model_id").alias("models"),
            F.count("*").alias("model_versions"),
            F.sum("artifacts").alias("artifacts"),
            sum_large_integers("artifact_bytes").alias("artifact_bytes"),
            F.sum("count").alias("live_deployments"),
        )
    )
    return (
        deprecated_versions.select(*_DATASET_VERSION_KEY_COLUMNS, "dataset_name")
        .join(impact, _DATASET_VERSION_KEY_COLUMNS, "left")
        .fillna(0)
    )


def dataset_version_staleness(registry: Registry) -> DataFrame:
    """Return dataset usage records for which a newer version existed when the run started.

    `versions_behind` is the dataset's version count as of the run's start, minus its count as of
    the creation of the version used. These two as-of counts avoid joining every usage record to
    every version.
    """
    versions = registry.dataset_version
    releases = versions.selectExpr(
        "dataset_id",
        "created_at AS released_at",
        "struct(created_at, version_no, num_rows) AS release",
    )
    max_rows = registry.row_count("dataset_used", "dataset_version", "dataset_version")
    release_count = running_sum(F.col("release").isNotNull().cast("int"))

    def with_release_totals(df: DataFrame, time_col: str, **totals) -> DataFrame:
        return with_as_of_totals(
            df, time_col, releases, "released_at", {("dataset_id",): totals}, max_rows
        )

    numbered_versions = with_release_totals(
        versions.select(*_DATASET_VERSION_KEY_COLUMNS, "created_at", "num_rows"),
        "created_at",
        number=release_count,
    )
    run_starts = registry.training_run.select("run_id", "start_time")
    usage = registry.dataset_used.join(run_starts, "run_id")
    usage_with_releases = with_release_totals(
        usage, "start_time", available=release_count, newest=running_max("release")
    )
    return (
        lookup(usage_with_releases, numbered_versions, _DATASET_VERSION_KEY_COLUMNS)
        .where("available > number")
        .selectExpr(
            "run_id",
            *_DATASET_VERSION_KEY_COLUMNS,
            "split_type",
            "available - number AS versions_behind",
            "newest.version_no AS newest_version",
            "CAST(newest.num_rows AS DECIMAL(38,0)) - num_rows AS row_difference",
        )
    )


def dataset_co_usage(registry: Registry) -> DataFrame:
    """Return each pair of datasets read by the same run, with the Jaccard index of their runs."""
    usage = registry.dataset_used.select("run_id", "dataset_id").distinct()
    run_counts = usage.groupBy("dataset_id").count()
    pairs = count_co_occurrences(usage, "run_id", "dataset_id")
    pairs = pairs.toDF("dataset_a", "dataset_b", "shared_runs")
    for side in "ab":
        pairs = lookup(
            pairs,
            run_counts.toDF(f"dataset_{side}", f"runs_{side}"),
            [f"dataset_{side}"],
        )
    return pairs.selectExpr(
        "dataset_a",
        "dataset_b",
        "shared_runs",
        "runs_a",
        "runs_b",
        "shared_runs / (runs_a + runs_b - shared_runs) AS jaccard",
    )


def dataset_size_correlation(registry: Registry) -> DataFrame:
    """Compute the correlation between training row count and final F1 per problem type.

    `pearson` and `slope` use log10 of the row count, and `spearman` uses ranks. All three are
    null when the row count or the score is constant.
    """
    training_sizes = (
        registry.dataset_used.where("split_type = 'Train'")
        .join(
            registry.dataset_version.where("num_rows > 0"), _DATASET_VERSION_KEY_COLUMNS
        )
        .groupBy("run_id")
        .agg(sum_large_integers("num_rows").alias("size"))
    )
    runs = with_model(scored_runs(registry).join(training_sizes, "run_id"), registry)
    observations = materialize(runs.select("problem_type", "size", "final_f1"))
    rank_cols = {"size": "size_rank", "final_f1": "score_rank"}
    ranked = with_average_rank(
        observations, ["problem_type"], rank_cols, observations.count()
    )

    def correlation(x: Column | str, y: str) -> Column:
        return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))

    log_size = F.log10("size")
    has_variance = (F.min("size") < F.max("size")) & (
        F.min("final_f1") < F.max("final_f1")
    )
    slope = F.try_divide(F.covar_pop(log_size, "final_f1"), F.var_pop(log_size))
    return ranked.groupBy("problem_type").agg(
        F.count("*").alias("runs"),
        F.when(has_variance, correlation(log_size, "final_f1")).alias("pearson"),
        F.when(has_variance, slope).alias("slope"),
        F.when(has_variance, correlation("size_rank", "score_rank")).alias("spearman"),
    )


def deprecated_dataset_impact_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Count the runs, models, artifacts and live deployments that depend on deprecated data."""
    return deprecated_dataset_impact(load_registry(spark, registry_dir))


def dataset_version_staleness_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Find runs that read a stale dataset version when a newer one was available."""
    return dataset_version_staleness(load_registry(spark, registry_dir))


def dataset_co_usage_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find datasets that are read by the same runs and measure their overlap."""
    return dataset_co_usage(load_registry(spark, registry_dir))


def dataset_size_correlation_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Measure the correlation between training set size and final F1 per problem type."""
    return dataset_size_correlation(load_registry(spark, registry_dir))

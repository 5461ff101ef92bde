"""Serving analytics: production periods, infrastructure inventory and deployment reliability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import month_label, seconds_between
from runledger.functions.decimals import percentage
from runledger.functions.json_text import json_int, json_string, with_json_struct
from runledger.operators.ranks import exact_median
from runledger.operators.scan import earlier_max, running_sum, with_window_calculations
from runledger.plans.runs import get_deployments_with_version_key
from runledger.schema import VERSION_KEY
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry

SECONDS_PER_HOUR = 3_600

_SERVER_INFO_FIELDS = ["provider", "region", "instance"]


def production_periods(registry: Registry) -> DataFrame:
    """Merge each model's overlapping or adjacent production intervals and measure the gaps.

    Failed deployments and those with `retired_at` before `deployed_at` are excluded. `period_end`
    is null if any deployment in the period was never retired.
    """
    intervals = (
        registry.deployment.where("environment = 'Production' AND status <> 'Failed'")
        .where("retired_at IS NULL OR retired_at >= deployed_at")
        .select(
            "model_id", "deployment_id", "version_number", "deployed_at", "retired_at"
        )
    )
    # Wrap the end time in a struct so that null (open-ended) sorts after every timestamp.
    interval_end = F.expr("struct(retired_at IS NULL AS is_open, retired_at AS at)")
    order_cols = ["deployed_at", "deployment_id"]
    with_gaps = with_window_calculations(
        intervals, ["model_id"], order_cols, {"reached": earlier_max(interval_end)}
    ).selectExpr("*", "if(deployed_at > reached.at, reached.at, NULL) AS idle_since")
    running_gap_count = {
        "period": running_sum(F.col("idle_since").isNotNull().cast("int"))
    }
    with_period_ids = with_window_calculations(
        with_gaps,
        ["model_id"],
        order_cols,
        running_gap_count,
        registry.row_count("deployment"),
    )
    return (
        with_period_ids.groupBy("model_id", "period")
        .agg(
            F.min("deployed_at").alias("period_start"),
            F.max(interval_end)["at"].alias("period_end"),
            F.count("*").alias("deployments"),
            F.count_distinct("version_number").alias("versions"),
            F.max(seconds_between("idle_since", "deployed_at"))
            .cast("double")
            .alias("gap_seconds"),
        )
        .drop("period")
    )


def serving_fleet(registry: Registry) -> DataFrame:
    """Aggregate deployments with status 'Production' by environment, provider, region and instance.

    Server fields are parsed from `server_info` when it is a JSON object. Fields that are missing
    or have the wrong JSON type are null, and the deployment is still counted.
    """
    live_deployments = registry.deployment.where("status = 'Production'")
    servers = with_json_struct(
        live_deployments, "server_info", "server", [*_SERVER_INFO_FIELDS, "replicas"]
    )
    server_cols = {
        name: json_string(F.col("server")[name]) for name in _SERVER_INFO_FIELDS
    }
    return (
        servers.withColumns(
            {**server_cols, "replicas": json_int(F.col("server.replicas"))}
        )
        .groupBy("environment", *_SERVER_INFO_FIELDS)
        .agg(
            F.count("*").alias("deployments"),
            F.count_distinct("model_id").alias("models"),
            F.zeroifnull(F.sum("replicas")).alias("total_replicas"),
            F.count_if(F.col("replicas").isNull()).alias("unknown_replicas"),
        )
    )


def deployment_reliability(registry: Registry) -> DataFrame:
    """Return deployment counts, failure rate and exact median durations per month and environment.

    Lead time is measured from version creation to deployment, and lifetime from deployment to
    retirement. Negative durations are excluded.
    """
    group_cols = ["year_month", "environment"]
    deployments = get_deployments_with_version_key(registry).withColumn(
        "year_month", month_label("deployed_at")
    )
    failed_count = F.count_if(F.col("status") == "Failed")
    rollback_count = F.count_if(F.col("status") == "Rolled Back")
    counts = deployments.groupBy(*group_cols).agg(
        F.count("*").alias("deployments"),
        failed_count.alias("failed"),
        rollback_count.alias("rolled_back"),
        percentage(failed_count + rollback_count, F.count("*")).alias(
            "failure_rate_pct"
        ),
    )

    duration_cols = {
        "median_lead_hours": seconds_between("created_at", "deployed_at"),
        "median_life_hours": seconds_between("deployed_at", "retired_at"),
    }
    versions = registry.model_version.select(*VERSION_KEY, "created_at")
    durations = (
        deployments.join(versions, list(VERSION_KEY), "left")
        .withColumns(duration_cols)
        .unpivot(group_cols, list(duration_cols), "measure", "seconds")
        .where("seconds >= 0")
    )
    max_rows = len(duration_cols) * registry.row_count("deployment")
    medians = (
        exact_median(durations, [*group_cols, "measure"], "seconds", "median", max_rows)
        .groupBy(*group_cols)
        .pivot("measure", list(duration_cols))
        .agg(F.max(F.col("median").cast("double") / SECONDS_PER_HOUR))
    )
    return counts.join(medians, group_cols, "left")


def production_periods_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Merge each model's production deployments into continuous service periods."""
    return production_periods(load_registry(spark, registry_dir))


def serving_fleet_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Summarize live deployments by provider, region and instance."""
    return serving_fleet(load_registry(spark, registry_dir))


def deployment_reliability_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Report deployment frequency, failure rate and lead time by month and environment."""
    return deployment_reliability(load_registry(spark, registry_dir))

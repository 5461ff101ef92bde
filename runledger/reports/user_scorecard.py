"""Per-user totals for runs, models, datasets, artifacts, storage and deployments."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.decimals import (
    to_gibibytes,
    format_gibibytes,
    sum_large_integers,
)
from runledger.reports.export import export_report
from runledger.sources.csv_files import export_csv
from runledger.sources.location import AnyPath, Location
from runledger.sources.publish import publish_once
from runledger.sources.registry import Registry, fingerprint, load_registry
from runledger.sources.scratch import resolve_output_folder

OVERFLOW_DIR = "user_scorecard_oversized"

_FANOUT_FACTORS = (
    "runs_triggered",
    "model_links",
    "datasets_contributed",
    "deployment_links",
)
_OVERFLOW_COLUMNS = ("user_id", "stored_bytes", *_FANOUT_FACTORS, "total_storage_gb")


def user_scorecard(
    registry: Registry, storage: Literal["fanout", "exact"] = "fanout"
) -> DataFrame:
    """Return one row per user, including inactive users, sorted by descending run count.

    `storage="exact"` reports the actual size of the user's artifacts. "fanout" reproduces the
    inflated total from joining runs, links and artifacts to the user before summing: the size
    multiplied by the counts of runs and of model, dataset and deployment links. It exists for
    backward compatibility with reports computed that way and does not measure real storage. Values
    that overflow the column are null here; `find_storage_overflows` returns them in full.
    """
    if storage not in ("fanout", "exact"):
        raise ValueError(f"storage must be 'fanout' or 'exact', not {storage!r}")
    full_name = F.concat(
        F.concat_ws(" ", "first_name", "middle_name"), F.lit(" "), "last_name"
    )
    return (
        _get_user_activity(registry)
        .select(
            "user_id",
            full_name.alias("full_name"),
            "role",
            "email",
            "runs_triggered",
            "models_owned",
            "datasets_contributed",
            "artifacts_uploaded",
            _compute_storage_gb(_FANOUT_FACTORS if storage == "fanout" else ()).alias(
                "total_storage_gb"
            ),
            "deployments_involved",
        )
        .orderBy(F.desc("runs_triggered"), "user_id")
    )


def _compute_storage_gb(factors: Sequence[str]) -> Column:
    multiplier = F.lit(1).cast("decimal(38,0)")
    for factor in factors:
        multiplier = F.try_multiply(multiplier, F.greatest(factor, F.lit(1)))
    return to_gibibytes("stored_bytes", multiplier)


def find_storage_overflows(registry: Registry) -> DataFrame:
    """List users whose fan-out storage overflows decimal(38,3), with its factors and value as text."""
    factors = {name: F.greatest(name, F.lit(1)) for name in _FANOUT_FACTORS}
    users = (
        _get_user_activity(registry)
        .where(_compute_storage_gb(_FANOUT_FACTORS).isNull())
        .withColumns(factors)
    )
    formatted_storage = format_gibibytes("stored_bytes", _FANOUT_FACTORS)
    return users.withColumn("total_storage_gb", formatted_storage).select(
        *_OVERFLOW_COLUMNS
    )


def export_storage_overflows(
    registry: Registry, report_df: DataFrame, output: Location, source_fingerprint: str
) -> None:
    """Publish the result of `find_storage_overflows` as CSV alongside the computed report.

    The output is usually header-only. User activity is recomputed only if `report_df` contains a
    null `total_storage_gb`.
    """

    def write_overflows(folder: Location) -> None:
        if report_df.where("total_storage_gb IS NULL").isEmpty():
            overflow_df = report_df.limit(0).selectExpr(
                *(f"'' AS {name}" for name in _OVERFLOW_COLUMNS)
            )
        else:
            overflow_df = find_storage_overflows(registry)
        export_csv(overflow_df, folder)

    publish_once(output / OVERFLOW_DIR, source_fingerprint, write_overflows)


def _get_user_activity(registry: Registry) -> DataFrame:
    """Join users to their activity counts, pre-aggregating each child table to one row per user."""
    runs = registry.training_run.groupBy("user_id").agg(
        F.count("*").alias("runs_triggered")
    )
    artifacts = registry.model_artifact.groupBy("user_id").agg(
        F.count("*").alias("artifacts_uploaded"),
        sum_large_integers("file_size").alias("stored_bytes"),
    )
    deployments = registry.deployment.selectExpr(
        "deployment_id AS object_id", "true AS deployed"
    )
    object_type = F.col("object_type")
    links = (
        registry.user_link.join(deployments, "object_id", "left")
        .groupBy("user_id")
        .agg(
            F.count_if(object_type == "model").alias("model_links"),
            F.count_if((object_type == "model") & (F.col("role") == "Owner")).alias(
                "models_owned"
            ),
            F.count_if(object_type == "dataset").alias("datasets_contributed"),
            F.count_if(object_type == "deployment").alias("deployment_links"),
            F.count_if((object_type == "deployment") & F.col("deployed")).alias(
                "deployments_involved"
            ),
        )
    )
    users = registry.users.drop("password_hash")
    for activity in (runs, artifacts, links):
        users = users.join(activity, "user_id", "left")
    return users.fillna(0)


def user_scorecard_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Summarise each user's activity with the fan-out storage total and export the report as CSV."""
    output = resolve_output_folder(spark, output_dir)

    def build_report(registry: Registry) -> DataFrame:
        return user_scorecard(registry).drop("user_id")

    def write_side_outputs(report_df: DataFrame) -> None:
        registry = load_registry(spark, registry_dir)
        source_fingerprint = fingerprint(spark, registry_dir)
        export_storage_overflows(registry, report_df, output, source_fingerprint)

    return export_report(
        spark, "user_scorecard", build_report, registry_dir, output, write_side_outputs
    )


def user_scorecard_exact_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Summarise each user's activity with the actual size of their artifacts."""
    return user_scorecard(load_registry(spark, registry_dir), storage="exact")

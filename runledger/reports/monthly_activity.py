"""Monthly counts of run outcomes, active users and trained models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import month_label
from runledger.functions.decimals import percentage
from runledger.reports.export import export_report
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry


def build_outcome_aggregates() -> list[Column]:
    """Build aggregates for total runs (non-null `status`), counts per outcome and success rate."""
    status = F.col("status")
    total = F.count(status)
    completed = F.count_if(status == "Completed")
    return [
        total.alias("total_runs"),
        completed.alias("completed"),
        F.count_if(status == "Failed").alias("failed"),
        F.count_if(status == "Cancelled").alias("cancelled"),
        percentage(completed, total).alias("success_rate_pct"),
    ]


def monthly_activity(registry: Registry) -> DataFrame:
    """Aggregate runs by start month. Unfinished runs count towards the total but no outcome."""
    return (
        registry.training_run.groupBy(month_label("start_time").alias("year_month"))
        .agg(
            *build_outcome_aggregates(),
            F.count_distinct("user_id").alias("active_users"),
            F.count_distinct("model_id").alias("models_trained"),
        )
        .orderBy("year_month")
    )


def monthly_activity_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Count run outcomes, users and models per month and export the report as CSV."""
    return export_report(
        spark, "monthly_activity", monthly_activity, registry_dir, output_dir
    )

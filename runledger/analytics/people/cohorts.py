"""User retention by monthly sign-up cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import month_label, month_index
from runledger.functions.decimals import percentage
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry


def user_cohort_activity(registry: Registry) -> DataFrame:
    """Count the users who started runs, by sign-up cohort and calendar months since sign-up.

    `months_since` is negative for runs dated before the sign-up month.
    """
    users = registry.users.select(
        "user_id",
        month_label("created_at").alias("cohort_month"),
        month_index("created_at").alias("first_month"),
    )
    cohort_sizes = users.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    activity = (
        registry.training_run.groupBy(
            "user_id", month_index("start_time").alias("month")
        )
        .count()
        .join(users, "user_id")
        .groupBy(
            "cohort_month",
            (F.col("month") - F.col("first_month")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"), F.sum("count").alias("runs"))
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_users",
        "runs",
        percentage("active_users", "cohort_size").alias("active_pct"),
    )


def user_cohort_activity_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Report monthly retention per sign-up cohort, based on the users who start runs."""
    return user_cohort_activity(load_registry(spark, registry_dir))

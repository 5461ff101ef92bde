"""Queries on users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import month_label
from runledger.operators.joins import skew_safe_left_join
from runledger.sources.location import AnyPath
from runledger.sources.registry import load_registry


def mailing_list_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Format each user as 'First Last <email>', or as just the email if the last name is null."""
    name_and_email = F.concat(
        "first_name", F.lit(" "), "last_name", F.lit(" <"), "email", F.lit(">")
    )
    users = load_registry(spark, registry_dir).users
    return users.select(
        "user_id", F.coalesce(name_and_email, "email").alias("recipient")
    )


def monthly_signups_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Count user signups by month and role."""
    users = load_registry(spark, registry_dir).users
    grouped_users = users.groupBy(month_label("created_at").alias("year_month"), "role")
    return grouped_users.agg(F.count("*").alias("signups"))


def model_owners_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List every model with each of its owners, or with null if it has none."""
    registry = load_registry(spark, registry_dir)
    owner_links = registry.user_link.where("object_type = 'model' AND role = 'Owner'")
    owners = owner_links.selectExpr("object_id AS model_id", "user_id AS owner_id")
    models_with_owners = skew_safe_left_join(registry.model, owners, ["model_id"])
    return models_with_owners.select("model_id", "model_name", "owner_id")


def artifact_uploaders_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List every artifact with its uploader's email, or with null if the uploader is unknown."""
    registry = load_registry(spark, registry_dir)
    artifacts = registry.model_artifact.join(registry.users, "user_id", "left")
    return artifacts.select("artifact_id", "file_size", "email")


def user_model_coverage_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Count the distinct models per user, across all runs and across completed runs."""
    runs = load_registry(spark, registry_dir).training_run.where("user_id IS NOT NULL")
    completed_model_id = F.when(F.col("status") == "Completed", F.col("model_id"))
    return runs.groupBy("user_id").agg(
        F.count_distinct("model_id").alias("models_run"),
        F.count_distinct(completed_model_id).alias("models_completed"),
    )

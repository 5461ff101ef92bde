"""Role assignments, and access reviews that compare them with run activity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.joins import lookup, union_all
from runledger.operators.top import first_per_group
from runledger.plans.runs import with_model
from runledger.schema import LINK_ROLES
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry


def user_roles(registry: Registry) -> DataFrame:
    """Return one row per role assigned to an existing user, with the object's name if it exists.

    Datasets use the name of their lowest version, and deployments use the name of their model.
    """
    datasets = first_per_group(registry.dataset_version, ["dataset_id"], ["version_no"])
    deployments = with_model(registry.deployment, registry)
    names_by_type = {
        "model": registry.model.select("model_id", "model_name"),
        "dataset": datasets.select("dataset_id", "dataset_name"),
        "deployment": deployments.select("deployment_id", "model_name"),
    }
    objects = union_all(
        df.select(F.lit(object_type), "*").toDF(
            "object_type", "object_id", "object_name"
        )
        for object_type, df in names_by_type.items()
    )
    users = registry.users.selectExpr("user_id", "email", "role AS user_role")
    links = registry.user_link.where(F.col("object_type").isin(*LINK_ROLES)).join(
        users, "user_id"
    )
    return links.join(objects, ["object_type", "object_id"], "left").select(
        *users.columns, *objects.columns, "role"
    )


def model_access_review(registry: Registry) -> DataFrame:
    """Count each model's users by role, and the runs started by users without write access.

    Owners and editors have write access. Roles assigned to unknown users are ignored. Runs with
    an unknown or null user are counted as unattributed.
    """
    model_links = registry.user_link.where("object_type = 'model'")
    roles = model_links.selectExpr("object_id AS model_id", "user_id", "role")
    run_counts = registry.training_run.groupBy("model_id", "user_id").count()
    known_users = registry.users.selectExpr("user_id", "true AS is_known")
    runs_and_roles = run_counts.join(roles, ["model_id", "user_id"], "full")
    model_users = lookup(runs_and_roles, known_users, ["user_id"], "left")

    is_known = F.col("is_known").isNotNull()
    has_runs = F.col("count").isNotNull()
    has_write_access = F.coalesce(F.col("role").isin("Owner", "Editor"), F.lit(False))

    def count_users_with_role(role: str) -> Column:
        return F.count_if(is_known & (F.col("role") == role))

    def count_runs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    counts = model_users.groupBy("model_id").agg(
        count_users_with_role("Owner").alias("owners"),
        count_users_with_role("Editor").alias("editors"),
        count_users_with_role("Viewer").alias("viewers"),
        F.sum("count").alias("runs"),
        count_runs_where(~is_known).alias("unattributed_runs"),
        count_runs_where(is_known & ~has_write_access).alias("outside_runs"),
        F.count_if(is_known & ~has_write_access & has_runs).alias("outside_users"),
        F.count_if(is_known & has_write_access & ~has_runs).alias("idle_writers"),
    )
    models = registry.model.select("model_id", "model_name")
    return models.join(counts, "model_id", "left").fillna(0)


def user_roles_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List user role assignments for models, datasets and deployments."""
    return user_roles(load_registry(spark, registry_dir))


def model_access_review_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Count each model's users by role, and the runs started by users without write access."""
    return model_access_review(load_registry(spark, registry_dir))

"""Community detection to infer teams from the models, datasets and deployments users share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.communities import label_propagation
from runledger.operators.joins import lookup
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import materialize


def team_communities(registry: Registry, automation_factor: float = 4.0) -> DataFrame:
    """Return one row per user, with a team labeled by one of its best-connected members.

    Users are linked to the objects they have a role on and the models they ran. An account whose
    object count exceeds `automation_factor` times the 90th percentile is assumed to serve many
    teams, so it is flagged as automation, excluded from the graph and assigned no team. Users who
    share no objects also have no team.
    """
    role_edges = registry.user_link.select("user_id", "object_type", "object_id")
    run_edges = registry.training_run.selectExpr("user_id", "'model'", "model_id")
    edges = (
        role_edges.union(run_edges)
        .distinct()
        .join(registry.users, "user_id", "left_semi")
    )
    edges = materialize(
        edges.select("user_id", F.struct("object_type", "object_id").alias("object"))
    )

    object_counts = edges.groupBy("user_id").agg(F.count("*").alias("objects"))
    p90_object_count = object_counts.agg(
        F.zeroifnull(F.percentile_approx("objects", 0.9))
    ).first()[0]
    is_automation = F.col("objects") > automation_factor * p90_object_count
    human_edges = lookup(
        edges, object_counts.where(is_automation), ["user_id"], "left_anti"
    )

    members = label_propagation(human_edges).toDF("user_id", "team_id")
    team_sizes = members.groupBy("team_id").agg(F.count("*").alias("team_size"))
    return (
        registry.users.join(lookup(members, team_sizes, ["team_id"]), "user_id", "left")
        .join(object_counts, "user_id", "left")
        .fillna(0, ["objects"])
        .select(
            "user_id",
            "team_id",
            "team_size",
            "objects",
            is_automation.alias("is_automation"),
        )
    )


def team_communities_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Detect teams, excluding automation accounts that would otherwise merge them."""
    return team_communities(load_registry(spark, registry_dir))

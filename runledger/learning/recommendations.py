"""Recommend datasets that a user has not used, based on what similar users trained on.

Users are assigned to overlapping clusters (the `circle` column) by weighted MinHash, following Das
et al., "Google News Personalization" (2007): the rarer the datasets that two users share, the more
likely they are to share a cluster. Datasets are then ranked within each cluster. This avoids both
pairwise user comparisons and scoring every user against every dataset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import timestamp_literal
from runledger.learning.fitting import TRAINING_CUTOFF
from runledger.operators.joins import lookup
from runledger.operators.scan import group_sum, position, with_window_calculations
from runledger.operators.top import top_n_per_group
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import materialize

NUM_SAMPLING_ROUNDS = 12
# Every user also has a low affinity to one global cluster, which pads short recommendation lists.
GLOBAL_CLUSTER_AFFINITY = 0.02


def get_dataset_usage_history(registry: Registry, cutoff: str) -> DataFrame:
    """Return the distinct (user_id, dataset_id) pairs of runs that started before `cutoff`."""
    runs = registry.training_run.where(F.col("start_time") < timestamp_literal(cutoff))
    usage = runs.where("user_id IS NOT NULL").join(registry.dataset_used, "run_id")
    return usage.select("user_id", "dataset_id").distinct()


def recommend_datasets(history: DataFrame, count: int = 5) -> DataFrame:
    """Return, for each user, the top `count` datasets in the history that they have not used.

    A dataset's score is the maximum, over the user's clusters, of its share of the cluster's usage
    times the user's affinity to that cluster.
    """
    history = materialize(history)
    memberships = materialize(_compute_cluster_memberships(history))
    rankings = _rank_datasets_per_cluster(history, memberships)

    # A user's top datasets are within each cluster's first `used + count` ranks. Ranks are joined
    # in tiers of doubling size, so short lists stay cheap and a very long one spans several keys.
    def tier_sql(rank_expr: str) -> str:
        return f"length(bin({rank_expr}))"

    membership_tiers = memberships.selectExpr(
        "*", f"explode(sequence(1, {tier_sql(f'used + {count}')})) AS tier"
    )
    candidates = (
        lookup(
            membership_tiers,
            rankings.selectExpr("*", f"{tier_sql('place')} AS tier"),
            ["circle", "tier"],
        )
        .where(F.col("place") <= F.col("used") + count)
        .groupBy("user_id", "dataset_id")
        .agg(F.max(F.col("affinity") * F.col("share")).alias("score"))
        .join(history, ["user_id", "dataset_id"], "left_anti")
    )
    recommendations = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), "dataset_id"], count
    )
    return recommendations.select("user_id", "position", "dataset_id", "score")


def _compute_cluster_memberships(history: DataFrame) -> DataFrame:
    """Return each user's clusters, `affinity` (share of MinHash rounds) and `used` dataset count."""
    popularity = history.groupBy("dataset_id").agg(F.count("*").alias("users"))

    def minhash_sql(seed: int) -> str:
        # Each dataset gets a deterministic exponential variate scaled by its popularity, and the
        # user's dataset with the smallest one identifies the cluster. Single-user datasets are
        # skipped because they cannot link users.
        uniform_hash = (
            f"(pmod(xxhash64({seed}, dataset_id), 1000000007) + 1) / 1000000008"
        )
        return f"min_by(xxhash64(dataset_id), if(users > 1, -ln({uniform_hash}) * users, NULL))"

    user_signatures = (
        lookup(history, popularity, ["dataset_id"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("used"),
            F.expr(
                f"array_compact(array({', '.join(map(minhash_sql, range(NUM_SAMPLING_ROUNDS)))})) AS drawn"
            ),
        )
    )
    affinities = f"""transform(
        array_distinct(drawn),
        one -> (one AS circle, size(filter(drawn, other -> other = one)) / {NUM_SAMPLING_ROUNDS} AS affinity))"""
    global_cluster = f"(0L AS circle, {GLOBAL_CLUSTER_AFFINITY}D AS affinity)"
    return user_signatures.selectExpr(
        "user_id", "used", f"inline(array_append({affinities}, {global_cluster}))"
    )


def _rank_datasets_per_cluster(history: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each cluster's datasets with their rank (`place`) and `share` of its weighted usage."""
    # A member's weight is divided among their datasets, so automation accounts cannot dominate.
    usage_weight = F.sum((F.col("affinity") / F.col("used")).cast("decimal(28,18)"))
    weights = (
        memberships.join(history, "user_id")
        .groupBy("circle", "dataset_id")
        .agg(usage_weight.alias("weight"), (-usage_weight).alias("lightness"))
    )
    window_calcs = {"place": position(), "total": group_sum("weight")}
    max_rows = (NUM_SAMPLING_ROUNDS + 1) * history.count()
    ranked = with_window_calculations(
        weights, ["circle"], ["lightness", "dataset_id"], window_calcs, max_rows
    )
    return ranked.selectExpr(
        "circle", "dataset_id", "place", "double(weight) / total AS share"
    )


def dataset_recommendations_job(
    spark: SparkSession, registry_dir: AnyPath, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five new datasets to each user, based on runs started before the cutoff date."""
    return recommend_datasets(
        get_dataset_usage_history(load_registry(spark, registry_dir), cutoff)
    )

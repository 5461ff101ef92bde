"""Rank hyperparameters by importance for each algorithm."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.learning.setting_effects import (
    LEVEL_KEY,
    PARAMETER_KEY,
    significant_variation_sql,
    lift_aggregates,
    compute_parameter_effects,
    bucket_run_settings,
    compute_run_outcomes,
    decompose_variance,
)
from runledger.operators.joins import lookup
from runledger.operators.scan import position, with_window_calculations
from runledger.operators.sets import count_co_occurrences
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import materialize


def hyperparameter_importance(registry: Registry) -> DataFrame:
    """Return the fraction of final F1 variance explained by each parameter, per algorithm.

    Effects are measured among runs of the same model. `main_effect` is what a parameter explains
    alone. `interaction_effect` is half of what its pairwise interactions explain beyond the main
    effects, regardless of how few runs set both; `strongest_partner` is the parameter it interacts
    with most. `importance` is the sum of both effects and ranks the algorithm's parameters.
    """
    outcomes = compute_run_outcomes(registry)
    settings = bucket_run_settings(registry, outcomes).where("lift IS NOT NULL")
    level_stats = materialize(settings.groupBy(*LEVEL_KEY).agg(*lift_aggregates()))
    effects = materialize(compute_parameter_effects(settings, outcomes, level_stats))
    # Exclude constant parameters, which cannot have interaction effects.
    levels = level_stats.join(effects.where("levels > 1"), PARAMETER_KEY, "left_semi")
    interactions = _compute_interaction_effects(settings, outcomes, levels)

    importances = effects.join(interactions, PARAMETER_KEY, "left").selectExpr(
        *PARAMETER_KEY,
        "runs",
        "levels",
        "zeroifnull(try_divide(explained, total)) AS main_effect",
        "zeroifnull(try_divide(explained_jointly / 2, total)) AS interaction_effect",
        "strongest_partner",
        "main_effect + interaction_effect AS importance",
        "-importance AS unimportance",
    )
    order_by = ["unimportance", "parameter_name"]
    window_calcs = {"importance_rank": position()}
    return with_window_calculations(
        importances, ["algorithm"], order_by, window_calcs, effects.count()
    ).drop("unimportance")


def _compute_interaction_effects(
    settings: DataFrame, outcomes: DataFrame, levels: DataFrame
) -> DataFrame:
    """Sum, per parameter, the variation its pairs explain in the lift net of both main effects.

    Pairs are generated once per distinct combination of levels, and in blocks for runs with many
    parameters.
    """
    run_levels = lookup(settings, levels, LEVEL_KEY).select(
        "run_id", F.struct(*LEVEL_KEY, "mean_lift").alias("choice")
    )
    lifts = outcomes.selectExpr(
        "run_id", "double(lift) AS lifts", "double(lift * lift) AS squares"
    )
    pair_stats = count_co_occurrences(
        materialize(run_levels), "run_id", "choice", figures=lifts
    ).selectExpr(
        "first.algorithm",
        "first.parameter_name AS first",
        "second.parameter_name AS second",
        "shared AS runs",
        "first.mean_lift + second.mean_lift AS main",
        "lifts / shared - main AS mean_lift",
        "squares - 2 * main * lifts + shared * main * main AS squares",
    )
    symmetric_pairs = (
        "stack(2, first, second, second, first) AS (parameter_name, partner)"
    )
    return (
        decompose_variance(pair_stats, ["algorithm", "first", "second"])
        .withColumn("explained", F.expr(significant_variation_sql()))
        .where("explained > 0")
        .selectExpr("algorithm", "explained", symmetric_pairs)
        .groupBy(*PARAMETER_KEY)
        .agg(
            F.sum("explained").alias("explained_jointly"),
            F.max(F.struct("explained", "partner"))["partner"].alias(
                "strongest_partner"
            ),
        )
    )


def hyperparameter_importance_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Rank each algorithm's hyperparameters by their effect on final F1, interactions included."""
    return hyperparameter_importance(load_registry(spark, registry_dir))

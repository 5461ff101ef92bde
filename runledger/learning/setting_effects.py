"""Estimate each hyperparameter's effect on final F1 using functional ANOVA.

All statistics are sums per algorithm, parameter and level, so all algorithms are fitted at once by
ordinary aggregation, regardless of how many runs each has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.text_forms import parse_value, normalize_text
from runledger.operators.joins import lookup
from runledger.plans.runs import with_algorithm
from runledger.plans.scores import with_final_f1
from runledger.plans.settings import VALUE_TYPE_BY_TAG
from runledger.sources.registry import Registry
from runledger.sources.scratch import materialize

PARAMETER_KEY = ["algorithm", "parameter_name"]
LEVEL_KEY = [*PARAMETER_KEY, "level"]

# Effects are scaled up by at most the inverse of this, to avoid amplifying noisy estimates.
MIN_CONTRAST = 0.25

# A group's run count times its Gini impurity (the probability that two runs are in different cells).
_DIVERSITY_EXPR = "sum(runs) - sum(pow(runs, 2)) / sum(runs)"


def compute_run_outcomes(registry: Registry) -> DataFrame:
    """Return the runs of existing versions with their `lift`: final F1 minus the peer group mean.

    Peers share the model and algorithm, which controls for task difficulty. The lift is null
    unless both the run and at least one peer have a final F1 in [0, 1]. `failed` is null for a
    run that neither completed nor failed.
    """
    runs = with_final_f1(with_algorithm(registry.training_run, registry), registry)
    failed_expr = (
        "CASE status WHEN 'Failed' THEN true WHEN 'Completed' THEN false END AS failed"
    )
    valid_f1_expr = "if(final_f1 BETWEEN 0 AND 1, final_f1, NULL) AS final_f1"
    peer_key = ["model_id", "algorithm"]
    runs = materialize(runs.selectExpr("run_id", *peer_key, failed_expr, valid_f1_expr))
    mean_f1 = F.when(F.count("final_f1") > 1, F.avg("final_f1"))
    peer_means = runs.groupBy(*peer_key).agg(mean_f1.alias("norm"))
    return lookup(runs, peer_means, peer_key).selectExpr(
        *runs.columns, "final_f1 - norm AS lift"
    )


def bucket_run_settings(registry: Registry, outcomes: DataFrame) -> DataFrame:
    """Materialize the settings of the runs in `outcomes`, bucketing each value into a `level`.

    Numbers are bucketed to the nearest power of two, regardless of formatting. Any other value is
    its own level, ignoring case and surrounding spaces.
    """
    numeric_value = parse_value("value", VALUE_TYPE_BY_TAG["float"])
    parsed_columns = {"number": numeric_value, "word": normalize_text("value")}
    level_expr = """CASE
        WHEN number IS NULL THEN word
        WHEN number = 0 THEN '0'
        ELSE string(sign(number) * pow(2, round(log2(abs(number)))))
    END AS level"""
    settings = registry.hyperparameter.withColumns(parsed_columns)
    levels = settings.selectExpr("run_id", "parameter_name", "value", level_expr)
    return materialize(lookup(levels, outcomes, ["run_id"]))


def lift_aggregates() -> list[Column]:
    """Return aggregate expressions for the count, mean and sum of squares of non-null `lift`."""
    return [
        F.count("lift").alias("runs"),
        F.avg("lift").cast("double").alias("mean_lift"),
        F.sum(F.col("lift") * F.col("lift")).cast("double").alias("squares"),
    ]


def decompose_variance(cell_stats: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the sum of squares `between` cells and the within-cell variance (`noise`).

    `cell_stats` must have one row of `lift_aggregates` per cell.
    """
    ss_between = (
        "sum(runs * pow(mean_lift, 2)) - pow(sum(runs * mean_lift), 2) / sum(runs)"
    )
    ss_within = "greatest(sum(squares - runs * pow(mean_lift, 2)), 0)"
    return (
        cell_stats.where("runs > 0")
        .groupBy(*group_keys)
        .agg(
            F.sum("runs").alias("runs"),
            F.count("*").alias("levels"),
            F.expr(f"{_DIVERSITY_EXPR} AS diversity"),
            F.expr(ss_between).alias("between"),
            F.expr(f"try_divide({ss_within}, sum(runs - 1)) AS noise"),
        )
    )


def significant_variation_sql(contrast: str = "1") -> str:
    """Return SQL for the `between` sum of squares from `decompose_variance` in excess of chance.

    The chance threshold grows with the number of levels, so a random seed explains nothing even
    though it differs for every run. When lifts capture only the fraction `contrast` of each
    effect, the result is scaled up to compensate.
    """
    chance_threshold = f"{contrast} * noise * (levels - 1 + sqrt(2 * (levels - 1)))"
    return (
        f"round(greatest(`between` - {chance_threshold}, 0) / pow({contrast}, 2), 12)"
    )


def compute_parameter_effects(
    settings: DataFrame, outcomes: DataFrame, level_stats: DataFrame
) -> DataFrame:
    """Return each parameter's `explained` part of its algorithm's `total` variation in final F1.

    Peers often share a setting, in which case its effect is absorbed by their mean and missing from
    their lifts. `contrast` is the fraction of a parameter's diversity found within peer groups.
    """
    within_peer_diversity = (
        settings.where("lift IS NOT NULL")
        .groupBy(*LEVEL_KEY, "model_id")
        .agg(F.count("*").alias("runs"))
        .groupBy(*PARAMETER_KEY, "model_id")
        .agg(F.expr(f"{_DIVERSITY_EXPR} AS diversity"))
        .groupBy(*PARAMETER_KEY)
        .agg(F.sum("diversity").alias("among_peers"))
    )
    algorithm_totals = outcomes.groupBy("algorithm").agg(
        F.count("lift").alias("all_runs"),
        F.expr("count(lift) * var_pop(if(lift IS NULL, NULL, final_f1)) AS total"),
    )
    parameter_stats = decompose_variance(level_stats, PARAMETER_KEY).join(
        within_peer_diversity, PARAMETER_KEY
    )
    return lookup(parameter_stats, algorithm_totals, ["algorithm"]).selectExpr(
        *PARAMETER_KEY,
        "runs",
        "levels",
        "noise",
        "total",
        f"greatest(try_divide(among_peers, diversity), {MIN_CONTRAST}) AS contrast",
        f"{significant_variation_sql('contrast')} AS explained",
    )

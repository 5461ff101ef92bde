"""Analysis of final F1 by learning rate for each algorithm."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.decimals import mean_score, sum_scores
from runledger.functions.text_forms import compare_magnitude
from runledger.operators.joins import lookup
from runledger.plans.learning_rates import (
    MAX_LEARNING_RATE,
    get_bucketed_rates,
    get_learning_rates,
)
from runledger.plans.runs import with_algorithm
from runledger.plans.scores import scored_runs
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import materialize

MIN_FITTED_LEARNING_RATE = "1e-12"
# Keeps floating-point error from creating a spurious maximum or moving a real one out of range.
NUMERICAL_TOLERANCE = 1e-12


def rank_learning_rate_buckets(registry: Registry) -> DataFrame:
    """Rank each algorithm's learning-rate buckets by their rounded mean final F1."""
    runs = with_algorithm(
        scored_runs(registry).join(get_bucketed_rates(registry), "run_id"), registry
    )
    buckets = runs.groupBy("algorithm", "lr_bucket").agg(
        F.count("*").alias("runs"),
        mean_score(sum_scores("final_f1"), F.count("*")).alias("mean_final_f1"),
        F.max("final_f1").alias("best_final_f1"),
    )
    rank_window = Window.partitionBy("algorithm").orderBy(F.desc("mean_final_f1"))
    return buckets.withColumn("bucket_rank", F.rank().over(rank_window).cast("bigint"))


def learning_rate_response_fit(registry: Registry) -> DataFrame:
    """Fit a least-squares quadratic of final F1 against log10(learning rate) per algorithm.

    The coefficients are null with fewer than three distinct rates or a constant F1. `best_rate`
    is the rate that maximizes the quadratic, or null if no maximum is within the observed range.
    """
    points = _with_orthogonal_terms(materialize(_aggregate_scores_by_rate(registry)))
    # With orthogonal terms, each coefficient of y = mean_y + b * d + c * q is a simple ratio.
    can_fit = "count(*) >= 3 AND min(min_y) < max(max_y)"
    coefficient_exprs = (
        f"if({can_fit}, try_divide(sum(runs * {term} * (y - mean_y)), sum(runs * pow({term}, 2))),"
        f" NULL) AS {name}"
        for name, term in (("b", "d"), ("c", "q"))
    )
    moment_exprs = (
        f"max({name}) AS {name}" for name in ("mean_x", "mean_y", "spread", "skew")
    )
    summary_exprs = ("sum(runs) AS runs", "min(x) AS min_x", "max(x) AS max_x")
    fits = points.groupBy("algorithm").agg(
        *map(F.expr, (*coefficient_exprs, *moment_exprs, *summary_exprs))
    )

    vertex_x = "try_divide(-linear_term, 2 * c)"
    has_max_in_range = f"c < -{NUMERICAL_TOLERANCE} AND {vertex_x} BETWEEN min_x - {NUMERICAL_TOLERANCE} AND max_x + {NUMERICAL_TOLERANCE}"
    return fits.selectExpr(
        "algorithm",
        "runs",
        "mean_y - b * mean_x + c * (mean_x * (mean_x + skew) - spread) AS intercept",
        "b - c * (2 * mean_x + skew) AS linear_term",
        "c AS quadratic_term",
        f"if({has_max_in_range}, pow(10, {vertex_x}), NULL) AS best_rate",
    )


def _aggregate_scores_by_rate(registry: Registry) -> DataFrame:
    """Return one point per algorithm and numerically distinct rate, with `runs` as its weight."""
    in_range = (compare_magnitude("value", MIN_FITTED_LEARNING_RATE) >= 0) & (
        compare_magnitude("value", MAX_LEARNING_RATE) <= 0
    )
    rates = get_learning_rates(registry).where(in_range)
    rates = rates.selectExpr("run_id", "try_cast(value AS DOUBLE) AS rate").where(
        "rate > 0"
    )
    return (
        with_algorithm(scored_runs(registry).join(rates, "run_id"), registry)
        .groupBy("algorithm", "rate")
        .agg(
            F.log10("rate").alias("x"),
            F.count("*").alias("runs"),
            (sum_scores("final_f1").cast("double") / F.count("*")).alias("y"),
            F.min("final_f1").alias("min_y"),
            F.max("final_f1").alias("max_y"),
        )
    )


def _with_orthogonal_terms(points: DataFrame) -> DataFrame:
    """Add orthogonal linear (`d`) and quadratic (`q`) terms, each with mean 0 per algorithm.

    Unlike the normal equations, this is numerically stable when there are few rates and two of
    them are almost equal.
    """

    def with_algorithm_stats(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return lookup(
            df, df.groupBy("algorithm").agg(*map(F.expr, agg_exprs)), ["algorithm"]
        )

    mean_exprs = (f"sum(runs * {axis}) / sum(runs) AS mean_{axis}" for axis in "xy")
    centered_points = with_algorithm_stats(points, *mean_exprs).selectExpr(
        "*", "x - mean_x AS d"
    )
    points_with_moments = with_algorithm_stats(
        centered_points,
        "sum(runs * d * d) / sum(runs) AS spread",
        "try_divide(sum(runs * d * d * d), sum(runs * d * d)) AS skew",
    )
    return points_with_moments.selectExpr("*", "d * (d - skew) - spread AS q")


def learning_rate_sweet_spots_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Rank the learning-rate buckets of each algorithm by mean final F1."""
    return rank_learning_rate_buckets(load_registry(spark, registry_dir))


def learning_rate_response_fit_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Fit final F1 against learning rate for each algorithm and estimate the best rate."""
    return learning_rate_response_fit(load_registry(spark, registry_dir))

"""Detection of failure streaks and daily failure spikes in training runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import day_of
from runledger.operators.scan import running_sum, with_window_calculations
from runledger.plans.runs import get_completed_or_failed_runs
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry


def failure_streaks(registry: Registry, min_length: int = 3) -> DataFrame:
    """Return each model's streaks of consecutive failed runs, with their recovery times.

    The recovery time is the start time of the next completed run. Runs that neither failed nor
    completed do not extend or break a streak.
    """
    runs = get_completed_or_failed_runs(registry).withColumn(
        "success", F.expr("int(NOT failed)")
    )
    order_columns = ["start_time", "run_id"]
    runs_with_counts = with_window_calculations(
        runs, ["model_id"], order_columns, {"successes": running_sum("success")}
    )
    # Gaps and islands: a streak and the success that ends it have the same prior success count.
    streak_id = F.col("successes") - F.col("success")

    def when_failed(column: str) -> Column:
        return F.when(F.col("failed"), F.col(column))

    return (
        runs_with_counts.groupBy("model_id", streak_id.alias("series"))
        .agg(
            F.min_by("run_id", F.struct(*order_columns)).alias("first_run_id"),
            F.count_if("failed").alias("failures"),
            F.min("start_time").alias("first_start"),
            F.max(when_failed("start_time")).alias("last_start"),
            F.count_distinct(when_failed("user_id")).alias("distinct_users"),
            F.max(F.when(~F.col("failed"), F.col("start_time"))).alias("recovered_at"),
        )
        .where(F.col("failures") >= min_length)
        .drop("series")
    )


def failure_spike_days(
    registry: Registry, baseline_days: int = 28, sigmas: int = 3
) -> DataFrame:
    """Compare daily failures with a binomial control limit from the preceding calendar days."""
    daily_counts = registry.training_run.groupBy(day_of("start_time").alias("day")).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == "Failed").alias("failed"),
    )
    # Explode each day so its counts contribute to its own totals and to later days' baselines.
    exploded_days = daily_counts.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    count_exprs = [
        F.expr(f"sum(if({condition}, {column}, 0)) AS {prefix}{column}")
        for prefix, condition in (("", "ahead = 0"), ("baseline_", "ahead > 0"))
        for column in ("runs", "failed")
    ]
    daily_counts = (
        exploded_days.groupBy(F.date_add("day", "ahead").alias("day"))
        .agg(*count_exprs)
        .where("runs > 0")
    )

    baseline_rate = F.try_divide("baseline_failed", "baseline_runs")
    expected_failed = F.col("runs") * baseline_rate
    # Cross-multiply and square the inequality so it stays exact for a day right at the limit.
    runs, failed, baseline_runs, baseline_failed = (
        F.col(name).cast("decimal(38,0)")
        for name in ("runs", "failed", "baseline_runs", "baseline_failed")
    )
    excess = failed * baseline_runs - runs * baseline_failed
    squared_threshold = (
        sigmas**2 * runs * baseline_failed * (baseline_runs - baseline_failed)
    )
    exceeds_limit = F.coalesce(
        F.try_multiply(excess, excess) > squared_threshold, F.lit(True)
    )
    return daily_counts.withColumns(
        {
            "expected_failed": expected_failed,
            "limit_failed": expected_failed
            + sigmas * F.sqrt(expected_failed * (1 - baseline_rate)),
            "is_spike": (excess > 0) & exceeds_limit,
        }
    )


def failure_streaks_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find streaks of three or more failed runs per model, and when the model recovered."""
    return failure_streaks(load_registry(spark, registry_dir))


def failure_spike_days_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Flag days with a failure rate significantly above that of the previous four weeks."""
    return failure_spike_days(load_registry(spark, registry_dir))

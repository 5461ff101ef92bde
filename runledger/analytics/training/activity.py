"""Run activity over time: training cluster concurrency and tuning sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.calendar import day_of, start_of_day, seconds_between
from runledger.operators.scan import running_sum, with_window_calculations
from runledger.operators.sessions import aggregate_event_spans, merge_spans
from runledger.plans.scores import with_final_f1
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry

SECONDS_PER_DAY = 86_400


def daily_run_concurrency(registry: Registry) -> DataFrame:
    """Return peak concurrency and total run time for each day on which a run starts.

    Runs are half-open intervals [start_time, end_time), and only those with a positive duration
    are included. A sweep line turns each run into one +1 and one -1 event, however many days it
    spans. Running sums are partitioned by day, then offset by the start-of-day concurrency, which
    is computed from a table with one row per day.
    """
    events = (
        registry.training_run.where("end_time > start_time")
        .selectExpr("stack(2, start_time, 1, end_time, -1) AS (instant, step)")
        .groupBy("instant")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") == 1).alias("starts"),
        )
        .withColumn("day", day_of("instant"))
    )
    max_rows = 2 * registry.row_count("training_run")
    running_totals = with_window_calculations(
        events, ["day"], ["instant"], {"rise": running_sum("change")}, max_rows
    )
    seconds_until_midnight = SECONDS_PER_DAY - seconds_between(
        start_of_day("instant"), "instant"
    )
    daily_stats = running_totals.groupBy("day").agg(
        F.sum("starts").alias("runs_started"),
        F.sum("change").alias("change"),
        F.sum(F.col("change") * seconds_until_midnight).alias("extra_seconds"),
        F.min("instant").alias("first_instant"),
        F.max("rise").alias("top_rise"),
        F.min_by("instant", F.struct(-F.col("rise"), "instant")).alias("top_rise_at"),
    )

    day_start_concurrency = F.sum("change").over(Window.orderBy("day")) - F.col(
        "change"
    )
    day_start = start_of_day("day")
    peaks_at_day_start = (F.col("top_rise") <= 0) & (F.col("first_instant") > day_start)
    peak_delta = F.when(peaks_at_day_start, 0).otherwise(F.col("top_rise"))
    busy_seconds = F.col("opening_level") * SECONDS_PER_DAY + F.col("extra_seconds")
    return (
        daily_stats.withColumn("opening_level", day_start_concurrency)
        .where("runs_started > 0")
        .select(
            "day",
            "runs_started",
            (F.col("opening_level") + peak_delta).alias("peak_concurrent"),
            F.when(peaks_at_day_start, day_start)
            .otherwise(F.col("top_rise_at"))
            .alias("peak_at"),
            busy_seconds.cast("double").alias("busy_seconds"),
        )
    )


def sweep_sessions(
    registry: Registry, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize runs by user and model, allowing at most `gap` between consecutive start times.

    The best run is the completed one with the highest final F1; ties go to the lowest run ID.
    """
    key_cols = ["user_id", "model_id"]
    runs = with_final_f1(registry.training_run.where("user_id IS NOT NULL"), registry)
    sort_key = F.expr(
        "if(final_f1 IS NULL, NULL, struct(-final_f1 AS negated_f1, run_id))"
    )
    span_aggs = [
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == "Failed").alias("failed_runs"),
        F.min(sort_key).alias("best"),
    ]
    session_aggs = [
        F.sum("runs").alias("runs"),
        F.sum("failed_runs").alias("failed_runs"),
        F.min("best").alias("best"),
    ]
    spans = aggregate_event_spans(runs, key_cols, "start_time", gap, span_aggs)
    return merge_spans(spans, key_cols, gap, session_aggs).selectExpr(
        *key_cols,
        "first_at AS session_start",
        "last_at AS last_start",
        "runs",
        "failed_runs",
        "best.run_id AS best_run_id",
        "-best.negated_f1 AS best_final_f1",
    )


def daily_run_concurrency_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Report daily peak concurrency and total run time for training cluster capacity planning."""
    return daily_run_concurrency(load_registry(spark, registry_dir))


def sweep_sessions_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Group each user's runs on a model into tuning sessions, each with its best run."""
    return sweep_sessions(load_registry(spark, registry_dir))

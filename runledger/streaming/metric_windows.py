"""Aggregate scores and invalid snapshot counts over sliding event-time windows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.decimals import mean_score, sum_scores
from runledger.plans.runs import with_model
from runledger.schema import EVALUATION_METRIC
from runledger.sources.location import AnyPath
from runledger.sources.registry import load_registry
from runledger.sources.scratch import resolve_output_folder, temporary_table
from runledger.streaming.runner import read_stream
from runledger.streaming.sinks import upsert_merged_batches

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

_KEY_COLUMNS = ["window_start", "problem_type"]


def metric_windows(problem_types: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute total and out-of-range snapshot counts and valid scores per window and problem type.

    Snapshots are pre-aggregated per run and slide interval. Only these partial aggregates are
    joined to `problem_types` and expanded into the overlapping windows.
    """
    is_valid = F.expr(
        " AND ".join(check.condition for check in EVALUATION_METRIC.ranges)
    )
    slide_aggs = snapshots.groupBy(
        "run_id", F.window("recorded_at", WINDOW_SLIDE).alias("slide")
    ).agg(
        F.count("*").alias("snapshots"),
        F.count_if(~is_valid).alias("invalid_snapshots"),
        sum_scores(F.when(is_valid, F.col("f1_score"))).alias("f1_total"),
        F.max(F.when(is_valid, F.col("validation_loss"))).alias("max_vloss"),
    )
    enriched_df = slide_aggs.join(problem_types, "run_id")
    windowed_df = enriched_df.withColumn(
        "window", F.window("slide.start", WINDOW_LENGTH, WINDOW_SLIDE)
    )
    return merge_windows(windowed_df.withColumn("window_start", F.col("window.start")))


def merge_windows(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates by window and problem type."""
    snapshot_count = F.sum("snapshots")
    invalid_count = F.sum("invalid_snapshots")
    f1_total = F.sum("f1_total")
    return parts.groupBy(*_KEY_COLUMNS).agg(
        snapshot_count.alias("snapshots"),
        invalid_count.alias("invalid_snapshots"),
        mean_score(f1_total, snapshot_count - invalid_count).alias("avg_f1"),
        F.max("max_vloss").alias("max_vloss"),
        f1_total.alias("f1_total"),
    )


def stream_metric_windows_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Monitor scores and invalid snapshots per problem type in sliding 24-hour windows."""
    snapshots = read_stream(spark, registry_dir, EVALUATION_METRIC)
    registry = load_registry(spark, registry_dir)
    runs = with_model(registry.training_run, registry)
    output = resolve_output_folder(spark, output_dir) / "stream_metric_windows"
    with temporary_table(runs.select("run_id", "problem_type")) as problem_types:
        summarize = partial(metric_windows, problem_types)
        windows = upsert_merged_batches(
            snapshots,
            summarize,
            merge_windows,
            _KEY_COLUMNS,
            output,
            bucket_by=_KEY_COLUMNS[:1],
        )
    return windows.drop("f1_total")

"""Track each model's best result as snapshots arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.plans.runs import get_completed_runs, with_model
from runledger.plans.scores import aggregate_run_scores
from runledger.schema import EVALUATION_METRIC
from runledger.sources.location import AnyPath
from runledger.sources.registry import load_registry
from runledger.sources.scratch import resolve_output_folder, temporary_table
from runledger.streaming.runner import read_stream
from runledger.streaming.sinks import upsert_merged_batches


def model_bests(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the snapshot count and best snapshot per model for the given runs."""
    runs = runs.join(aggregate_run_scores(snapshots), "run_id")
    column_mapping = {"version_no": "best_version", "best_snapshot_id": "snapshot_id"}
    return merge_bests(runs.withColumnsRenamed(column_mapping))


def merge_bests(results: DataFrame) -> DataFrame:
    """Keep the highest-F1 result per model, breaking ties by lowest run ID, then snapshot ID."""
    sort_key = F.struct(-F.col("best_f1"), "run_id", "snapshot_id")
    details = F.struct(
        "best_version", "run_id", "snapshot_id", "best_f1", "best_accuracy"
    )
    return (
        results.groupBy("model_id", "model_name")
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.min_by(details, sort_key).alias("best"),
        )
        .select("model_id", "model_name", "snapshots", "best.*")
    )


def stream_model_best_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Maintain each model's best snapshot, treating runs and models as static tables."""
    snapshots = read_stream(spark, registry_dir, EVALUATION_METRIC)
    registry = load_registry(spark, registry_dir)
    runs = with_model(get_completed_runs(registry), registry)
    output = resolve_output_folder(spark, output_dir) / "stream_model_best"
    with temporary_table(
        runs.select("run_id", "model_id", "model_name", "version_no")
    ) as static_runs:
        summarize = partial(model_bests, static_runs)
        return upsert_merged_batches(
            snapshots, summarize, merge_bests, ["model_id"], output
        )

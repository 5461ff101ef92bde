"""Track the live progress of each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.schema import EVALUATION_METRIC
from runledger.sources.location import AnyPath
from runledger.sources.scratch import resolve_output_folder
from runledger.streaming.runner import read_stream
from runledger.streaming.sinks import upsert_streaming_aggregate


def compute_run_progress(snapshots: DataFrame, divergence_factor: int = 2) -> DataFrame:
    """Return each run's latest metrics by snapshot ID, with a divergence flag.

    A run is diverging if its latest validation loss exceeds `divergence_factor` times its minimum.
    """
    last_loss = F.max_by("validation_loss", "snapshot_id")
    min_loss = F.min("validation_loss")
    return snapshots.groupBy("run_id").agg(
        F.count("*").alias("snapshots"),
        F.max("snapshot_id").alias("last_snapshot_id"),
        F.max_by("f1_score", "snapshot_id").alias("last_f1"),
        last_loss.alias("last_vloss"),
        min_loss.alias("min_vloss"),
        F.max("recorded_at").alias("last_seen_at"),
        (last_loss > min_loss * divergence_factor).alias("diverging"),
    )


def stream_run_progress_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Track each run's progress from its snapshots and flag runs whose loss is diverging."""
    progress_df = compute_run_progress(
        read_stream(spark, registry_dir, EVALUATION_METRIC)
    )
    output = resolve_output_folder(spark, output_dir) / "stream_run_progress"
    return upsert_streaming_aggregate(progress_df, ["run_id"], output)

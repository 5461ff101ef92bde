"""Sessionize metric logging so that stalls show up as gaps between sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.sessions import aggregate_event_spans, merge_spans
from runledger.schema import EVALUATION_METRIC
from runledger.sources.location import AnyPath
from runledger.sources.scratch import resolve_output_folder
from runledger.streaming.runner import read_stream
from runledger.streaming.sinks import upsert_merged_batches

SESSION_GAP = timedelta(minutes=30)


def logging_sessions(snapshots: DataFrame) -> DataFrame:
    """Group each run's snapshots into sessions, splitting at gaps longer than `SESSION_GAP`."""
    aggregations = [F.count("*").alias("snapshots"), F.max("f1_score").alias("best_f1")]
    spans = aggregate_event_spans(
        snapshots, ["run_id"], "recorded_at", SESSION_GAP, aggregations
    )
    return merge_sessions(spans)


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a run's sessions where late-arriving snapshots have closed the gap between them."""
    aggregations = [
        F.sum("snapshots").alias("snapshots"),
        F.max("best_f1").alias("best_f1"),
    ]
    return merge_spans(sessions, ["run_id"], SESSION_GAP, aggregations)


def stream_logging_sessions_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Sessionize each run's snapshots; late-arriving snapshots may merge two sessions."""
    snapshots = read_stream(spark, registry_dir, EVALUATION_METRIC)
    output = resolve_output_folder(spark, output_dir) / "stream_logging_sessions"
    # Upserting by run replaces all of its sessions, so merging two leaves no stale rows.
    return upsert_merged_batches(
        snapshots, logging_sessions, merge_sessions, ["run_id"], output
    )

"""Match each new run in the write feed to the update that sets its terminal status."""

from datetime import timedelta
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import interval_literal
from runledger.operators.joins import lookup
from runledger.schema import TERMINAL_STATUSES, REGISTRY_WRITE
from runledger.sources.location import AnyPath
from runledger.sources.scratch import resolve_output_folder
from runledger.sources.write_feed import given, readable_writes
from runledger.streaming.runner import read_stream
from runledger.streaming.sinks import DerivedView, upsert_merged_batches

COMPLETION_DEADLINE = timedelta(hours=24)


def run_milestones(feed: DataFrame) -> DataFrame:
    """Return the deduplicated writes that submit a run or set a terminal status."""
    writes = readable_writes(feed, ["insert", "update"], ["training_run"]).selectExpr(
        f"{given('run_id')} AS run_id",
        "write_id",
        "write_kind = 'insert' AS submits",
        "sent_at",
        f"{given('status')} AS status",
    )
    is_milestone = F.col("submits") | F.col("status").isin(*TERMINAL_STATUSES)
    return writes.where(F.col("run_id").isNotNull() & is_milestone).distinct()


def run_turnaround(milestones: DataFrame) -> DataFrame:
    """Join each run's first submission to its first terminal update within `COMPLETION_DEADLINE`.

    Submissions and updates are both ordered by `write_id`.
    """
    submissions = (
        milestones.where("submits")
        .groupBy("run_id")
        .agg(F.min_by("sent_at", "write_id").alias("submitted_at"))
    )
    submitted_at = F.col("submitted_at")
    terminal_updates = (
        lookup(milestones.where("NOT submits"), submissions, ["run_id"])
        .where(
            F.col("sent_at").between(
                submitted_at, submitted_at + interval_literal(COMPLETION_DEADLINE)
            )
        )
        .groupBy("run_id")
        .agg(F.min(F.struct("write_id", "sent_at", "status")).alias("finish"))
    )
    return submissions.join(terminal_updates, "run_id", "left").selectExpr(
        "run_id",
        "submitted_at",
        "finish.sent_at AS finished_at",
        "ifnull(finish.status, 'Unfinished') AS outcome",
    )


def stream_run_turnaround_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Match each new run to its terminal update, marking it unfinished if none is within 24 hours.

    All milestones are retained because a late-arriving insert can shift the deadline and change
    which update matches. Only the runs affected by a micro-batch are recomputed.
    """
    feed = read_stream(spark, registry_dir, REGISTRY_WRITE)
    output = resolve_output_folder(spark, output_dir) / "stream_run_turnaround"
    view = DerivedView(["run_id"], run_turnaround)
    return upsert_merged_batches(
        feed, run_milestones, methodcaller("distinct"), ["write_id"], output, view
    )

"""Apply a retention policy to the snapshot table by archiving old snapshots of finished runs.

The output folder contains the new `evaluation_metric.parquet`, `archived_snapshots.parquet`, and
`run_totals.parquet`, whose sums allow means over all snapshots to be computed after archiving.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import timestamp_literal
from runledger.operators.joins import lookup
from runledger.schema import EVALUATION_METRIC, TERMINAL_STATUSES
from runledger.sources.location import AnyPath, Location
from runledger.sources.publish import publish_once
from runledger.sources.registry import (
    Registry,
    fingerprint,
    load_registry,
    get_table_location,
    write_tables_by_column,
)
from runledger.sources.scratch import resolve_output_folder

_SUM_SOURCE_COLUMNS = {
    "f1": "f1_score",
    "accuracy": "accuracy",
    "vloss": "validation_loss",
}


def with_retention_status(registry: Registry, cutoff_date: str) -> DataFrame:
    """Return every snapshot with its retention status in `fate`: 'kept' or 'archived'.

    A finished run's snapshots from before `cutoff_date` are archived, except for its first, its
    last and all that tie for its best F1. This is idempotent: a second pass over the retained
    snapshots archives nothing.
    """
    run_stats_df = registry.evaluation_metric.groupBy("run_id").agg(
        F.min("snapshot_id").alias("first_id"),
        F.max("snapshot_id").alias("last_id"),
        F.max("f1_score").alias("best_f1"),
    )
    finished_runs_df = registry.training_run.where(
        F.col("status").isin(*TERMINAL_STATUSES)
    )
    run_stats_df = run_stats_df.join(finished_runs_df, "run_id", "left_semi")
    is_archivable = F.expr(
        "snapshot_id NOT IN (first_id, last_id) AND f1_score < best_f1"
    )
    retention_status = F.when(
        is_archivable & (F.col("recorded_at") < timestamp_literal(cutoff_date)),
        "archived",
    )
    return lookup(registry.evaluation_metric, run_stats_df, ["run_id"], "left").select(
        *EVALUATION_METRIC.columns, retention_status.otherwise("kept").alias("fate")
    )


def compute_retention_totals(
    retained_df: DataFrame, archived_df: DataFrame
) -> DataFrame:
    """Count retained and archived snapshots per run, and sum the archived metrics exactly."""
    sum_exprs = (
        F.zeroifnull(F.sum(F.col(column).cast("decimal(18,4)"))).alias(
            f"archived_{name}_sum"
        )
        for name, column in _SUM_SOURCE_COLUMNS.items()
    )
    snapshots_df = retained_df.selectExpr("run_id", "true AS is_kept").unionByName(
        archived_df.selectExpr(
            "run_id", "false AS is_kept", *_SUM_SOURCE_COLUMNS.values()
        ),
        allowMissingColumns=True,
    )
    return snapshots_df.groupBy("run_id").agg(
        F.count_if("is_kept").alias("kept_snapshots"),
        F.count_if(~F.col("is_kept")).alias("archived_snapshots"),
        *sum_exprs,
    )


def snapshot_retention_job(
    spark: SparkSession,
    registry_dir: AnyPath,
    output_dir: AnyPath | None = None,
    before: str = "2025-10-01",
) -> DataFrame:
    """Archive the old snapshots of finished runs, but keep each run's first, last and best."""

    def write(folder: Location) -> None:
        locations = {
            "kept": get_table_location(folder, EVALUATION_METRIC.name),
            "archived": get_table_location(folder, "archived_snapshots"),
        }
        write_tables_by_column(
            with_retention_status(load_registry(spark, registry_dir), before),
            "fate",
            locations,
        )
        written_dfs = (
            location.read_parquet(EVALUATION_METRIC.spark_schema)
            for location in locations.values()
        )
        get_table_location(folder, "run_totals").write_parquet(
            compute_retention_totals(*written_dfs)
        )

    target = resolve_output_folder(spark, output_dir) / "snapshot_retention"
    publish_once(target, fingerprint(spark, registry_dir) + before, write)
    return get_table_location(target, "run_totals").read_parquet()

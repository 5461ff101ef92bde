"""Maintain mean scores per model version incrementally, reading only new snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.functions.calendar import timestamp_literal
from runledger.plans.runs import get_completed_runs
from runledger.plans.scores import (
    TOTAL_COLUMNS,
    aggregate_run_scores,
    build_total_aggregates,
    with_mean_scores,
)
from runledger.schema import VERSION_KEY
from runledger.sources.location import AnyPath, Location
from runledger.sources.publish import publish_once
from runledger.sources.registry import Registry, fingerprint, load_registry
from runledger.sources.scratch import ScratchScope, materialize, resolve_output_folder
from runledger.sources.versioned import VersionedTable

_STATE_SCHEMA = """run_id string, run_count bigint, snapshots bigint, f1_total decimal(18,4),
    accuracy_total decimal(18,4), loss_total decimal(24,4), added_snapshots bigint, load string"""


class VersionMeans:
    """Persisted per-run totals from which exact per-version means are computed.

    Storing totals per run ensures that a run spanning several loads is counted once, and that a
    run completing later contributes all of its snapshots.
    """

    def __init__(self, location: Location):
        self._state = VersionedTable(
            location, StructType.fromDDL(_STATE_SCHEMA), ["run_id"]
        )

    def merge(self, snapshots_df: DataFrame, load_id: str) -> None:
        """Add new snapshots to the run totals. Does nothing if `load_id` was already merged."""
        merged_load_ids = self._state.labels()
        if load_id in merged_load_ids:
            return
        totals_df = aggregate_run_scores(snapshots_df).selectExpr(
            "run_id", *TOTAL_COLUMNS, "snapshots AS added_snapshots"
        )
        with ScratchScope():
            if merged_load_ids:
                delta_df = materialize(totals_df)
                existing_df = self._state.read_for(delta_df, ["run_id"]).select(
                    "run_id", *TOTAL_COLUMNS
                )
                sum_exprs = [
                    F.sum(name).alias(name)
                    for name in (*TOTAL_COLUMNS, "added_snapshots")
                ]
                combined_df = delta_df.unionByName(
                    existing_df, allowMissingColumns=True
                )
                totals_df = combined_df.groupBy("run_id").agg(*sum_exprs)
            updates_df = totals_df.withColumns(
                {"run_count": F.lit(1), "load": F.lit(load_id)}
            )
            self._state.upsert(updates_df, load_id)

    def read(self, registry: Registry) -> DataFrame:
        """Return version means over completed runs; `added_snapshots` covers the latest load."""
        latest_load = self._state.labels()[-1:]
        added_snapshots = F.when(
            F.col("load").isin(latest_load), F.col("added_snapshots")
        ).otherwise(0)
        version_totals_df = (
            self._state.read()
            .join(get_completed_runs(registry), "run_id")
            .groupBy(*VERSION_KEY)
            .agg(
                *build_total_aggregates(),
                F.sum(added_snapshots).alias("added_snapshots"),
            )
        )
        count_columns = ("snapshots", "added_snapshots", "run_count")
        return with_mean_scores(version_totals_df).select(
            *VERSION_KEY, *count_columns, "avg_f1", "avg_acc", "avg_vloss"
        )


def version_means_refresh_job(
    spark: SparkSession,
    registry_dir: AnyPath,
    output_dir: AnyPath | None = None,
    cut_day: str = "2025-10-01",
) -> DataFrame:
    """Build per-version means from snapshots before `cut_day`, then merge the rest incrementally."""
    registry = load_registry(spark, registry_dir)
    target = resolve_output_folder(spark, output_dir) / "version_means"
    # Loads are identified only by ID, so tie the folder to one input and one cutoff date.
    publish_once(
        target / "source",
        fingerprint(spark, registry_dir) + cut_day,
        lambda folder: None,
    )
    means = VersionMeans(target / "run_totals")
    is_before_cutoff = F.col("recorded_at") < timestamp_literal(cut_day)
    means.merge(registry.evaluation_metric.where(is_before_cutoff), f"before-{cut_day}")
    means.merge(registry.evaluation_metric.where(~is_before_cutoff), f"since-{cut_day}")
    return means.read(registry)

"""Idempotent CSV export for reports."""

from collections.abc import Callable
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.session import run_concurrently
from runledger.sources.csv_files import export_csv
from runledger.sources.location import AnyPath, Location, ManagedFolder
from runledger.sources.publish import read_publish_marker, publishing
from runledger.sources.registry import Registry, fingerprint, load_registry
from runledger.sources.scratch import (
    ScratchScope,
    checkpoint_sorted,
    resolve_output_folder,
)

# Subdirectory holding a typed Parquet copy. CSV readers skip it because of the leading underscore.
_PARQUET_COPY_DIR = "_rows"


def export_report(
    spark: SparkSession,
    name: str,
    build_report: Callable[[Registry], DataFrame],
    registry_dir: AnyPath,
    output_dir: AnyPath | None,
    write_side_outputs: Callable[[DataFrame], object] = lambda df: None,
) -> DataFrame:
    """Publish a report as CSV under `output_dir/name` and return its rows, in order.

    The target is checked first: a completed export with the same input fingerprint is reused, and
    one with a different fingerprint raises FileExistsError immediately. `write_side_outputs`
    receives the computed DataFrame and writes any additional outputs. The report is published
    only after it returns.
    """
    target = resolve_output_folder(spark, output_dir) / name
    source_fingerprint = fingerprint(spark, registry_dir)
    if read_publish_marker(target) == source_fingerprint:
        return (
            (target / _PARQUET_COPY_DIR).read_parquet().orderBy("_line").drop("_line")
        )
    with ScratchScope(), publishing(target, lambda: source_fingerprint) as staging:
        df = checkpoint_sorted(build_report(load_registry(spark, registry_dir)))
        run_concurrently(
            spark,
            call,
            [
                lambda: _write_csv_and_parquet(df, staging),
                lambda: write_side_outputs(df),
            ],
        )
    return df


def _write_csv_and_parquet(df: DataFrame, csv_folder: Location) -> None:
    parquet_folder = ManagedFolder(csv_folder.parent, _PARQUET_COPY_DIR)
    indexed_df = df.withColumn("_line", F.monotonically_increasing_id())
    try:
        write_tasks = [
            lambda: export_csv(df, csv_folder),
            lambda: parquet_folder.write_parquet(indexed_df),
        ]
        run_concurrently(df.sparkSession, call, write_tasks)
        parquet_folder.move_to(csv_folder / _PARQUET_COPY_DIR)
    finally:
        parquet_folder.remove()

"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from runledger.session import is_local
from runledger.sources.location import AnyPath, Location, ManagedFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the shared checkpoint folder configured by `spark.checkpoint.dir`.

    Only a local session may leave it unset, in which case a temporary folder is created and then
    deleted when the application exits.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        folder = ManagedFolder(
            Location(spark, Path(tempfile.gettempdir()).as_uri()), "runledger"
        )
        sc.setCheckpointDir(folder.path)
        folder.remove_on_exit()
        path = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Location(spark, path)


def resolve_output_folder(spark: SparkSession, output_dir: AnyPath | None) -> Location:
    """Return `output_dir` as a Location, defaulting to a new folder under the shared folder."""
    if output_dir is None:
        output_dir = ManagedFolder(get_shared_folder(spark) / "runledger", "output")
    return Location(spark, output_dir)


class ScratchScope:
    """A context manager that deletes the intermediate tables created within it on exit.

    DataFrames read after the scope exits must have been published or passed through `keep`.
    """

    current: ContextVar["ScratchScope | None"] = ContextVar(
        "scratch_scope", default=None
    )

    def __enter__(self) -> Self:
        self.folders: list[ManagedFolder] = []
        self._outer = self.current.get()
        self.current.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.current.set(self._outer)
        for folder in self.folders:
            folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` in the outer scope so that the result outlives this one."""
        self.current.set(self._outer)
        try:
            return materialize(rows)
        finally:
            self.current.set(self)


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new folder under the shared folder, registered with the current `ScratchScope`."""
    folder = ManagedFolder(get_shared_folder(spark) / "runledger", "scratch")
    if scope := ScratchScope.current.get():
        scope.folders.append(folder)
    return folder


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to a scratch table that lasts until its `ScratchScope` or the application exits.

    Besides truncating the lineage, this gives Spark accurate size statistics, so that downstream
    joins broadcast the result if it is small and shuffle it otherwise.
    """
    folder = create_scratch_folder(rows.sparkSession)
    materialized_df = folder.write_parquet(rows, *partition_by)
    folder.remove_on_exit()
    return materialized_df


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits, as micro-batches require."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield folder.write_parquet(rows)
    finally:
        folder.remove()


def checkpoint_sorted(rows: DataFrame) -> DataFrame:
    """Write a sorted DataFrame to a reliable checkpoint, preserving its row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class IterationState:
    """The state table that an iterative job persists between iterations.

    Each `save` replaces the previous state, so storage is bounded at two copies regardless of the
    iteration count. A DataFrame returned by `save` must not be read after the next `save`.
    """

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, which may depend on the previous state, as the new state."""
        folder = create_scratch_folder(rows.sparkSession)
        state_df = folder.write_parquet(rows)
        folder.remove_on_exit()
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return state_df

    def save_and_measure(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Save `rows` and return the new state with the aggregate metrics observed on write."""
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        return self.save(rows.observe(observation, *metric_exprs)), observation.get

"""Per-line document frequencies, stored as LSM-style sorted runs of line hashes.

Each batch of documents adds one run at level 0. When a level has `fan_in` runs, they are compacted
into one at the next level, so a hash is rewritten only a logarithmic number of times. All runs are
Spark tables bucketed and sorted by hash, so a sort-merge join reads them without a shuffle.

A run's folder is named after the batches it covers and is committed atomically. The folder listing
is therefore the only state, and an interrupted job resumes from the first batch not covered.
"""

import re
from dataclasses import dataclass
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import sql_string
from runledger.operators.joins import union_all
from runledger.session import get_shuffle_partitions
from runledger.sources.location import Location, ManagedFolder

_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+")
_FINISHED = "_FINISHED"


@dataclass(frozen=True)
class Run:
    """A sorted run of (line_hash, documents) rows for the batches in the range [first, end).

    Counts are cumulative over all earlier batches, so the latest row for a hash holds its total.
    """

    level: int
    first: int
    end: int
    buckets: int
    folder: Location
    table: str


class LineRunStore:
    """Manages the runs in one folder. Its DataFrames are only readable inside its `with` block.

    Runs superseded by compaction are deleted if this instance wrote them, and ignored otherwise.
    """

    def __init__(self, folder: Location, min_documents: int, fan_in: int = 4):
        if min_documents < 1 or fan_in < 2:
            raise ValueError("min_documents must be at least 1, and fan_in at least 2")
        self._spark = folder.spark
        self._min_documents = min_documents
        self._fan_in = fan_in
        # Counting stops at the threshold, so the runs are only valid for this threshold.
        self._folder = folder / f"up-to-{min_documents}"
        self.runs: list[Run] = []

    def __enter__(self) -> Self:
        matches = map(_RUN_NAME_PATTERN.fullmatch, self._folder.child_names())
        committed_runs = [
            Run(*map(int, match.groups()), self._folder / match[0], _new_table_name())
            for match in matches
            if match and (self._folder / match[0] / _FINISHED).exists()
        ]
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.end)):
            if run.first == self.batches:
                self._spark.sql(
                    f"CREATE TABLE {run.table} (line_hash BINARY, documents BIGINT) USING PARQUET "
                    f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS "
                    f"LOCATION {sql_string(run.folder.path)}"
                )
                self.runs.append(run)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._forget(self.runs)
        self.runs = []

    @property
    def batches(self) -> int:
        """The number of batches covered by the runs."""
        return self.runs[-1].end if self.runs else 0

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Count a batch of (doc_id, line_hash) rows. Does nothing if the batch was already added.

        Batch ids start at 0, and a document must not appear in more than one batch. Sort-merge
        anti-joins drop hashes that already reached the threshold; the rest are written as a new run.
        """
        if batch_id > self.batches:
            raise ValueError(
                f"batch {self.batches} must be added before batch {batch_id}"
            )
        if batch_id < self.batches:
            return
        counts = lines.groupBy("line_hash").agg(
            F.count_distinct("doc_id").alias("in_batch")
        )
        counts = counts.withColumn("before", F.lit(0).cast("long"))
        for run in self.runs:
            counts = counts.join(
                self._common_in(run).hint("merge"), "line_hash", "left_anti"
            )
        for run in self.runs:
            counts = counts.join(
                self._spark.table(run.table).hint("merge"), "line_hash", "left"
            )
            counts = counts.selectExpr(
                "line_hash", "in_batch", "greatest(before, documents) before"
            )
        counts = counts.selectExpr("line_hash", "before + in_batch AS documents")
        self.runs.append(self._write(counts, 0, batch_id, batch_id + 1))
        while len(self.runs) >= self._fan_in:
            if self.runs[-self._fan_in].level != self.runs[-1].level:
                break
            self._merge_last(self._fan_in)

    def common(self) -> DataFrame:
        """Return the line hashes seen in at least `min_documents` documents so far."""
        return union_all(
            self._common_in(run).select(_unbucketed_line_hash()) for run in self.runs
        )

    def _common_in(self, run: Run) -> DataFrame:
        counts = self._spark.table(run.table)
        return counts.where(F.col("documents") >= self._min_documents).select(
            "line_hash"
        )

    def _merge_last(self, num_runs: int) -> None:
        source_runs = self.runs[-num_runs:]
        tables = (self._spark.table(run.table) for run in source_runs)
        counts = union_all(
            table.select(_unbucketed_line_hash(), "documents") for table in tables
        )
        latest_counts = counts.groupBy("line_hash").agg(
            F.max("documents").alias("documents")
        )
        merged_run = self._write(
            latest_counts, source_runs[0].level + 1, source_runs[0].first, self.batches
        )
        self.runs[-num_runs:] = [merged_run]
        self._forget(source_runs)
        for run in source_runs:
            if isinstance(run.folder, ManagedFolder):
                run.folder.remove()

    def _write(self, counts: DataFrame, level: int, first: int, end: int) -> Run:
        num_buckets = (
            self.runs[0].buckets if self.runs else get_shuffle_partitions(self._spark)
        )
        folder = ManagedFolder(
            self._folder, f"level{level}-batches{first}to{end}-buckets{num_buckets}"
        )
        run = Run(level, first, end, num_buckets, folder, _new_table_name())
        writer = counts.repartition(num_buckets, "line_hash").write.bucketBy(
            num_buckets, "line_hash"
        )
        writer.sortBy("line_hash").saveAsTable(run.table, "parquet", path=folder.path)
        (folder / _FINISHED).write_text("")
        return run

    def _forget(self, runs: list[Run]) -> None:
        """Drop the runs' tables from the session catalog without deleting their files."""
        for run in runs:
            self._spark.sql(f"DROP TABLE {run.table}")


def _unbucketed_line_hash() -> Column:
    """Wrap `line_hash` in a no-op expression that hides its bucketing from the query planner.

    Spark 4.1 treats a union of bucketed runs as bucketed and removes the following shuffle, but
    then scans the runs file by file. Equal hashes from different runs would not be co-partitioned.
    """
    return F.greatest("line_hash", "line_hash").alias("line_hash")


def _new_table_name() -> str:
    return f"line_run_{uuid4().hex}"

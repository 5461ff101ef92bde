"""Streaming upsert sinks with exactly-once semantics.

Each upsert is labeled with its batch ID, so a micro-batch that Spark replays after a restart is not
applied twice. A micro-batch reads only the buckets of the stored rows that it affects.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from runledger.sources.location import Location
from runledger.sources.registry import empty_table
from runledger.sources.scratch import temporary_table
from runledger.sources.versioned import VersionedTable
from runledger.streaming.runner import run_stream

Transform = Callable[[DataFrame], DataFrame]


class DerivedView(NamedTuple):
    """A materialized view computed per key from the table that a stream maintains."""

    key: Sequence[str]
    derive: Transform


class _UpsertSink:
    """The target table for micro-batch upserts, plus the result table of an optional view."""

    def __init__(
        self,
        output: Location,
        schema: StructType,
        key: Sequence[str],
        view: DerivedView | None,
        bucket_by: Sequence[str] | None,
    ):
        self.view = view
        folder = output / ("details" if view else "result")
        self.table = VersionedTable(
            folder, schema, key, view.key if view else bucket_by
        )
        self.result = self.table
        if view:
            view_df = view.derive(empty_table(output.spark, schema))
            self.result = VersionedTable(output / "result", view_df.schema, view.key)

    def refresh_view(self, changes_df: DataFrame, label: str) -> None:
        """Recompute the view for the keys affected by a micro-batch."""
        if self.view and label not in self.result.labels():
            self.result.upsert(
                self.view.derive(self.table.read_for(changes_df, self.view.key)), label
            )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    key: Sequence[str],
    output: Location,
    view: DerivedView | None = None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate and return the final result."""
    sink = _UpsertSink(output, aggregate_df.schema, key, view, bucket_by=())

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        is_new_batch = label not in sink.table.labels()
        if is_new_batch and view is None:
            sink.table.upsert(batch_df, label)
            return
        # Spark commits a batch's state only after all its rows are consumed, even on replay.
        with temporary_table(batch_df) as materialized_df:
            if is_new_batch:
                sink.table.upsert(materialized_df, label)
            sink.refresh_view(materialized_df, label)

    run_stream(
        aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch), output
    )
    return sink.result.read()


def upsert_merged_batches(
    stream_df: DataFrame,
    summarize: Transform,
    merge: Transform,
    key: Sequence[str],
    output: Location,
    view: DerivedView | None = None,
    bucket_by: Sequence[str] | None = None,
) -> DataFrame:
    """Summarize each micro-batch, merge it with the stored rows for its keys and upsert the result.

    The target table serves as the state. Unlike a streaming aggregate, `summarize` is a batch
    query, so it can aggregate before joining to avoid skew from hot keys. `merge` combines
    summaries and must preserve their schema.
    """
    schema = summarize(empty_table(output.spark, stream_df.schema)).schema
    sink = _UpsertSink(output, schema, key, view, bucket_by)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        applied_labels = sink.table.labels()
        if not applied_labels:
            sink.table.upsert(summarize(batch_df), label)
            sink.refresh_view(sink.table.read(), label)
            return
        with temporary_table(summarize(batch_df)) as summary_df:
            if label not in applied_labels:
                sink.table.upsert(
                    merge(summary_df.unionByName(sink.table.read_for(summary_df, key))),
                    label,
                )
            sink.refresh_view(summary_df, label)

    run_stream(stream_df.writeStream.foreachBatch(upsert_batch), output)
    return sink.result.read()

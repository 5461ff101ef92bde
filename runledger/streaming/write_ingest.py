"""Ingest and deduplicate the raw write feed.

A write can be redelivered after an arbitrary delay, so no watermark can bound the state of a
streaming deduplication. The landed files serve as that state instead. Each batch is published as
`writes/batch=<number>_<lowest id>_<highest id>/destination=<table>`, and a new batch is
deduplicated only against batches whose ID range overlaps its own.
"""

import re
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import interval_literal
from runledger.schema import DELETABLE_ENTITIES, REGISTRY_WRITE, TARGET_TABLES
from runledger.sources.location import AnyPath, Location
from runledger.sources.publish import publishing
from runledger.sources.registry import empty_table
from runledger.sources.scratch import resolve_output_folder
from runledger.sources.write_feed import with_fields
from runledger.streaming.runner import read_stream, run_stream

DEAD_LETTER = "dead_letter"
LATENESS_THRESHOLD = timedelta(minutes=10)

_BATCH_NAME_PATTERN = re.compile(
    r"batch=(?P<number>\d+)_(?P<lowest>-?\d+)_(?P<highest>-?\d+)"
)


def route_writes(writes: DataFrame) -> DataFrame:
    """Add the `destination` and `is_late` columns.

    A write is routed to its target table if its payload parses and the table supports the
    operation. All other writes are routed to `DEAD_LETTER`.
    """
    table_name = F.col("table_name")
    write_kind = F.col("write_kind")
    is_insert_or_update = write_kind.isin("insert", "update") & table_name.isin(
        *TARGET_TABLES
    )
    is_delete = (write_kind == "delete") & table_name.isin(*DELETABLE_ENTITIES)
    is_routable = F.col("fields").isNotNull() & (is_insert_or_update | is_delete)
    return with_fields(writes).select(
        *writes.columns,
        (
            F.col("received_at") - F.col("sent_at")
            > interval_literal(LATENESS_THRESHOLD)
        ).alias("is_late"),
        F.when(is_routable, table_name).otherwise(DEAD_LETTER).alias("destination"),
    )


def _list_landed_batches(landed: Location) -> list[re.Match]:
    return [
        match
        for match in map(_BATCH_NAME_PATTERN.fullmatch, landed.child_names())
        if match
    ]


def land_batch(
    landed: Location, earlier: list[re.Match], delivered: DataFrame, number: int
) -> None:
    """Deduplicate and publish a micro-batch, skipping it if it was already landed.

    `earlier` holds the parsed names of the landed batches; this batch is appended to it in place.
    """
    min_id, max_id = delivered.agg(F.min("write_id"), F.max("write_id")).first()
    if min_id is None or any(int(batch["number"]) == number for batch in earlier):
        return
    overlapping_paths = [
        (landed / batch.string).path
        for batch in earlier
        if int(batch["lowest"]) <= max_id and min_id <= int(batch["highest"])
    ]
    new_writes = delivered.distinct()
    if overlapping_paths:
        reader = landed.spark.read.schema("write_id bigint").option(
            "recursiveFileLookup", "true"
        )
        new_writes = new_writes.join(
            reader.parquet(*overlapping_paths), "write_id", "left_anti"
        )
    batch_name = f"batch={number}_{min_id}_{max_id}"
    with publishing(landed / batch_name) as staging:
        route_writes(new_writes).write.partitionBy("destination").parquet(staging.path)
    earlier.append(_BATCH_NAME_PATTERN.fullmatch(batch_name))


def read_landed_writes(landed: Location) -> DataFrame:
    """Read all landed writes, including their payloads and destinations."""
    empty_df = route_writes(empty_table(landed.spark, REGISTRY_WRITE.spark_schema))
    return (
        landed.read_parquet(empty_df.schema).drop("batch")
        if _list_landed_batches(landed)
        else empty_df
    )


def stream_write_ingest_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Ingest each write exactly once into its table's partition or the dead-letter partition."""
    output = resolve_output_folder(spark, output_dir) / "stream_write_ingest"
    feed = read_stream(spark, registry_dir, REGISTRY_WRITE)
    landing_dir = output / "writes"
    process_batch = partial(land_batch, landing_dir, _list_landed_batches(landing_dir))
    run_stream(feed.writeStream.foreachBatch(process_batch), output)
    return read_landed_writes(landing_dir).select(
        "write_id", "table_name", "write_kind", "sent_at", "destination", "is_late"
    )

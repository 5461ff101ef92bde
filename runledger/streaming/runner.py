"""Read tables as streams and run checkpointed streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from runledger.schema import Table
from runledger.session import PLAN_SETTINGS, is_local, set_default_configs
from runledger.sources.location import AnyPath, Location
from runledger.sources.registry import get_table_location

# Without a watermark, state grows with key cardinality, so keep it off-heap in RocksDB.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

FILES_PER_BATCH_SETTING = "spark.runledger.stream.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000
# Set to an interval such as '1 minute' to keep a job running and polling for new files.
POLL_INTERVAL_SETTING = "spark.runledger.stream.pollInterval"


def read_stream(spark: SparkSession, registry_dir: AnyPath, table: Table) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    set_default_configs(spark, {**PLAN_SETTINGS, **STATE_STORE_SETTINGS})
    folder = Location(spark, registry_dir)
    # The streaming file source requires a directory or glob, but a table may be a single file.
    glob_pattern = folder / f"{{{get_table_location(folder, table.name).name}}}"
    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH))
    reader = spark.readStream.schema(table.spark_schema).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(glob_pattern.path)


@contextmanager
def _configure_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one shuffle partition per core in local mode, unless the session sets its own count.

    Spark never coalesces the partitions of a stateful query, and each opens its own state store.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if not is_local(spark) or spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def run_stream(writer: DataStreamWriter, output: Location) -> None:
    """Run a streaming query from the checkpoint in `output`.

    The query stops after processing all available data, unless a poll interval is configured.
    """
    interval = output.spark.conf.get(POLL_INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _configure_state_partitions(output.spark):
        query = writer.trigger(**trigger).start(
            checkpointLocation=(output / "checkpoint").path
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()

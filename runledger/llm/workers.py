"""Helpers for running this package's Arrow functions in Spark's Python workers."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from runledger.llm.arrays import sizes_to_offsets, iter_chunk_slices
from runledger.session import PLAN_SETTINGS, set_default_configs
from runledger.sources.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Cap the batch size in bytes: with long texts, Spark's 10,000-row batches can exhaust worker memory.
WORKER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20)}

# Vectorized code needs tens of bytes of working memory per byte of text in a chunk.
MAX_CHUNK_BYTES = 1 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to the executors once."""
    set_default_configs(spark, PLAN_SETTINGS | WORKER_SETTINGS)
    ship_package(spark)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers and apply `func` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_CHUNK_BYTES
) -> Batches:
    """Split batches into chunks of at most `max_bytes` of text; a longer text gets its own."""
    for batch in batches:
        for row_slice in iter_chunk_slices(
            sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy()), max_bytes
        ):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_chunk_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of a DataFrame with a `text` column.

    `func` must return a dict of output columns, keyed by name and in schema order.
    """

    def map_partition(batches: Batches) -> Batches:
        return (
            pa.record_batch(func(chunk))
            for chunk in chunk_text_batches(batches, max_chunk_bytes)
        )

    return map_batches(df, map_partition, schema)

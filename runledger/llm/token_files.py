"""Read and write a corpus as binary shards of token ids, sorted by ascending doc_id.

The directory contains `.tokens` files (see `token_shard`), whose names sort in corpus order, and a
Parquet table `manifest` that lists each file's doc id range and global token offset.
Executors access the directory through Arrow filesystems: a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.arrays import pack_binary_column, sizes_to_offsets, iter_chunk_slices
from runledger.llm.corpus import select_text_bytes
from runledger.llm.encoding import (
    EOS_TOKEN_ID,
    TOKEN_ID_DTYPE,
    Encoder,
    Vocabulary,
    encoder_for,
)
from runledger.llm.token_shard import EncodedDocuments, TokenShardReader, write_shard
from runledger.llm.workers import (
    MAX_CHUNK_BYTES,
    Batches,
    map_batches,
    chunk_text_batches,
)
from runledger.operators.scan import running_sum, with_window_calculations
from runledger.session import get_shuffle_partitions
from runledger.sources.location import AnyPath, Location
from runledger.sources.publish import publishing
from runledger.sources.scratch import ScratchScope, materialize

MANIFEST = "manifest"

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: AnyPath,
    eos_id: int = EOS_TOKEN_ID,
    tokens_per_file: int = 1 << 26,
) -> None:
    """Encode each full text, append `eos_id`, and publish all files together in a new directory.

    `tokens_per_file` is an approximate limit, and documents are never split across files. A null or
    empty text encodes to just `eos_id`. Rows with the same doc_id are all written, ordered by text.
    """
    spark = docs.sparkSession
    sorted_df = (
        select_text_bytes(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with ScratchScope(), publishing(Location(spark, output_dir)) as staging:
        uri = staging.uri

        def write_shards(batches: Batches) -> Batches:
            return _write_partition(
                batches, encoder_for(vocabulary), uri, eos_id, tokens_per_file
            )

        manifest_df = materialize(
            map_batches(sorted_df, write_shards, _MANIFEST_SCHEMA)
        )
        manifest_df = with_window_calculations(
            manifest_df, [], ["file"], {"start": running_sum("n_tokens")}
        )
        (staging / MANIFEST).write_parquet(
            manifest_df.withColumn("start", F.expr("start - n_tokens"))
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_partition(
    batches: Batches, encoder: Encoder, uri: str, eos_id: int, tokens_per_file: int
) -> Batches:
    """Write one sorted partition. Idempotent: a retry overwrites each file with the same bytes."""

    def iter_encoded_chunks() -> Iterator[tuple[int, EncodedDocuments]]:
        token_offset = 0
        for batch in chunk_text_batches(
            batches, min(2 * MAX_CHUNK_BYTES, tokens_per_file)
        ):
            token_ids, offsets = encoder.encode(batch["text"], eos_id)
            chunk = EncodedDocuments(
                batch["doc_id"].to_numpy(), np.diff(offsets), token_ids
            )
            yield token_offset // tokens_per_file, chunk
            token_offset += len(token_ids)

    task, (fs, output_dir) = TaskContext.get(), _resolve_filesystem(uri)
    bytes_per_token = 2 if max(encoder.id_count - 1, eos_id) < 1 << 16 else 4
    for shard_idx, chunks in groupby(iter_encoded_chunks(), itemgetter(0)):
        file_name = f"{task.partitionId():08d}-{shard_idx:06d}.tokens"
        temp_path = f"{output_dir}/_{file_name}.attempt-{task.taskAttemptId()}"
        fs.create_dir(output_dir)
        with fs.open_output_stream(temp_path) as file:
            summary = write_shard(file, map(itemgetter(1), chunks), bytes_per_token)
        fs.move(temp_path, f"{output_dir}/{file_name}")
        yield pa.RecordBatch.from_pylist([{"file": file_name, **summary}])


def read_token_files(spark: SparkSession, input_dir: AnyPath) -> DataFrame:
    """Return (doc_id, start, n_tokens, token_ids) per document, ids packed as `TOKEN_ID_DTYPE`.

    `start` is the document's global token offset across all files.
    """
    location = Location(spark, input_dir)
    manifest_df = (location / MANIFEST).read_parquet("file string, start long")
    uri = location.uri

    def read_shards(batches: Batches) -> Batches:
        fs, path = _resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _read_shard(TokenShardReader(file), entry["start"])

    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_batches(
        manifest_df.repartition(get_shuffle_partitions(spark)), read_shards, schema
    )


def _read_shard(shard: TokenShardReader, token_offset: int) -> Batches:
    offsets = shard.boundaries.take(np.arange(len(shard) + 1)).astype(np.int64)
    for doc_slice in iter_chunk_slices(offsets, _TOKENS_PER_READ):
        doc_ids, sizes, token_ids = shard.read(doc_slice.start, doc_slice.stop)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": token_offset + offsets[doc_slice],
                "n_tokens": sizes,
                "token_ids": pack_binary_column(
                    token_ids.astype(TOKEN_ID_DTYPE), sizes_to_offsets(sizes)
                ),
            }
        )

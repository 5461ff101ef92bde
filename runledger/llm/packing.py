"""Best-fit packing of documents into training sequences of a fixed capacity.

A single packing plan is built for the whole corpus from a histogram of chunk lengths (see
`bin_plan`). Each chunk is then assigned a position from its rank among chunks of the same length.
The packing is as tight as on a single machine, and only the histogram is collected to the driver.
"""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.arrays import pack_binary_column, ranges
from runledger.llm.bin_plan import BinGroup, plan_bins
from runledger.llm.corpus import select_text_bytes
from runledger.llm.encoding import EOS_TOKEN_ID, Vocabulary, encoder_for
from runledger.llm.workers import MAX_CHUNK_BYTES, map_texts
from runledger.session import get_shuffle_partitions
from runledger.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 1024

_SLOT_FIELDS = ("first_rank", "first_sequence", "first_offset", "per_sequence")


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it if it exceeds `capacity`.

    Returns (doc_id, piece, start, length, token_ids), with token ids packed as `TOKEN_ID_DTYPE`.
    Only a document's first chunk can be shorter than `capacity`. A null or empty text produces one
    chunk containing only the EOS token. Duplicate rows are chunked independently.
    """

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = encoder_for(vocabulary).encode(batch["text"], eos_token_id)
        doc_lengths = np.diff(offsets)
        chunk_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_idx = ranges(0, chunk_counts)
        ends = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "token_ids": pack_binary_column(
                token_ids, np.append(0, offsets[doc_idx] + ends)
            ),
        }

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_texts(select_text_bytes(docs), chunk_batch, schema, 2 * MAX_CHUNK_BYTES)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Each sequence is filled contiguously from offset 0. Sequence ids are unique but not consecutive.
    Chunks of equal length are assigned in a pseudorandom order based on a hash of their ids. Other
    columns are preserved. A full-length chunk gets its own sequence and is never shuffled.
    """
    num_salts = get_shuffle_partitions(chunks.sparkSession)
    chunk_hash = F.xxhash64("doc_id", "piece")
    salted = materialize(
        chunks.select(
            "length",
            F.pmod(chunk_hash, F.lit(num_salts)).alias("stripe"),
            chunk_hash.alias("turn"),
            F.monotonically_increasing_id().alias("serial"),
            F.struct("*").alias("row"),
            F.col("length").eqNullSafe(capacity).alias("is_full"),
        ),
        "is_full",
    )
    partial_chunks = salted.where("NOT is_full")
    counts = materialize(partial_chunks.groupBy("length", "stripe").count())
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(counts.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = plan_bins(histogram, capacity)
    slots = _build_slot_table(chunks.sparkSession, plan)

    # Lengths can be heavily skewed, so rank within each salt (`stripe`) and add a base offset.
    base_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - F.col("count")
    base_ranks = counts.select("length", "stripe", base_rank.alias("base"))
    salt_window = Window.partitionBy("length", "stripe").orderBy("turn", "serial")
    local_rank = F.row_number().over(salt_window) - 1
    ranked = partial_chunks.join(base_ranks, ["length", "stripe"]).withColumn(
        "rank", F.col("base") + local_rank
    )

    slot = F.expr("element_at(filter(slots, slot -> slot.first_rank <= rank), -1)")
    assigned = ranked.join(F.broadcast(slots), "length").select(
        "*", F.inline(F.array(slot))
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    full_sequence_id = F.col("serial") + sum(bin_group.count for bin_group in plan)
    full_chunks = _with_sequence_position(
        salted.where("is_full"), full_sequence_id, F.lit(0).cast("long")
    )
    return _with_sequence_position(assigned, sequence_id, offset).union(full_chunks)


def _with_sequence_position(
    df: DataFrame, sequence_id: Column, offset: Column
) -> DataFrame:
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return df.select(row.alias("row")).select("row.*")


def _build_slot_table(spark: SparkSession, plan: list[BinGroup]) -> DataFrame:
    """Build a lookup table from chunk length to the rank ranges assigned to each bin group."""
    slots = defaultdict(list)
    next_rank = Counter()
    first_sequence = 0
    for chunk_lengths, num_sequences in plan:
        offset = 0
        for length, group in groupby(chunk_lengths):
            per_sequence = len(list(group))
            slots[length].append(
                (next_rank[length], first_sequence, offset, per_sequence)
            )
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
    slot_type = pa.struct([(name, pa.int64()) for name in _SLOT_FIELDS])
    columns = {
        "length": pa.array(slots.keys(), pa.int64()),
        "slots": pa.array(slots.values(), pa.list_(slot_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return the chunks from `tokenize_and_chunk` with their `sequence_id` and `offset`."""
    return assign_chunks_to_sequences(
        tokenize_and_chunk(docs, vocabulary, capacity, eos_token_id), capacity
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with packed `token_ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )

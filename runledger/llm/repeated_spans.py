"""Suffix-array deduplication: remove every span that already occurs in an earlier document.

The full suffix array is never built on one node. Suffixes are bucketed by anchor (see `stretches`),
and each bucket is sorted independently by `deep_shallow`:

1. Documents are hash-partitioned into shards of a few megabytes. Each shard lists its anchors and
   finds which also occur in other shards. Suffixes with any other anchor need not be shuffled.
2. Each shard sorts the suffixes whose anchor occurs in several of its documents. This deduplicates
   within the shard, so even a text with millions of copies is shuffled only once per shard.
3. The remaining suffixes are shuffled to their buckets and sorted there. To avoid skew, suffixes
   with a hot anchor are distributed across all buckets by a hash of the whole window.
4. The duplicate positions are shuffled back to their shards, which remove the spans.

Intermediate rows hold packed arrays with all of one task's data for one bucket or shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from runledger.llm.arrays import (
    pack_binary_column,
    changes,
    unpack_binary_column,
    sizes_to_offsets,
    run_offsets,
)
from runledger.llm.corpus import select_text_bytes
from runledger.llm.stretches import Stretches
from runledger.llm.workers import prepare_workers
from runledger.session import get_shuffle_partitions

# The bits above these store the bucket id in an anchor and the shard id in an origin.
_LOW_BITS = 32
_LOW_MASK = (1 << _LOW_BITS) - 1
_ROW_BYTES = 32
# Stretches dominate shuffle volume, and Spark's shuffle codec barely compresses such short fragments.
_CODEC = "zstd"


def _build_packed_schema(*keys: str, arrays: tuple[str, ...]) -> pa.Schema:
    return pa.schema(
        [(key, pa.int64()) for key in keys] + [(name, pa.binary()) for name in arrays]
    )


_ANCHORS_SCHEMA = _build_packed_schema(
    "bucket", "shard", arrays=("anchors", "documents")
)
_STRETCHES_SCHEMA = _build_packed_schema(
    "bucket", arrays=("origins", "counts", "anchors", "doc_ids", "content")
)
_REPEATS_SCHEMA = _build_packed_schema("shard", arrays=("places", "counts"))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": _SPANS_TYPE,
        "kept": pa.binary(),
    }
)


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = 6 << 20,
    hot_documents: int = 50_000,
) -> DataFrame:
    """Remove every window of `length` bytes that also occurs in a document with a smaller id.

    Returns (doc_id, n_bytes, removed, kept) for each row. `removed` lists the maximal removed spans
    as half-open byte ranges, and `kept` holds the remaining bytes, which may split a character.
    Matching uses the original UTF-8 text, before any removal. Matches never cross document
    boundaries, and duplicates within a single document are kept. `shard_bytes` and `hot_documents`
    control task size and do not affect the result.

    Null text is treated as empty. Rows that share a doc_id each produce an output row and are not
    deduplicated against each other.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    prepare_workers(docs.sparkSession)
    texts = select_text_bytes(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    job = _SpanDedupJob(
        length, total_bytes // shard_bytes + 1, shard_bytes, hot_documents
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)

    def group_by_shard() -> GroupedData:
        shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(job.parts))
        return (
            select_text_bytes(docs)
            .withColumn("shard", shard_id)
            .repartition(num_partitions, "shard")
            .groupBy("shard")
        )

    def cogroup_with_shards(packed_df: DataFrame) -> PandasCogroupedOps:
        return group_by_shard().cogroup(packed_df.groupBy("shard"))

    def group_by_bucket(packed_df: DataFrame) -> GroupedData:
        # Assign buckets round-robin; hash partitioning would give some tasks several times the load.
        bucketed_df = packed_df.withColumn("bucket", F.col("bucket").cast("int"))
        return bucketed_df.repartitionById(num_partitions, "bucket").groupBy("bucket")

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return job.sort_bucket(batches)

    # Wrap the bound methods: Spark inspects each signature and would count `self` as an argument.
    anchors = group_by_shard().applyInArrow(
        lambda shard: job.list_anchors(shard), from_arrow_schema(_ANCHORS_SCHEMA)
    )
    shared_anchors = group_by_bucket(anchors).applyInArrow(
        lambda bucket: job.shared_anchors(bucket), anchors.schema
    )
    stretches = cogroup_with_shards(shared_anchors).applyInArrow(
        lambda shard, shard_anchors: job.sort_shard(shard, shard_anchors),
        from_arrow_schema(_STRETCHES_SCHEMA),
    )
    duplicates = group_by_bucket(stretches).applyInArrow(
        sort_bucket, from_arrow_schema(_REPEATS_SCHEMA)
    )
    return cogroup_with_shards(duplicates).applyInArrow(
        lambda shard, shard_duplicates: job.cut_out(shard, shard_duplicates),
        from_arrow_schema(_RESULT_SCHEMA),
    )


@dataclass(frozen=True)
class _SpanDedupJob:
    """Executor-side steps of span deduplication, over `parts` shards and `parts` buckets."""

    length: int
    parts: int
    shard_bytes: int
    hot_documents: int

    def list_anchors(self, shard: pa.Table) -> pa.Table:
        """Return a shard's distinct anchors, each with an upper bound on its document count."""
        anchors, doc_counts, _ = _count_anchors(self._stretches(shard))
        buckets, offsets = _group_by_high_bits(anchors)
        arrays = [
            pack_binary_column(column.astype(np.uint32), offsets)
            for column in (anchors, doc_counts)
        ]
        shard_ids = np.full(len(buckets), shard["shard"][0].as_py())
        return pa.table([buckets, shard_ids, *arrays], schema=_ANCHORS_SCHEMA)

    def shared_anchors(self, bucket: pa.Table) -> pa.Table:
        """Keep only anchors that occur in multiple shards, replacing local counts with global ones."""
        anchors, offsets = unpack_binary_column(bucket["anchors"], np.uint32)
        doc_counts, _ = unpack_binary_column(bucket["documents"], np.uint32)
        anchor_ids = pa.array(anchors).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(anchor_ids)[anchor_ids] > 1
        global_counts = np.minimum(
            np.bincount(anchor_ids, doc_counts), _LOW_MASK
        ).astype(np.uint32)
        offsets = sizes_to_offsets(is_shared)[offsets]
        arrays = [
            pack_binary_column(column[is_shared], offsets)
            for column in (anchors, global_counts[anchor_ids])
        ]
        result = pa.table(
            [bucket["bucket"], bucket["shard"], *arrays], schema=_ANCHORS_SCHEMA
        )
        return result.filter(np.diff(offsets) > 0)

    def sort_shard(self, shard: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Return the duplicates within a shard and the stretches that need a cross-shard check."""
        stretches = self._stretches(shard)
        anchors, doc_counts, sizes = _count_anchors(stretches)
        global_counts = np.repeat(_lookup_global_counts(anchors, shared_anchors), sizes)
        is_hot = global_counts > self.hot_documents
        needs_local_sort = np.repeat(doc_counts > 1, sizes) | is_hot

        local_stretches = stretches.take(needs_local_sort)
        is_duplicate = local_stretches.repeated_windows()
        needs_shuffle = (global_counts > 0) & ~is_hot
        needs_shuffle[needs_local_sort] &= local_stretches.any_window(~is_duplicate)
        is_hot_window = np.repeat(is_hot[needs_local_sort], local_stretches.counts)
        hot_windows = stretches.take(is_hot).cut(1).take(~is_duplicate[is_hot_window])
        hot_windows = self._bucketed(
            replace(hot_windows, anchors=hot_windows.window_hashes())
        )

        # Duplicates found locally pass through a dedicated bucket, marked by a negative id.
        origins, counts = local_stretches.runs(is_duplicate)
        local_duplicates = {
            "bucket": ~shard["shard"][0].as_py(),
            "origins": origins.tobytes(),
            "counts": counts.astype(np.uint8).tobytes(),
        }
        return pa.concat_tables(
            [
                _pack_stretches(stretches.take(needs_shuffle)),
                _pack_stretches(hot_windows),
                pa.Table.from_pylist([local_duplicates], _STRETCHES_SCHEMA),
            ]
        )

    def sort_bucket(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a bucket's duplicates, flushing them from the buffer early if it grows too large."""
        buffer = _STRETCHES_SCHEMA.empty_table()
        buffer_limit = self.shard_bytes // 8
        for batch in batches:
            if batch["bucket"][0].as_py() < 0:
                yield _pack_repeats(
                    _unpack_column(batch, "origins", np.int64),
                    _unpack_column(batch, "counts"),
                )
                continue
            buffer = pa.concat_tables([buffer, pa.table(batch).cast(_STRETCHES_SCHEMA)])
            if buffer["counts"].nbytes > buffer_limit:
                stretches = _unpack_stretches(buffer, self.length)
                has_first_occurrence = stretches.any_window(
                    ~stretches.repeated_windows()
                )
                yield _pack_repeats(
                    stretches.origins[~has_first_occurrence],
                    stretches.counts[~has_first_occurrence],
                )
                buffer = _pack_stretches(stretches.take(has_first_occurrence))
                buffer_limit = max(buffer_limit, 2 * buffer["counts"].nbytes)
        stretches = _unpack_stretches(buffer, self.length)
        yield _pack_repeats(*stretches.runs(stretches.repeated_windows()))

    def cut_out(self, shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge the duplicate windows of each document in a shard into spans and remove them."""
        data, offsets, doc_ids = _get_shard_documents(shard)
        starts = _unpack_column(duplicates, "places", np.uint32).astype(np.int64)
        order = np.argsort(starts)
        ends = starts + _unpack_column(duplicates, "counts") + self.length - 1
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        is_span_start = changes(doc_idx)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[run_offsets(is_span_start)[1:] - 1]
        doc_idx = doc_idx[is_span_start]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
        kept_offsets = offsets - sizes_to_offsets(ends - starts)[span_offsets]
        spans = pc.make_struct(
            starts - offsets[doc_idx],
            ends - offsets[doc_idx],
            field_names=["start", "end"],
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pack_binary_column(data[keep_mask], kept_offsets),
            }
        )

    def _stretches(self, shard: pa.Table) -> Stretches:
        stretches = Stretches.of_texts(*_get_shard_documents(shard), self.length)
        origins = stretches.origins | shard["shard"][0].as_py() << _LOW_BITS
        return self._bucketed(replace(stretches, origins=origins))

    def _bucketed(self, stretches: Stretches) -> Stretches:
        """Map the high bits of each anchor to a bucket id, and sort by the resulting anchor."""
        high_bits = stretches.anchors >> _LOW_BITS
        low_bits = stretches.anchors & _LOW_MASK
        anchors = (high_bits % self.parts << _LOW_BITS | low_bits).view(np.int64)
        return replace(stretches, anchors=anchors).take(np.argsort(anchors))


def _get_shard_documents(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's bytes, text offsets and doc ids, in an order that is stable across tasks."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return *unpack_binary_column(shard["text"]), shard["doc_id"].to_numpy()


def _count_anchors(stretches: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct anchors, an upper bound on their document counts, and their stretch counts.

    The bound is 1 exactly when the anchor occurs in a single document.
    """
    offsets = run_offsets(changes(stretches.anchors))
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    doc_ids = stretches.doc_ids
    in_other_docs = np.add.reduceat(
        doc_ids != np.repeat(doc_ids[starts], sizes), starts
    )
    return stretches.anchors[starts], np.where(in_other_docs, sizes, 1), sizes


def _lookup_global_counts(anchors: np.ndarray, shared_anchors: pa.Table) -> np.ndarray:
    """Return the global count for each of a shard's sorted anchors, or 0 if no other shard has it."""
    low_bits, offsets = unpack_binary_column(shared_anchors["anchors"], np.uint32)
    shared_keys = (
        np.repeat(shared_anchors["bucket"].to_numpy(), np.diff(offsets)) << _LOW_BITS
        | low_bits
    )
    global_counts = np.zeros(len(anchors), np.int64)
    global_counts[np.searchsorted(anchors, shared_keys)] = _unpack_column(
        shared_anchors, "documents", np.uint32
    )
    return global_counts


def _group_by_high_bits(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted values by their high bits, and return the group keys and offsets."""
    high_bits = sorted_values >> _LOW_BITS
    offsets = run_offsets(changes(high_bits))
    return high_bits[offsets[:-1]], offsets


def _unpack_column(
    table: pa.Table | pa.RecordBatch, name: str, dtype=np.uint8
) -> np.ndarray:
    return unpack_binary_column(table[name], dtype)[0]


def _pack_stretches(stretches: Stretches) -> pa.Table:
    buckets, offsets = _group_by_high_bits(stretches.anchors)
    counts = stretches.counts.astype(np.uint8)
    anchors = stretches.anchors.astype(np.uint32)
    columns = stretches.origins, counts, anchors, stretches.doc_ids
    content_offsets = sizes_to_offsets(stretches.counts + stretches.length - 1)[offsets]
    texts = pack_binary_column(stretches.content(), content_offsets)
    codec = pa.Codec(_CODEC)
    compressed = pa.array(
        [codec.compress(text.as_buffer(), True) for text in texts], pa.binary()
    )
    arrays = [pack_binary_column(column, offsets) for column in columns]
    return pa.table([buckets, *arrays, compressed], schema=_STRETCHES_SCHEMA)


def _unpack_stretches(table: pa.Table, length: int) -> Stretches:
    """Deserialize one bucket's rows into stretches sorted by anchor."""
    counts, row_offsets = unpack_binary_column(table["counts"])
    offsets = sizes_to_offsets(counts.astype(np.int64) + length - 1)
    codec = pa.Codec(_CODEC)
    texts = map(
        codec.decompress, table["content"].to_pylist(), np.diff(offsets[row_offsets])
    )
    stretches = Stretches(
        data=np.frombuffer(b"".join(texts), np.uint8),
        length=length,
        starts=offsets[:-1],
        counts=counts.astype(np.int64),
        anchors=_unpack_column(table, "anchors", np.uint32).astype(np.int64),
        doc_ids=_unpack_column(table, "doc_ids", np.int64),
        origins=_unpack_column(table, "origins", np.int64),
    )
    return stretches.take(np.argsort(stretches.anchors))


def _pack_repeats(origins: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(origins)
    shard_ids, offsets = _group_by_high_bits(origins[order])
    columns = origins[order].astype(np.uint32), counts[order].astype(np.uint8)
    arrays = [pack_binary_column(column, offsets) for column in columns]
    return pa.record_batch([shard_ids, *arrays], schema=_REPEATS_SCHEMA)

"""Exact token counting with a two-tier map-side lookup.

The first tier is a compact hash table of token counts for frequent pre-tokens, broadcast to all
executors. Misses are encoded through the worker's local cache. Pre-tokens are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from runledger.llm.arrays import WORD_BYTES, unpack_binary_column, sizes_to_offsets
from runledger.llm.corpus import select_text_bytes
from runledger.llm.encoding import TOKEN_ID_DTYPE, Encoder, Vocabulary, encoder_for
from runledger.llm.piece_cache import build_cache_keys, get_slot_indices
from runledger.llm.workers import Batches, map_batches, map_texts, chunk_text_batches

_KEY_WIDTH_WORDS = 2
MAX_KEY_BYTES = _KEY_WIDTH_WORDS * WORD_BYTES - 1
_NUM_COUNT_TASKS = 8


@dataclass(frozen=True)
class LengthTable:
    """Hash table of token counts for pre-tokens of up to 15 bytes, using 17 bytes per slot.

    Each slot stores the full pre-token, so a hash collision cannot cause a false hit.
    """

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(
        cls, pretokens: pa.Array, lengths: np.ndarray, num_slots: int
    ) -> "LengthTable":
        """Build a table from pre-tokens in descending frequency, keeping the first on collision."""
        keys, fits_in_key = build_cache_keys(pretokens, _KEY_WIDTH_WORDS)
        used_slots, first_idx = np.unique(
            get_slot_indices(keys, num_slots), return_index=True
        )
        table = cls(
            np.zeros((num_slots, _KEY_WIDTH_WORDS), np.uint64),
            np.zeros(num_slots, np.uint8),
        )
        table.keys[used_slots], table.lengths[used_slots] = (
            keys.T[first_idx],
            (lengths * fits_in_key)[first_idx],
        )
        return table

    def lookup(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 on a miss."""
        keys, _ = build_cache_keys(pretokens, _KEY_WIDTH_WORDS)
        slots = get_slot_indices(keys, len(self.lengths))
        is_hit = (self.keys.take(slots, axis=0).T == keys).all(axis=0)
        return (self.lengths[slots] * is_hit).astype(np.int64)


def _get_encoded_lengths(encoder: Encoder, pretokens: pa.Array) -> np.ndarray:
    _, offsets = unpack_binary_column(
        encoder.encode_pretokens(pretokens), TOKEN_ID_DTYPE
    )
    return np.diff(offsets)


def _get_most_frequent(counts: pa.Table, keys: list[str], limit: int) -> pa.Table:
    totals = counts.group_by(keys, use_threads=False).aggregate([("counts", "sum")])
    totals = totals.rename_columns({"counts_sum": "counts"})
    return totals.sort_by([("counts", "descending")]).slice(0, limit)


def build_length_table(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sample_size: int = 10_000,
    num_slots: int = 1 << 18,
) -> LengthTable:
    """Build the first-tier table from about `sample_size` documents. It is reusable on any corpus.

    The sample affects only which tier resolves a pre-token, never the resulting count.
    """
    texts_df = select_text_bytes(docs).select("text")
    sample_df = texts_df.sample(
        min(1.0, sample_size / max(texts_df.count(), 1)), seed=0
    )
    max_entries = num_slots // 2

    def count_pretokens(batches: Batches) -> Batches:
        encoder, top_counts = encoder_for(vocabulary), []
        for chunk in chunk_text_batches(batches):
            pretokens, _ = encoder.pretokens(chunk["text"])
            counts = pa.Table.from_struct_array(pretokens.value_counts())
            cacheable = counts.filter(
                pc.less_equal(pc.binary_length(counts["values"]), MAX_KEY_BYTES)
            )
            top_counts = [
                _get_most_frequent(
                    pa.concat_tables([*top_counts, cacheable]), ["values"], max_entries
                )
            ]
        for batch in (batch for table in top_counts for batch in table.to_batches()):
            yield batch.append_column(
                "length", _get_encoded_lengths(encoder, batch["values"])
            )

    schema = "values binary, counts long, length long"
    top_pretokens = map_batches(
        sample_df.repartition(_NUM_COUNT_TASKS), count_pretokens, schema
    ).toArrow()
    top_pretokens = _get_most_frequent(top_pretokens, ["values", "length"], max_entries)
    return LengthTable.build(
        top_pretokens["values"], top_pretokens["length"].to_numpy(), num_slots
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, length_table: LengthTable | None = None
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for the full text of each row.

    No tokens are added, and special-token strings are counted as in the tokenizer's library.
    A null or empty text has 0 bytes and 0 tokens. Rows are not deduplicated.
    """
    length_table = length_table or build_length_table(docs, vocabulary)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(length_table)

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        encoder = encoder_for(vocabulary)
        pretokens, offsets = encoder.pretokens(chunk["text"])
        lengths = broadcast_table.value.lookup(pretokens)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = _get_encoded_lengths(encoder, pretokens.take(misses))
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
            "n_tokens": np.diff(sizes_to_offsets(lengths)[offsets]),
        }

    return map_texts(
        select_text_bytes(docs), count_chunk, "doc_id long, n_bytes long, n_tokens long"
    )

"""Detect benchmark items in documents, even when their numbers, units or names were changed.

Items and documents are converted to templates (see `templates`), whose token windows are joined on
their hashes. A Bloom filter of the item windows prefilters document windows before the join.
Matches between an item and a document at the same relative offset form an alignment. Its
placeholders count only if their values map one to one: a question about Ann and Ann does not match
one about Bob and Eve.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.corpus import select_text_bytes, anti_join_docs
from runledger.llm.templates import iter_template_windows, tokenize
from runledger.llm.workers import (
    MAX_CHUNK_BYTES,
    Batches,
    map_batches,
    chunk_text_batches,
)
from runledger.operators.joins import lookup
from runledger.sources.scratch import ScratchScope, materialize

# Cap the Bloom filter at 2**21 words (16 MB). Overfilling it only raises the false positive rate.
_MAX_BLOOM_INDEX_BITS = 21
# The high bits of a hash select a word, and these shifts select three bits within that word.
_BLOOM_BIT_SHIFTS = (24, 30, 36)


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 5,
    min_consistency: float = 0.9,
) -> DataFrame:
    """Return (doc_id, item_id, matched_tokens, item_tokens, verbatim) for each document-item match.

    An item in `benchmark` (item_id, text) matches a document if matching windows of `window` tokens
    cover `min_tokens` of its tokens, or half of them if that is fewer. An item shorter than
    `window` must match in full. At least half of a window's tokens must be non-placeholders. An
    alignment is consistent if each side has at least `min_consistency` times as many distinct
    values as there are distinct value pairs. `verbatim` is true if the match did not rely on any
    substituted value.

    Items with fewer than `min_item_tokens` tokens, including null and empty ones, are too common to
    indicate contamination and never match. Items are deduplicated by text, keeping the smallest
    item_id.
    """
    with ScratchScope() as scope:
        items = (
            select_text_bytes(benchmark, "item_id")
            .groupBy("text")
            .agg(F.min("item_id").alias("item_id"))
        )
        item_windows = materialize(
            _build_benchmark_windows(items, window, min_item_tokens)
        )
        width_counts = dict(
            item_windows.groupBy(F.size("item_values")).count().collect()
        )
        bloom = _build_bloom_filter(item_windows, sum(width_counts.values()))
        bloom_bc = docs.sparkSession.sparkContext.broadcast(bloom)
        doc_windows = _extract_windows(
            select_text_bytes(docs),
            "doc",
            sorted(width_counts),
            lambda hashes: _probe_bloom_filter(bloom_bc.value, hashes),
        )

        matches = lookup(doc_windows, item_windows, ["template"])
        leaks = _compute_coverage(_aggregate_alignments(matches), min_consistency)
        threshold = F.least(F.lit(min_tokens), F.col("item_tokens") / 2)
        return scope.keep(leaks.where(F.col("matched_tokens") >= threshold))


def score_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (doc_id, contaminated, n_items, coverage) for each row, using `find_benchmark_leaks`.

    `coverage` is the largest fraction of any one item's tokens found in the document, or 0 if no
    item matches. Null or empty text is never contaminated, nor is any text if the benchmark is
    empty. Rows with the same doc_id get the same result.
    """
    leak_stats = (
        find_benchmark_leaks(docs, benchmark)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("items"),
            F.expr("max(matched_tokens / item_tokens) AS share"),
        )
    )
    return (
        select_text_bytes(docs)
        .join(leak_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "ifnull(items, 0) AS n_items",
            "ifnull(share, 0) AS coverage",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents flagged by `find_benchmark_leaks`, preserving all columns."""
    return anti_join_docs(docs, find_benchmark_leaks(docs, benchmark))


def _build_benchmark_windows(
    items: DataFrame, window: int, min_item_tokens: int
) -> DataFrame:
    windows = _extract_windows(
        items, "item", range(min(min_item_tokens, window), window + 1)
    )
    width = F.size("item_values")
    num_placeholders = F.size(F.array_compact("item_values"))
    is_widest = width == F.least("item_tokens", F.lit(window))
    return windows.where(
        is_widest
        & (F.col("item_tokens") >= min_item_tokens)
        & (2 * num_placeholders <= width)
    )


def _extract_windows(
    df: DataFrame,
    prefix: str,
    widths: Sequence[int],
    select_indices: Callable[[np.ndarray], np.ndarray] = lambda hashes: np.arange(
        len(hashes)
    ),
) -> DataFrame:
    """Return the selected `iter_template_windows` of each text, in columns named with `prefix`."""
    columns = [
        "template",
        *(f"{prefix}_{name}" for name in ("id", "tokens", "place", "values")),
    ]

    def generate_windows(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches, MAX_CHUNK_BYTES // 4):
            tokens = tokenize(chunk["text"])
            for hashes, row_indices, positions, values in iter_template_windows(
                tokens, widths, select_indices
            ):
                ids = chunk[f"{prefix}_id"].take(row_indices)
                token_counts = np.diff(tokens.offsets)[row_indices]
                yield pa.record_batch(
                    [hashes, ids, token_counts, positions, values], names=columns
                )

    schema = (
        ", ".join(f"{name} long" for name in columns[:-1])
        + f", {columns[-1]} array<long>"
    )
    return map_batches(df, generate_windows, schema)


def _build_bloom_filter(item_windows: DataFrame, num_windows: int) -> np.ndarray:
    index_bits = min(max(num_windows.bit_length(), 10), _MAX_BLOOM_INDEX_BITS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(template, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    grouped_by_word = item_windows.groupBy(
        F.shiftrightunsigned("template", 64 - index_bits)
    )
    word_indices, masks = (
        grouped_by_word.agg(F.bit_or(F.expr(mask_expr))).toArrow().columns
    )
    bloom = np.zeros(1 << index_bits, np.uint64)
    bloom[word_indices.to_numpy()] = masks.to_numpy().view(np.uint64)
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    words = bloom.take((hashes >> (65 - len(bloom).bit_length())).view(np.int64))
    indices = np.arange(len(hashes))
    for shift in _BLOOM_BIT_SHIFTS:
        hits = np.flatnonzero((words >> (hashes >> shift & 63) & 1).astype(bool))
        indices = indices[hits]
        words = words[hits]
        hashes = hashes[hits]
    return indices


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Collect covered item positions and placeholder value pairs per document, item and offset.

    An alignment has at most one match per item window, which bounds the collected arrays.
    """

    def collect_distinct(array_expr: str) -> str:
        return f"array_distinct(flatten(collect_list({array_expr})))"

    positions = "sequence(item_place, item_place + size(item_values) - 1)"
    pairs = "arrays_zip(array_compact(item_values), array_compact(doc_values))"
    offset = F.col("doc_place") - F.col("item_place")
    return matches.groupBy("doc_id", "item_id", "item_tokens", offset).agg(
        F.expr(collect_distinct(positions)).alias("places"),
        F.expr(collect_distinct(f"if(size({pairs}) = 0, {positions}, NULL)")).alias(
            "verbatim_places"
        ),
        F.expr(collect_distinct(pairs))
        .cast("array<struct<item: long, doc: long>>")
        .alias("pairs"),
    )


def _compute_coverage(alignments: DataFrame, min_consistency: float) -> DataFrame:
    num_distinct = F.least(
        *(F.size(F.array_distinct(side)) for side in ("pairs.item", "pairs.doc"))
    )
    is_consistent = num_distinct >= min_consistency * F.size("pairs")
    valid_positions = F.when(is_consistent, F.col("places")).otherwise(
        F.col("verbatim_places")
    )
    key_cols = ["doc_id", "item_id", "item_tokens"]
    positions_df = alignments.select(
        *key_cols, "verbatim_places", F.explode(valid_positions).alias("place")
    )
    positions_df = positions_df.groupBy(*key_cols, "place").agg(
        F.expr("bool_or(array_contains(verbatim_places, place)) AS verbatim")
    )
    return (
        positions_df.groupBy(*key_cols)
        .agg(
            F.count("*").alias("matched_tokens"),
            F.bool_and("verbatim").alias("verbatim"),
        )
        .select("doc_id", "item_id", "matched_tokens", "item_tokens", "verbatim")
    )

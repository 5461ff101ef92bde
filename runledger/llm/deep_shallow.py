"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders the suffixes by their first few bytes. It is fast on short prefixes but
slow on long common ones, so each group that is still tied is sorted with a blind trie. A blind trie
stores only the positions where its strings differ, and costs one full comparison per suffix. Both
phases process all groups in lockstep, so each step takes only a few array operations.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from runledger.llm.arrays import (
    WORD_BYTES,
    changes,
    sizes_to_offsets,
    ranges,
    run_offsets,
)

SHALLOW_DEPTH = 2 * WORD_BYTES

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


class SuffixArray(NamedTuple):
    """`order` holds the sorted suffix indices; `is_new` marks the start of each run of equal ones."""

    order: np.ndarray
    is_new: np.ndarray


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> SuffixArray:
    """Sort the suffixes in each bucket by their first `depth` bytes, which must be in bounds."""
    shallow_depth = min(SHALLOW_DEPTH, (depth - 1) // WORD_BYTES * WORD_BYTES)
    order, is_new = _multikey_quicksort(data, starts, bucket_offsets, shallow_depth)

    offsets = run_offsets(is_new)
    sizes = np.diff(offsets)
    tied = ranges(offsets[:-1][sizes > 1], sizes[sizes > 1])
    if len(tied):
        tails = sliding_window_view(data, depth - shallow_depth)[
            starts[order[tied]] + shallow_depth
        ]
        ranks = _BlindTries(tails, sizes[sizes > 1]).ranks()
        by_rank = np.argsort(ranks, kind="stable")
        order[tied], is_new[tied] = order[tied[by_rank]], changes(ranks[by_rank])
    return SuffixArray(order, is_new)


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> SuffixArray:
    """Three-way partition each group on a pivot word; only the equal partition advances a word."""
    words = np.ndarray(max(len(data) - WORD_BYTES + 1, 0), ">u8", data, strides=(1,))
    order = np.arange(len(starts))
    is_new = np.zeros(len(starts), bool)
    group_starts = bucket_offsets[:-1]
    sizes = np.diff(bucket_offsets)
    prefix_lengths = np.zeros_like(sizes)
    rng = np.random.default_rng(0)
    while True:
        is_new[group_starts[sizes > 0]] = True
        is_active = (sizes > 1) & (prefix_lengths < depth)
        group_starts = group_starts[is_active]
        sizes = sizes[is_active]
        prefix_lengths = prefix_lengths[is_active]
        if not len(sizes):
            return SuffixArray(order, is_new)

        positions = ranges(group_starts, sizes)
        suffix_ids = order[positions]
        keys = words[starts[suffix_ids] + np.repeat(prefix_lengths, sizes)].astype(
            np.uint64
        )
        pivots = np.repeat(
            keys[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        num_partitions = 3 * len(sizes)
        partition_ids = np.repeat(
            np.arange(0, num_partitions, 3, np.min_scalar_type(num_partitions)), sizes
        )
        partition_ids += keys >= pivots
        partition_ids += keys > pivots
        order[positions] = suffix_ids[np.argsort(partition_ids, kind="stable")]

        sizes = np.bincount(partition_ids, minlength=num_partitions)
        group_starts = positions.take(sizes_to_offsets(sizes)[:-1], mode="clip")
        prefix_lengths = (prefix_lengths[:, None] + (0, WORD_BYTES, 0)).ravel()


class _BlindTries:
    """One binary blind trie per group of consecutive rows in a byte matrix.

    Each slot holds either ~row for a leaf, or the index of the first of an internal node's two
    child slots. The roots occupy the first slots. An internal node stores only the index of the bit
    at which its subtrees differ.
    """

    def __init__(self, strings: np.ndarray, group_sizes: np.ndarray):
        num_groups = len(group_sizes)
        num_rows = len(strings)
        self._strings = strings
        self._group_starts = sizes_to_offsets(group_sizes)[:-1]
        self._root = np.repeat(np.arange(num_groups), group_sizes)
        self._slots = np.empty(num_groups + 2 * num_rows, np.int64)
        self._slots[:num_groups], self._used = ~self._group_starts, num_groups
        self._branch_bit = np.empty_like(self._slots)
        self._leaf = np.arange(num_rows)
        pending = np.delete(self._leaf, self._group_starts)
        while len(pending):
            pending = self._insert(pending)

    def _bit(self, rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._strings[rows, bits >> 3] >> (7 - (bits & 7)) & 1

    def _descend(self, rows: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Follow each row's bits to a leaf, or to a node that branches at or after its stop bit."""
        slots = self._root[rows]
        active = np.arange(len(rows))
        while len(active):
            nodes = self._slots[slots[active]]
            can_descend = (nodes >= 0) & (self._branch_bit[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = nodes + self._bit(rows[active], self._branch_bit[nodes])
        return slots

    def _insert(self, rows: np.ndarray) -> np.ndarray:
        """Insert at most one new leaf per slot, and return the conflicting rows to retry."""
        leaves = ~self._slots[
            self._descend(rows, np.full(len(rows), 8 * self._strings.shape[1]))
        ]
        self._leaf[rows] = leaves
        diff = self._strings.take(rows, axis=0) ^ self._strings.take(leaves, axis=0)
        byte_index = (diff != 0).argmax(axis=1)
        first_diff = diff[np.arange(len(rows)), byte_index]
        mismatches = np.flatnonzero(first_diff)
        rows = rows[mismatches]
        bits = 8 * byte_index[mismatches] + _LEADING_ZEROS[first_diff[mismatches]]

        slots, first_indices = np.unique(self._descend(rows, bits), return_index=True)
        new_rows = rows[first_indices]
        bits = bits[first_indices]
        nodes = self._used + 2 * np.arange(len(new_rows))
        side = self._bit(new_rows, bits)
        self._slots[nodes + side], self._slots[nodes + 1 - side] = (
            ~new_rows,
            self._slots[slots],
        )
        self._slots[slots], self._branch_bit[nodes], self._leaf[new_rows] = (
            nodes,
            bits,
            new_rows,
        )
        self._used += 2 * len(new_rows)
        return np.delete(rows, first_indices)

    def ranks(self) -> np.ndarray:
        """Return each row's rank: the number of rows in earlier groups or left of its leaf."""
        slots = self._slots[: self._used]
        levels = []
        level = np.arange(len(self._group_starts))
        while len(level := level[slots[level] >= 0]):
            levels.append(level)
            level = np.concatenate([slots[level], slots[level] + 1])

        is_leaf = slots < 0
        subtree_sizes = np.empty_like(slots)
        start_ranks = np.empty_like(slots)
        subtree_sizes[is_leaf] = np.bincount(self._leaf)[~slots[is_leaf]]
        for level in reversed(levels):
            subtree_sizes[level] = (
                subtree_sizes[slots[level]] + subtree_sizes[slots[level] + 1]
            )
        start_ranks[: len(self._group_starts)] = self._group_starts
        for level in levels:
            start_ranks[slots[level]] = start_ranks[level]
            start_ranks[slots[level] + 1] = (
                start_ranks[level] + subtree_sizes[slots[level]]
            )
        ranks = np.empty_like(self._leaf)
        ranks[~slots[is_leaf]] = start_ranks[is_leaf]
        return ranks[self._leaf]

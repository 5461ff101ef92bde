"""Group consecutive byte windows of a text into stretches that share an anchor (minimizer).

A window is the `length` bytes starting at a given position. Its anchor is the minimum hash over its
substrings of about half that length. Identical windows have the same anchor regardless of position,
and adjacent windows usually do too, so a stretch of n windows needs only n + length - 1 bytes.
"""

from dataclasses import dataclass, replace
from itertools import pairwise, starmap

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from runledger.llm.arrays import (
    WORD_BYTES,
    changes,
    mask_low_bytes,
    hash_windows,
    mix64,
    sizes_to_offsets,
    ranges,
    run_offsets,
    iter_chunk_slices,
    sliding_uint64_words,
)
from runledger.llm.deep_shallow import sort_suffixes

MAX_WINDOWS = 32

_BYTES_PER_BATCH = 1 << 15
_SUFFIXES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Stretches:
    """Stretches of `counts` windows at `starts` in `data`, with source positions in `origins`."""

    data: np.ndarray
    length: int
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    doc_ids: np.ndarray
    origins: np.ndarray

    @classmethod
    def of_texts(
        cls, data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
    ) -> "Stretches":
        """Build stretches from all windows within a single text, with `origins` set to `starts`."""
        starts, anchors = _find_anchor_changes(data, offsets, length)
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[text_idx + 1] - length + 1
        )
        stretches = cls(
            data, length, starts, ends - starts, anchors, doc_ids[text_idx], starts
        )
        return stretches.take(ends > starts).cut(MAX_WINDOWS)

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, indexer: np.ndarray | slice) -> "Stretches":
        """Select stretches by boolean mask, slice or index array."""
        columns = self.starts, self.counts, self.anchors, self.doc_ids, self.origins
        return Stretches(
            self.data, self.length, *(column[indexer] for column in columns)
        )

    def cut(self, max_windows: int) -> "Stretches":
        """Split the stretches so that each has at most `max_windows` windows."""
        num_splits = -(-self.counts // max_windows)
        expanded = self.take(np.repeat(np.arange(len(self)), num_splits))
        shifts = max_windows * ranges(0, num_splits)
        counts = np.minimum(expanded.counts - shifts, max_windows)
        starts = expanded.starts + shifts
        origins = expanded.origins + shifts
        return replace(expanded, starts=starts, counts=counts, origins=origins)

    def content(self) -> np.ndarray:
        """Return the concatenated bytes of all stretches."""
        max_bytes = MAX_WINDOWS + self.length - 1
        rows = sliding_window_view(
            np.append(self.data, np.zeros(max_bytes, np.uint8)), max_bytes
        )
        is_used = (
            np.arange(max_bytes) < np.arange(MAX_WINDOWS + 1)[:, None] + self.length - 1
        )
        return rows[self.starts][is_used[self.counts]]

    def window_hashes(self) -> np.ndarray:
        """Hash the first window of each stretch."""
        words = sliding_uint64_words(self.data)
        hashes = np.zeros(len(self), np.uint64)
        for offset in range(0, self.length, WORD_BYTES):
            hashes = mix64(
                hashes
                + mask_low_bytes(words[self.starts + offset], self.length - offset)
            )
        return hashes

    def repeated_windows(self) -> np.ndarray:
        """Return a mask of the windows that also occur in a document with a smaller id.

        The stretches must be sorted by anchor. Each anchor is one bucket of the suffix array.
        """
        bucket_starts = run_offsets(changes(self.anchors))
        bucket_offsets = sizes_to_offsets(self.counts)[bucket_starts]
        duplicate_masks = [np.zeros(0, bool)]
        for buckets in iter_chunk_slices(bucket_offsets, _SUFFIXES_PER_BATCH):
            batch = self.take(
                slice(bucket_starts[buckets.start], bucket_starts[buckets.stop])
            )
            starts = ranges(batch.starts, batch.counts)
            doc_ids = np.repeat(batch.doc_ids, batch.counts)
            if len(starts) <= _SUFFIXES_PER_BATCH:
                offsets = bucket_offsets[buckets.start : buckets.stop + 1]
                class_ids, _, min_doc_ids = self._classes(
                    starts, doc_ids, offsets - offsets[0]
                )
                duplicate_masks.append(doc_ids > min_doc_ids[class_ids])
            else:
                duplicate_masks.append(
                    doc_ids > self._first_docs_of_large_bucket(starts, doc_ids)
                )
        return np.concatenate(duplicate_masks)

    def _classes(
        self, starts: np.ndarray, doc_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple:
        """Group identical windows into equivalence classes.

        Returns each window's class id, and each class's representative start and minimum doc id.
        """
        order, is_class_start = sort_suffixes(self.data, starts, offsets, self.length)
        class_ids = np.empty_like(order)
        class_starts = np.flatnonzero(is_class_start)
        class_ids[order] = np.cumsum(is_class_start) - 1
        return (
            class_ids,
            starts[order[class_starts]],
            np.minimum.reduceat(doc_ids[order], class_starts),
        )

    def _first_docs_of_large_bucket(
        self, starts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the minimum doc id of each window's class in an oversized bucket.

        Sorts the bucket in chunks, then merges using one representative per class per chunk.
        """
        bounds = [*range(0, len(starts), _SUFFIXES_PER_BATCH), len(starts)]
        chunks = (
            (starts[a:b], doc_ids[a:b], np.array([0, b - a]))
            for a, b in pairwise(bounds)
        )
        class_ids, representatives, chunk_min_doc_ids = zip(
            *starmap(self._classes, chunks)
        )
        class_offsets = sizes_to_offsets([len(chunk) for chunk in representatives])
        merged_ids, _, min_doc_ids = self._classes(
            np.concatenate(representatives),
            np.concatenate(chunk_min_doc_ids),
            class_offsets[[0, -1]],
        )
        return np.concatenate(
            [
                min_doc_ids[merged_ids[ids + offset]]
                for ids, offset in zip(class_ids, class_offsets)
            ]
        )

    def runs(self, is_marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the origin and window count of each run of marked windows within a stretch."""
        offsets = sizes_to_offsets(self.counts)
        is_start = changes(is_marked)
        is_start[offsets[:-1]] = True
        bounds = run_offsets(is_start)
        run_starts = bounds[:-1][is_marked[bounds[:-1]]]
        counts = np.diff(bounds)[is_marked[bounds[:-1]]]
        stretch_idx = np.searchsorted(offsets, run_starts, "right") - 1
        return self.origins[stretch_idx] + run_starts - offsets[stretch_idx], counts

    def any_window(self, is_marked: np.ndarray) -> np.ndarray:
        """Return a mask of the stretches with at least one marked window."""
        return np.logical_or.reduceat(is_marked, sizes_to_offsets(self.counts)[:-1])


def _find_anchor_changes(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the positions where a text starts or the anchor may change, and their anchors."""
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(data) - length + 1, _BYTES_PER_BATCH):
        min_hashes = _compute_window_anchors(
            data[batch_start : batch_start + _BYTES_PER_BATCH + length - 1], length
        )
        is_start = changes(min_hashes)
        text_starts = offsets[
            slice(
                *np.searchsorted(offsets, [batch_start, batch_start + len(min_hashes)])
            )
        ]
        is_start[text_starts - batch_start] = True
        starts.append(batch_start + np.flatnonzero(is_start))
        anchors.append(mix64(min_hashes[starts[-1] - batch_start]))
    return np.concatenate(starts), np.concatenate(anchors)


def _compute_window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    num_words = max(length // 2 // WORD_BYTES, 1)
    substring_bytes = min(num_words * WORD_BYTES, length)
    hashes = mix64(
        mask_low_bytes(sliding_uint64_words(data)[: len(data)], substring_bytes)
    )
    min_hashes = hash_windows(hashes, num_words, WORD_BYTES)[
        : len(data) - substring_bytes + 1
    ]
    span = 1
    target_span = length - substring_bytes + 1
    while span < target_span:
        step = min(span, target_span - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes

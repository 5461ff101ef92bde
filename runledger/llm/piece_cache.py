"""Per-worker cache of results computed for short pieces of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from runledger.llm.arrays import (
    WORD_BYTES,
    pack_binary_column,
    mask_low_bytes,
    unpack_binary_column,
    mix64,
    sizes_to_offsets,
    ranges,
    sliding_uint64_words,
)

_KEY_WIDTH_WORDS = 3


def build_cache_keys(pieces: pa.Array, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode each piece's bytes and length as a key of `num_words` 64-bit words.

    Returns the keys, one column per piece, and a mask of the pieces that fit in a key. The key of
    a piece that fits never collides with that of a different piece and is never all zeros.
    """
    data, offsets = unpack_binary_column(pieces)
    words = sliding_uint64_words(data, num_words)
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    byte_offsets = range(0, num_words * WORD_BYTES, WORD_BYTES)
    keys = np.stack(
        [
            mask_low_bytes(words[starts + offset], sizes - offset)
            for offset in byte_offsets
        ]
    )
    keys[-1] = keys[-1] << 8 | (np.minimum(sizes, num_words * WORD_BYTES) + 1).astype(
        np.uint64
    )
    return keys, sizes < num_words * WORD_BYTES


def get_slot_indices(keys: np.ndarray, slots: int) -> np.ndarray:
    """Return each key's index in a hash table with `slots` entries."""
    hashes = mix64(keys[0])
    for word in keys[1:]:
        hashes = mix64(hashes + word)
    return (hashes % np.uint64(slots)).astype(np.int64)


class PieceCache:
    """Memoizes an expensive element-wise function from one binary column to another.

    The cache has a fixed size: a direct-mapped table of `slots` keys, where a collision evicts the
    older entry, and a result buffer that is cleared when full. Pieces over 23 bytes are not cached.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        slots: int = 1 << 21,
        result_bytes: int = 48 << 20,
    ):
        self._compute = compute
        self._keys = np.zeros((slots, _KEY_WIDTH_WORDS), np.uint64)
        self._spans = np.zeros((slots, 2), np.int32)
        self._results = np.zeros(result_bytes, np.uint8)
        self._used = 0

    def __call__(self, pieces: pa.Array) -> pa.Array:
        """Return the result for each piece, computing only the cache misses."""
        encoded = pieces.dictionary_encode()
        keys, is_cacheable = build_cache_keys(encoded.dictionary, _KEY_WIDTH_WORDS)
        slots = get_slot_indices(keys, len(self._keys))
        is_hit = (self._keys.take(slots, axis=0).T == keys).all(axis=0)

        starts, sizes = self._spans.take(slots[is_hit], axis=0).T
        cached = pack_binary_column(
            self._results[ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
        computed = self._compute(encoded.dictionary.filter(~is_hit))
        should_cache = is_cacheable & ~is_hit
        self._remember(
            keys[:, should_cache],
            slots[should_cache],
            computed.filter(is_cacheable[~is_hit]),
        )

        result_indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached, computed]).take(
            result_indices[encoded.indices.to_numpy()]
        )

    def _remember(self, keys: np.ndarray, slots: np.ndarray, results: pa.Array) -> None:
        slots, first_indices = np.unique(slots, return_index=True)
        data, offsets = unpack_binary_column(results.take(first_indices))
        if len(data) > len(self._results):
            return
        if self._used + len(data) > len(self._results):
            self._keys[:], self._used = 0, 0
        self._keys[slots] = keys.T[first_indices]
        self._spans[slots] = np.column_stack(
            [self._used + offsets[:-1], np.diff(offsets)]
        )
        self._results[self._used : self._used + len(data)] = data
        self._used += len(data)

"""NumPy helpers for variable-length sequences in Arrow's layout: flat values plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BYTES = 8

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(WORD_BYTES + 1)], np.uint64
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from its predecessor."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a boolean mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def iter_chunk_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of sequences totaling at most `max_elements`; a longer one gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, ...]:
    """Return the flat values and offsets of a binary column of packed `dtype` arrays."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(column) + 1, WORD_BYTES * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence into one binary value. Inverse of `unpack_binary_column`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64_words(data: np.ndarray, padding_words: int = 1) -> np.ndarray:
    """Return the little-endian 64-bit word at each byte offset, including trailing zero padding."""
    padded = np.concatenate(
        [data, np.zeros((padding_words + 1) * WORD_BYTES, np.uint8)]
    )
    return np.ndarray(len(padded) - WORD_BYTES, "<u8", padded, strides=(1,))


def mask_low_bytes(words: np.ndarray, byte_counts: np.ndarray | int) -> np.ndarray:
    """Keep the lowest `byte_counts` bytes of each word and zero the rest."""
    return words & _LOW_BYTE_MASKS.take(byte_counts, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    words = sliding_uint64_words(data)
    hashes = mix64(
        mask_low_bytes(words[starts], sizes)
        + sizes.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(sizes > WORD_BYTES)
    tail_counts = (sizes[long_spans] - 1) // WORD_BYTES
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = WORD_BYTES * ranges(1, tail_counts)
    tail_words = mask_low_bytes(
        words[starts[span_ids] + byte_offsets], sizes[span_ids] - byte_offsets
    )
    tail_words = mix64(tail_words - byte_offsets.astype(np.uint64) * _GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(
        tail_words, sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Compute one hash for each full sliding window of `width` hashes spaced `step` apart."""
    num_windows = max(len(hashes) - (width - 1) * step, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(step, width * step, step):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[shift : shift + num_windows]
    return combined

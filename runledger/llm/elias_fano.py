"""Elias-Fano encoding of non-decreasing integers, with random access.

The low bits of each value are stored in a packed array. The high bits h are unary-coded by setting
bit h + i for the i-th value. This takes about 2 + log2(mean gap) bits per value. The i-th value is
retrieved with a select query, which locates the i-th set bit using a small rank directory.
"""

import struct
from dataclasses import dataclass

import numpy as np

from runledger.llm.arrays import sizes_to_offsets

_HEADER_STRUCT = struct.Struct("<IIB")
_BLOCK_BYTES = 32

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNT = _BYTE_TO_BITS.sum(axis=1, dtype=np.int16)
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing uint64 sequence. `directory` counts the set bits before each block."""

    count: int
    low_width: int
    directory: np.ndarray
    high_blocks: np.ndarray
    low_bits: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing array of values."""
        values, count = np.asarray(values, "<u8"), len(values)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must not descend")
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(count, 8),
            axis=1,
            count=low_width,
            bitorder="little",
        )
        num_blocks = ((max_value >> low_width) + count) // (8 * _BLOCK_BYTES) + 1
        unary = np.zeros((num_blocks, 8 * _BLOCK_BYTES), bool)
        unary.ravel()[(values >> low_width).astype(np.int64) + np.arange(count)] = True
        return cls(
            count,
            low_width,
            sizes_to_offsets(unary.sum(axis=1))[:-1].astype("<u4"),
            np.packbits(unary, axis=1, bitorder="little"),
            np.packbits(low_bits, bitorder="little"),
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header followed by the directory, the high bits and the low bits."""
        header = _HEADER_STRUCT.pack(self.count, len(self.directory), self.low_width)
        parts = (self.directory, self.high_blocks, self.low_bits)
        return header + b"".join(part.tobytes() for part in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of `to_bytes` without decoding any values."""
        count, num_blocks, low_width = _HEADER_STRUCT.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER_STRUCT.size)
        directory, high, low = np.split(
            body, [4 * num_blocks, (4 + _BLOCK_BYTES) * num_blocks]
        )
        return cls(
            count, low_width, directory.view("<u4"), high.reshape(num_blocks, -1), low
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.take(np.array([index]))[0])

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"there are only {self.count} values")
        values = (self._select(indices) - indices).astype(np.uint64) << self.low_width
        for bit in range(self.low_width):
            positions = indices * self.low_width + bit
            values |= (
                _BYTE_TO_BITS[self.low_bits[positions >> 3], positions & 7].astype(
                    np.uint64
                )
                << bit
            )
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank."""
        block_index = np.searchsorted(self.directory, ranks.astype("<u4"), "right") - 1
        ranks = ranks - self.directory[block_index]
        blocks = self.high_blocks[block_index]
        cum_popcount = np.cumsum(_BYTE_POPCOUNT[blocks], axis=1, dtype=np.int16)
        byte_index = (cum_popcount <= ranks[:, None]).sum(axis=1)
        byte_coords = np.arange(len(ranks)), byte_index
        rank_in_byte = (
            ranks - cum_popcount[byte_coords] + _BYTE_POPCOUNT[blocks[byte_coords]]
        )
        return (
            8 * (block_index * _BLOCK_BYTES + byte_index)
            + _SELECT_IN_BYTE[blocks[byte_coords], rank_in_byte]
        )

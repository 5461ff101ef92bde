"""Binary file format for a shard of token ids. All numbers are little-endian.

token ids    all documents concatenated, 16 or 32 bits per token; can be memory-mapped
boundaries   Elias-Fano: the start offset of each document, plus the end offset of the last
doc ids      Elias-Fano: each doc id minus the first doc id
footer       the three section sizes in bytes, first doc id, bytes per token, magic bytes
"""

import struct
from bisect import bisect_left
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from runledger.llm.arrays import sizes_to_offsets
from runledger.llm.elias_fano import EliasFano

_MAGIC_BYTES = b"TOKENS1"
_FOOTER = struct.Struct(f"<QQQqB{len(_MAGIC_BYTES)}s")


class EncodedDocuments(NamedTuple):
    """Doc ids, token counts and concatenated token ids of documents sorted by ascending id."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    token_ids: np.ndarray


def write_shard(
    file: pa.NativeFile, chunks: Iterable[EncodedDocuments], bytes_per_token: int
) -> dict[str, int]:
    """Stream documents to a file and return shard statistics. Requires at least one document."""
    doc_ids, sizes = [], []
    for chunk in chunks:
        file.write(chunk.token_ids.astype(f"<u{bytes_per_token}"))
        doc_ids.append(chunk.doc_ids.copy())
        sizes.append(chunk.sizes)
    doc_ids = np.concatenate(doc_ids)
    offsets = sizes_to_offsets(np.concatenate(sizes))
    boundaries = EliasFano.encode(offsets).to_bytes()
    relative_ids = EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes()
    section_sizes = offsets[-1] * bytes_per_token, len(boundaries), len(relative_ids)
    file.write(
        boundaries
        + relative_ids
        + _FOOTER.pack(*section_sizes, doc_ids[0], bytes_per_token, _MAGIC_BYTES)
    )
    return {
        "first_doc_id": int(doc_ids[0]),
        "last_doc_id": int(doc_ids[-1]),
        "n_docs": len(doc_ids),
        "n_tokens": int(offsets[-1]),
    }


class TokenShardReader:
    """Read documents from an open shard, keeping only the two Elias-Fano indexes in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC_BYTES):
            raise ValueError("this is not a complete token file")
        (
            tokens_size,
            boundaries_size,
            doc_ids_size,
            self._first_doc_id,
            self._id_bytes,
            _,
        ) = _FOOTER.unpack(footer)
        self._file = file
        self.boundaries = EliasFano.from_bytes(
            file.read_at(boundaries_size, tokens_size)
        )
        self._id_gaps = EliasFano.from_bytes(
            file.read_at(doc_ids_size, tokens_size + boundaries_size)
        )

    def __len__(self) -> int:
        return len(self._id_gaps)

    def read(self, start: int, stop: int) -> EncodedDocuments:
        """Read the documents from index `start` (inclusive) to `stop` (exclusive)."""
        offsets = self.boundaries.take(np.arange(start, stop + 1)).astype(np.int64)
        doc_ids = (
            self._id_gaps.take(np.arange(start, stop)).view(np.int64)
            + self._first_doc_id
        )
        byte_start, byte_stop = offsets[[0, -1]] * self._id_bytes
        token_ids = np.frombuffer(
            self._file.read_at(byte_stop - byte_start, byte_start),
            f"<u{self._id_bytes}",
        )
        return EncodedDocuments(doc_ids, np.diff(offsets), token_ids)

    def tokens_of(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this id."""
        relative_id = doc_id - self._first_doc_id
        idx = bisect_left(self._id_gaps, relative_id)
        if idx == len(self) or self._id_gaps[idx] != relative_id:
            raise KeyError(doc_id)
        return self.read(idx, idx + 1).token_ids

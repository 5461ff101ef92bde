"""Split texts into words and word shingles, represented as 64-bit hashes.

A word is a run of bytes other than ASCII whitespace. Only A to Z are lower-cased.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from runledger.llm.arrays import changes, unpack_binary_column, hash_spans, hash_windows


class Words(NamedTuple):
    """Word hashes and byte lengths for a batch of texts. `offsets` marks the text boundaries."""

    hashes: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(column: pa.Array) -> Words:
    """Split a column of UTF-8 texts into words and hash them."""
    data, offsets = unpack_binary_column(column)
    # Pad each text with a space on both sides so that words cannot span text boundaries.
    data = np.insert(data, offsets, 0x20)
    offsets = offsets + np.arange(len(offsets))
    data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    bounds = np.flatnonzero(changes(is_whitespace(data)))[1:]
    starts = bounds[::2]
    sizes = bounds[1::2] - bounds[::2]
    return Words(
        hash_spans(data, starts, sizes), sizes, np.searchsorted(starts, offsets)
    )


def build_shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. Fewer than `width` words form one shingle."""
    shingles = hash_windows(words.hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            text_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(text_shingles[changes(text_shingles)])
        else:
            shingle_sets.append(
                hash_windows(words.hashes[start:end], max(end - start, 1))
            )
    return shingle_sets

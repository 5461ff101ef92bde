"""Language-agnostic, document-level features that measure how closely a text resembles prose."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from runledger.llm.arrays import (
    changes,
    unpack_binary_column,
    hash_windows,
    sizes_to_offsets,
    run_offsets,
)
from runledger.llm.words import split_words

_PUNCTUATION = ".,;:'\"()-"

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "sentence_marks": _PUNCTUATION.encode(),
    "exclamations": b"!?",
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _PUNCTUATION + "!?"
    ),
    "controls": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "beyond_ascii": bytes(range(0x80, 0x100)),
}

FEATURES = (
    *BYTE_CLASSES,
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "top_word",
    "repeated_trigrams",
    "byte_entropy",
    "log_word_length",
    "log_words",
    "brevity",
)


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per UTF-8 text. All values are finite, even for empty texts."""
    data, offsets = unpack_binary_column(column)
    byte_counts = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )
    byte_freqs = byte_counts / np.maximum(np.diff(offsets), 1)[:, None]

    words = split_words(column)
    word_counts = np.diff(words.offsets)
    divisor = np.maximum(word_counts, 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[words.offsets]) / divisor

    repeats_previous = ~changes(words.hashes)
    repeats_previous[words.offsets[:-1][word_counts > 0]] = False
    trigrams = hash_windows(words.hashes, 3)
    duplicate_counts = [
        (
            *_count_duplicates(words.hashes[a:b]),
            _count_duplicates(trigrams[a : max(a, b - 2)])[0],
        )
        for a, b in pairwise(words.offsets)
    ]
    return np.column_stack(
        [
            *(
                np.sqrt(byte_freqs[:, list(byte_class)].sum(axis=1))
                for byte_class in BYTE_CLASSES.values()
            ),
            mean_over_words(words.sizes <= 3),
            mean_over_words(words.sizes > 15),
            np.sqrt(mean_over_words(repeats_previous)),
            np.array(duplicate_counts) / divisor[:, None],
            -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1),
            np.log1p(mean_over_words(words.sizes)),
            np.log1p(word_counts),
            1 / np.sqrt(1 + word_counts),
        ]
    )


def _count_duplicates(hashes: np.ndarray) -> tuple[int, int]:
    """Count occurrences after a value's first, both in total and for the most frequent value."""
    run_lengths = np.diff(run_offsets(changes(np.sort(hashes))))
    return len(hashes) - len(run_lengths), run_lengths.max(initial=1) - 1

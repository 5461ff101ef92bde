"""Normalize texts into templates by masking numbers, units and names with typed placeholders.

Tokens are lower-cased runs of letters, numerals, unit signs and single ideographs; all other
characters are separators. Each text is processed at three masking levels: no masking, numbers and
units masked, and names masked as well. Names are detected by capitalization, which can differ
between duplicates, so the first two levels do not rely on it.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runledger.llm.arrays import (
    changes,
    hash_spans,
    hash_windows,
    mix64,
    sizes_to_offsets,
    ranges,
)

# Token roles. Each masking level masks the roles from NUMBER up to and including its own value.
LITERAL, NUMBER, UNIT, NAME = range(4)
MASKING_LEVELS = (LITERAL, UNIT, NAME)

# English number words, and the words and signs treated as units when next to a number.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
"""
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches
    ft foot feet yard yards mile miles mph mg g kg gram grams kilogram kilograms ton tons oz ounce
    ounces lb lbs pound pounds ml l liter liters litre litres gallon gallons cup cups second seconds
    minute minutes hour hours day days week weeks month months year years cent cents dollar dollars
    euro euros percent degree degrees
"""
UNIT_SIGNS = "$€£¥₹%°"

# Common English words that are capitalized at the start of a sentence but are not names.
SENTENCE_OPENERS = """
    after all an and are as at before but by calculate can compute did do does each every find for
    from given he her his how if in is it its let no now of on she so suppose that the their then
    there these they this to was we what when where which while who why with you
"""

_GAP, _LETTER, _DIGIT, _SIGN, _IDEOGRAPH = range(5)
# Unicode blocks for kana and the common CJK ideographs, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = (slice(0x3041, 0x30FB), slice(0x3400, 0xA000))

_PLACEHOLDER_HASHES = mix64(np.arange(NAME + 1, dtype=np.uint64))


class Tokens(NamedTuple):
    """Token hashes and roles for a batch of texts. `offsets` marks the text boundaries."""

    hashes: np.ndarray
    roles: np.ndarray
    offsets: np.ndarray


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class and to lowercase code point."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    char_classes = np.zeros(len(code_points), np.uint8)
    char_classes[np.strings.isalpha(characters)] = _LETTER
    combining_marks = [
        cp for cp in range(0x10000) if unicodedata.category(chr(cp))[0] == "M"
    ]
    char_classes[combining_marks] = _LETTER
    char_classes[np.strings.isdecimal(characters)] = _DIGIT
    char_classes[list(map(ord, UNIT_SIGNS))] = _SIGN
    for block in _UNSPACED_SCRIPT_RANGES:
        char_classes[block] = _IDEOGRAPH
    lowercase = code_points.copy()
    uppercase = np.flatnonzero(np.strings.isupper(characters))
    lowercase[uppercase] = [ord(chr(cp).lower()[0]) for cp in uppercase]
    return char_classes, lowercase


def _scan_tokens(texts: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Return each token's hash, character class and capitalization flag, plus per-text offsets."""
    # Normalize the sharp s to "ss", because upper-casing expands it to two letters.
    texts = [text.replace("ß", "ss") + " " for text in texts]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    char_classes, lowercase = (
        table.take(code_points) for table in _build_character_tables()
    )
    is_digit = char_classes == _DIGIT
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    char_classes[
        between_digits[np.isin(code_points[between_digits], (ord("."), ord(",")))]
    ] = _DIGIT

    bounds = np.flatnonzero(changes(char_classes) | (char_classes >= _SIGN))
    token_idx = np.flatnonzero(char_classes[bounds] != _GAP)
    starts = bounds[token_idx]
    sizes = bounds[token_idx + 1] - bounds[token_idx]
    is_upper = lowercase != code_points
    return (
        hash_spans(
            lowercase.view(np.uint8),
            lowercase.itemsize * starts,
            lowercase.itemsize * sizes,
        ),
        char_classes[starts],
        is_upper[starts] & ~is_upper[starts + 1] & (sizes > 1),
        np.searchsorted(starts, sizes_to_offsets([len(text) for text in texts])),
    )


@cache
def _build_word_role_lookup() -> tuple[pa.Array, np.ndarray]:
    """Return the hashes and roles of known words, with a final default role for unknown words."""
    hashes, _, _, offsets = _scan_tokens([SENTENCE_OPENERS, NUMBER_WORDS, UNIT_WORDS])
    roles = np.repeat([LITERAL, NUMBER, UNIT, NAME], [*np.diff(offsets), 1])
    return pa.array(hashes), roles.astype(np.uint8)


def tokenize(column: pa.Array) -> Tokens:
    """Tokenize a column of UTF-8 texts and assign each token a role."""
    texts = [text.decode(errors="replace") for text in column.to_pylist()]
    hashes, char_classes, is_capitalized, offsets = _scan_tokens(texts)
    known_hashes, known_roles = _build_word_role_lookup()
    roles = known_roles.take(
        pc.index_in(hashes, known_hashes).fill_null(len(known_hashes)).to_numpy()
    )
    roles[(roles == NAME) & ~is_capitalized] = LITERAL
    roles[char_classes == _DIGIT] = NUMBER
    follows_number = np.append(False, roles == NUMBER)
    follows_number[offsets] = False
    roles[(roles == UNIT) & ~follows_number[:-1]] = LITERAL
    roles[char_classes == _SIGN] = UNIT
    return Tokens(hashes, roles, offsets)


class TemplateWindows(NamedTuple):
    """Token windows of one width: template hashes, text indices and positions within each text.

    `values` has one list per window, with the original hash for masked tokens and null otherwise.
    """

    hashes: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    values: pa.Array


def iter_template_windows(
    tokens: Tokens,
    widths: Sequence[int],
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> Iterator[TemplateWindows]:
    """Yield the windows within each text, once per masking level that produces a new template.

    `select_indices` takes template hashes and returns the indices of those to keep.
    """
    prev_hashes: dict[int, np.ndarray] = {}
    for masking_level in MASKING_LEVELS:
        is_masked = (tokens.roles > LITERAL) & (tokens.roles <= masking_level)
        template = tokens.hashes.copy()
        template[is_masked] = _PLACEHOLDER_HASHES[tokens.roles[is_masked]]
        for width in widths:
            hashes = hash_windows(template, width)
            if width in prev_hashes:
                changed = np.flatnonzero(hashes != prev_hashes[width])
                starts = changed[select_indices(hashes[changed])]
            else:
                starts = select_indices(hashes)
            prev_hashes[width] = hashes

            text_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
            in_bounds = starts + width <= tokens.offsets[text_idx + 1]
            starts = starts[in_bounds]
            text_idx = text_idx[in_bounds]
            sizes = np.full(in_bounds.sum(), width)
            token_idx = ranges(starts, sizes)
            values = pa.array(
                tokens.hashes[token_idx].view(np.int64), mask=~is_masked[token_idx]
            )
            value_lists = pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)
            yield TemplateWindows(
                hashes[starts].view(np.int64),
                text_idx,
                starts - tokens.offsets[text_idx],
                value_lists,
            )

"""Encode texts to token ids that exactly match the output of the underlying tokenizer library.

A byte-level BPE tokenizer first splits a text into pre-tokens and never merges across them. A text
can therefore be split wherever a byte pair guarantees a pre-token boundary, and each distinct piece
encoded only once. With any other kind of tokenizer, texts are encoded without splitting.
"""

import os
import string
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from runledger.llm.arrays import pack_binary_column, unpack_binary_column, run_offsets
from runledger.llm.piece_cache import PieceCache
from runledger.sources.location import AnyPath

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Token ids are packed into binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_PIECES_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer file contents, serialized with the job so executors do not need the file."""

    content: bytes = field(repr=False)
    is_sentencepiece: bool = False

    @classmethod
    def load(cls, path: AnyPath | None = None) -> "Vocabulary":
        """Load a .json or .model file, defaulting to the byte-level one in `$TOKENIZER_DIR`."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.read_bytes(), file.suffix == ".model")

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer from a .json vocabulary, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def with_special_tokens(self, tokens: Sequence[str]) -> "Vocabulary":
        """Return a copy of this .json vocabulary with a new id for each special token."""
        tokenizer = self.tokenizer()
        tokenizer.add_special_tokens(list(tokens))
        return Vocabulary(tokenizer.to_str().encode())

    def token_bytes(self) -> pa.Array:
        """Return the bytes of each token id. Concatenating a text's tokens restores it exactly."""
        if self.is_sentencepiece or not _is_plain_byte_level(
            tokenizer := self.tokenizer()
        ):
            raise ValueError(
                "only a plain byte-level tokenizer gives its texts back unchanged"
            )
        # ByteLevel maps printable Latin-1 bytes to themselves and the rest, in order, to 256 and up.
        unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
        char_to_byte = dict(enumerate(unprintable, 256))
        added_tokens = tokenizer.get_added_tokens_decoder()
        bytes_by_id = {
            token_id: (
                token.encode()
                if token_id in added_tokens
                else token.translate(char_to_byte).encode("latin1")
            )
            for token, token_id in tokenizer.get_vocab().items()
        }
        return pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the byte pairs that always have a pre-token boundary between them."""
    splits = np.zeros((256, 256), bool)
    if not _is_plain_byte_level(tokenizer):
        return splits
    char_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(
        (string.ascii_letters, string.digits, string.punctuation), 1
    ):
        char_class[list(chars.encode())] = class_id
    splits |= (
        (char_class[:, None] != char_class)
        & (char_class[:, None] > 0)
        & (char_class > 0)
    )
    splits[0x21:, list(string.whitespace.encode())] = True
    # Contractions such as 's and 'll keep the apostrophe and letters in one pre-token.
    splits[ord("'"), list(string.ascii_letters.encode())] = False
    for token in tokenizer.get_added_tokens_decoder().values():
        content = list(token.content.encode())
        splits[content[:-1], content[1:]] = False
    return splits


def _strings(pieces: pa.Array) -> list[str]:
    return [
        piece.decode(errors="replace")
        for piece in pieces.to_numpy(zero_copy_only=False)
    ]


def _encode_with_tokenizer(tokenizer: Tokenizer, pieces: pa.Array) -> pa.Array:
    """Return each piece's packed token ids. The library encodes each input "word" independently."""
    chunks = [pa.array([], pa.binary())]
    for words in batched(_strings(pieces), _PIECES_PER_CALL):
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        chunks.append(
            pack_binary_column(np.array(encoding.ids, TOKEN_ID_DTYPE), offsets)
        )
    return pa.concat_arrays(chunks)


def _encode_with_sentencepiece(
    model: SentencePieceProcessor, pieces: pa.Array
) -> pa.Array:
    packed = [
        np.array(model.encode(text), TOKEN_ID_DTYPE).tobytes()
        for text in _strings(pieces)
    ]
    return pa.array(packed, pa.binary())


class Encoder:
    """Encodes columns of UTF-8 texts without adding special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.is_sentencepiece:
            model = SentencePieceProcessor(model_proto=vocabulary.content)
            self.id_count = model.vocab_size()
            self.encode_pretokens = PieceCache(
                partial(_encode_with_sentencepiece, model)
            )
            self._splits = np.zeros((256, 256), bool)
        else:
            tokenizer = vocabulary.tokenizer()
            self.id_count = max(tokenizer.get_vocab().values()) + 1
            self.encode_pretokens = PieceCache(
                partial(_encode_with_tokenizer, tokenizer)
            )
            self._splits = _build_safe_split_table(tokenizer)

    def pretokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts and each text's offset into them.

        Pre-tokens stay joined where a byte pair is ambiguous, e.g. next to non-ASCII letters.
        """
        data, offsets = unpack_binary_column(texts)
        is_start = np.zeros(len(data), bool)
        is_start[1:] = self._splits.take((data[:-1].astype(np.uint16) << 8) | data[1:])
        after_multibyte = np.flatnonzero(is_start[2:] & (data[1:-1] >= 0x80))
        is_start[2:][
            after_multibyte[np.isin(data[after_multibyte], _UNICODE_SPACE_BYTES)]
        ] = False
        is_start[offsets[offsets < len(data)]] = True
        boundaries = run_offsets(is_start)
        return pack_binary_column(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `end_id` to each text if given."""
        pretokens, text_offsets = self.pretokens(texts)
        ids, pretoken_offsets = unpack_binary_column(
            self.encode_pretokens(pretokens), TOKEN_ID_DTYPE
        )
        offsets = pretoken_offsets[text_offsets]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=2)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder, so that all tasks in a process share its cache."""
    return Encoder(vocabulary)

"""Tokenize conversations and build a loss mask over the assistant's turns.

A turn is rendered as `<turn>role<text>content</turn>` plus a newline. The three markers are added
to the tokenizer as special tokens, so no token crosses the boundary of a turn's content. Each
conversation is encoded once, with a byte offset for every token, and two binary searches per turn
then locate its content tokens. A byte-level tokenizer is required.

Markers and other special tokens that occur in a role or content are escaped by inserting a
backslash after their first character. If backslashes are already there, one more is added, so
escaping is always reversible.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.llm.arrays import unpack_binary_column, sizes_to_offsets, ranges
from runledger.llm.encoding import TOKEN_ID_DTYPE, Encoder, Vocabulary
from runledger.llm.workers import Batches, map_batches
from runledger.sources.scratch import materialize

# A conversation, as (role, content) pairs.
Turns = list[tuple[str, str]]

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>"
TRAINED_ROLE = "assistant"

_TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}\n", re.DOTALL)
_PART_KEY_SCHEMA = "conv_id long, section long, part long"
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 64


class RenderedChat(NamedTuple):
    """A formatted conversation with its token ids and per-token loss mask."""

    text: str
    token_ids: np.ndarray
    loss_mask: np.ndarray


class ChatTemplate:
    """Renders conversations to token ids and decodes them back into turns."""

    def __init__(self, vocabulary: Vocabulary):
        chat_vocab = vocabulary.with_special_tokens([TURN_START, TEXT_START, TURN_END])
        self._encoder = Encoder(chat_vocab)
        self._token_bytes = chat_vocab.token_bytes()
        self._token_sizes = pc.binary_length(self._token_bytes).to_numpy()
        special_tokens = map(
            str, chat_vocab.tokenizer().get_added_tokens_decoder().values()
        )
        token_parts = [
            (re.escape(token[0]), re.escape(token[1:])) for token in special_tokens
        ]
        self._bare = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in token_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in token_parts)
        )

    def escape(self, text: str) -> str:
        """Escape every special token in the text."""
        return self._bare.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Restore text that was escaped by `escape`."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(
        self, conversations: Iterable[Turns], mask_turn_end: bool = False
    ) -> list[RenderedChat]:
        """Format and tokenize conversations. Loss spans are byte offsets into their concatenation."""
        texts, loss_spans, byte_offset = [], [], 0
        for turns in conversations:
            parts = []
            for role, content in turns:
                header = f"{TURN_START}{self.escape(role)}{TEXT_START}".encode()
                body = self.escape(content).encode()
                parts.append(header + body + f"{TURN_END}\n".encode())
                if role == TRAINED_ROLE:
                    start = byte_offset + len(header)
                    loss_spans.append(
                        (start, start + len(body) + mask_turn_end * len(TURN_END))
                    )
                byte_offset += len(parts[-1])
            texts.append(b"".join(parts))

        token_ids, text_offsets = self._encoder.encode(pa.array(texts, pa.binary()))
        mask = _span_overlap_mask(
            sizes_to_offsets(self._token_sizes[token_ids]), loss_spans
        )
        return [
            RenderedChat(text.decode(), token_ids[start:end], mask[start:end])
            for text, (start, end) in zip(texts, pairwise(text_offsets))
        ]

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode token ids to formatted text."""
        return (
            unpack_binary_column(self._token_bytes.take(token_ids))[0]
            .tobytes()
            .decode()
        )

    def turns(self, text: str) -> Turns:
        """Parse formatted text into (role, content) pairs."""
        return [
            (self.unescape(role), self.unescape(content))
            for role, content in _TURN_PATTERN.findall(text)
        ]

    def loss_text(self, token_ids: np.ndarray, loss_mask: np.ndarray) -> str:
        """Return the text covered by the loss mask, unescaping each run of tokens separately."""
        runs = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(
            self.unescape(self.decode(token_ids[start:end])) for start, end in runs
        )


def _span_overlap_mask(
    token_offsets: np.ndarray, spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of the tokens that overlap any of the sorted spans."""
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    first_tokens = np.searchsorted(token_offsets[1:], starts, "right")
    token_counts = np.searchsorted(token_offsets[:-1], ends, "left") - first_tokens
    mask = np.zeros(len(token_offsets) - 1, bool)
    mask[ranges(first_tokens, token_counts)] = True
    return mask


@lru_cache(maxsize=2)
def template_for(vocabulary: Vocabulary) -> ChatTemplate:
    """Return the chat template for a vocabulary, cached per process."""
    return ChatTemplate(vocabulary)


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    mask_turn_end: bool = False,
    section_turns: int = 1024,
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Format and tokenize conversations from (conv_id, turn, role, text) rows.

    Returns (conv_id, section, part, is_whole, text, token_ids, loss_mask). Token ids are packed as
    `TOKEN_ID_DTYPE`, and the mask has one byte per token. With `mask_turn_end`, the mask also
    covers the end marker of each assistant turn, which trains the model to stop.

    A conversation normally produces a single row. An oversized one is distributed across tasks in
    sections of `section_turns` turn numbers, which are split at turn boundaries into parts of about
    `part_chars` characters. Concatenating the rows in (section, part) order exactly reproduces the
    single-row result.

    Turns are ordered by turn number, nulls first, with ties broken by role and text. A null role or
    text is treated as empty. Duplicate rows become duplicate turns. Rows with a null conv_id are
    dropped.
    """
    turns_df = turns.where(F.col("conv_id").isNotNull()).selectExpr(
        "bigint(conv_id) AS conv_id",
        f"greatest(turn DIV {section_turns}, 0) AS section",
        "turn",
        "ifnull(role, '') AS role",
        "ifnull(text, '') AS text",
    )
    oversized_df = (
        turns_df.where("section > 0")
        .selectExpr("conv_id", "true AS is_spread")
        .distinct()
    )
    turns_df = turns_df.join(materialize(oversized_df), "conv_id", "left")

    def render_parts(batches: Batches) -> Iterator[dict]:
        for parts in batched(_parts(_rows(batches), part_chars), _ROWS_PER_BATCH):
            part_keys, part_turns = zip(*parts)
            rendered = template_for(vocabulary).render(part_turns, mask_turn_end)
            for key, (text, ids, mask) in zip(part_keys, rendered):
                yield key | {
                    "text": text,
                    "token_ids": ids.tobytes(),
                    "loss_mask": mask.tobytes(),
                }

    sorted_df = turns_df.repartition("conv_id", "section").sortWithinPartitions(
        *turns_df.columns
    )
    schema = f"{_PART_KEY_SCHEMA}, is_whole boolean, text string, token_ids binary, loss_mask binary"
    return map_batches(
        sorted_df, lambda batches: _batches(render_parts(batches)), schema
    )


def decode_and_summarize(formatted_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode conversations using only their token ids and masks, and compute counts and digests.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    `turns_sha256` covers each turn's role and content, each followed by a newline; `loss_sha256`
    covers the text selected by the loss mask. Hashing is sequential, so the decoded parts of an
    oversized conversation are streamed through a single task.
    """

    def decode_parts(batches: Batches) -> Iterator[dict]:
        template = template_for(vocabulary)
        for row in _rows(batches):
            token_ids = np.frombuffer(row["token_ids"], TOKEN_ID_DTYPE)
            text = template.decode(token_ids)
            decoded = {
                "turns": [
                    f"{role}\n{content}\n" for role, content in template.turns(text)
                ],
                "loss_text": template.loss_text(
                    token_ids, np.frombuffer(row["loss_mask"], bool)
                ),
                "chars": len(text),
            }
            yield row | (
                {"summary": _summarize_conversation([decoded])}
                if row["is_whole"]
                else decoded
            )

    def summarize(batches: Batches) -> Iterator[dict]:
        for conv_id, parts in groupby(_rows(batches), itemgetter("conv_id")):
            first = next(parts)
            yield {"conv_id": conv_id} | (
                first["summary"] or _summarize_conversation(chain([first], parts))
            )

    part_fields = "turns array<string>, loss_text string, chars long"
    schema = f"{_PART_KEY_SCHEMA}, {part_fields}, summary struct<{_SUMMARY_SCHEMA}>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    decoded_df = map_batches(
        formatted_df.drop("text"),
        lambda batches: _batches(decode_parts(batches), arrow_schema),
        schema,
    )
    decoded_df = decoded_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_batches(
        decoded_df,
        lambda batches: _batches(summarize(batches)),
        f"conv_id long, {_SUMMARY_SCHEMA}",
    )


def _summarize_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss_text"])
        formatted_chars += part["chars"]
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _parts(rows: Iterable[dict], part_chars: int) -> Iterator[tuple[dict, Turns]]:
    """Split sorted rows into parts, yielding each part's identifying columns and its turns."""
    sections = groupby(rows, itemgetter("conv_id", "section", "is_spread"))
    for (conv_id, section, is_spread), section_rows in sections:
        key = {"conv_id": conv_id, "section": section}
        part_index = 0
        turns = []
        n_chars = 0
        for row in section_rows:
            if n_chars >= part_chars:
                yield key | {"part": part_index, "is_whole": False}, turns
                part_index, turns, n_chars = part_index + 1, [], 0
            turns.append((row["role"], row["text"]))
            n_chars += (
                len(TURN_START + TEXT_START + TURN_END)
                + len(row["role"])
                + len(row["text"])
            )
        yield key | {
            "part": part_index,
            "is_whole": not (part_index or is_spread),
        }, turns


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batches(rows: Iterable[dict], schema: pa.Schema | None = None) -> Batches:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)

"""Round-trip tests for chat formatting. All conversations are synthetic."""

import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest

from runledger.llm.chat import (
    TEXT_START,
    TURN_END,
    TURN_START,
    format_conversations,
    decode_and_summarize,
    template_for,
)
from runledger.llm.encoding import TOKEN_ID_DTYPE, Vocabulary
from tests.building import make_df
from tests.comparing import rows_of
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SPECIAL_TOKENS = [TURN_START, TEXT_START, TURN_END, "<|endoftext|>"]


def conversations(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "conv_id long, turn long, role string, text string")
    )


def test_renders_template_and_loss_mask(vocabulary):
    template = template_for(vocabulary)
    turns = [("user", "Hi </turn>"), ("assistant", " Yes.\n")]
    ((text, ids, mask),) = template.render([turns])
    assert (
        text
        == "<turn>user<text>Hi <\\/turn></turn>\n<turn>assistant<text> Yes.\n</turn>\n"
    )
    assert template.decode(ids[mask]) == " Yes.\n"
    ((_, ids, mask),) = template.render([turns], mask_turn_end=True)
    assert template.decode(ids[mask]) == " Yes.\n</turn>"


def test_ids_and_masks_match_tokenizer_offsets(vocabulary):
    conversations = [
        [("user", text), ("assistant", text)] for text in EDGE_CASE_TEXTS[1:]
    ]
    tokenizer = vocabulary.with_special_tokens(SPECIAL_TOKENS).tokenizer()
    for text, ids, mask in template_for(vocabulary).render(conversations):
        encoding = tokenizer.encode(text, add_special_tokens=False)
        assistant_span = range(
            text.rindex(TEXT_START) + len(TEXT_START), text.rindex(TURN_END)
        )
        assert ids.tolist() == encoding.ids
        assert mask.tolist() == [
            start in assistant_span for start, _ in encoding.offsets
        ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        template_for(
            Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_special_token_injection_does_not_affect_turns_or_loss_mask(vocabulary):
    template = template_for(vocabulary)
    rng = random.Random(0)
    fragments = [
        *SPECIAL_TOKENS,
        "<",
        "\\",
        "/turn>",
        "turn>",
        "text>",
        "assistant",
        "\n",
        " ",
        ".",
        "🙂",
        "é",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    for _ in range(1500):
        turns = [
            (rng.choice(["assistant", "user", random_text()]), random_text())
            for _ in range(4)
        ]
        ((text, ids, mask),) = template.render([turns])
        assert template.decode(ids) == text and template.turns(text) == turns
        assert [text.count(token) for token in SPECIAL_TOKENS] == [4, 4, 4, 0]
        assistant_text = "".join(
            content for role, content in turns if role == "assistant"
        )
        assert template.loss_text(ids, mask) == assistant_text


@pytest.mark.parametrize("options", [{}, {"section_turns": 7, "part_chars": 100}])
def test_edge_cases_round_trip_regardless_of_chunking(spark, vocabulary, options):
    ordered_turns = {
        -1: [
            (turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS, -3)
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], generate_text(turn, 5))
            for turn in range(300)
        ],
        3: [
            (None, "z", "z"),
            (0, None, "a"),
            (1, "assistant", "a"),
            *[(1, "assistant", "b")] * 2,
        ],
        4: [(0, "user", generate_text(1, 30_000))],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ]
    input_df = conversations(
        spark, [*reversed(rows), (None, 0, "user", "no conversation")]
    )
    formatted_df = format_conversations(input_df, vocabulary, **options)
    expected = []
    parts = sorted(formatted_df.collect())
    for conv_id, turns in ordered_turns.items():
        messages = [(role or "", text or "") for _, role, text in turns]
        (rendered,) = template_for(vocabulary).render([messages])
        token_bytes = b"".join(
            part.token_ids for part in parts if part.conv_id == conv_id
        )
        assert np.array_equal(
            np.frombuffer(token_bytes, TOKEN_ID_DTYPE), rendered.token_ids
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(assistant_text),
                digests[1],
                len(rendered.text),
            )
        )
    assert sorted(rows_of(decode_and_summarize(formatted_df, vocabulary))) == expected
    assert (len(parts) > len(ordered_turns)) == bool(options)


def test_empty_input(spark, vocabulary):
    formatted_df = format_conversations(conversations(spark, []), vocabulary)
    assert decode_and_summarize(formatted_df, vocabulary).collect() == []

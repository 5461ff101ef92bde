"""Tests for token IDs, counts and files, using the tokenizer libraries as the reference."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from sentencepiece import SentencePieceProcessor

from runledger.llm.elias_fano import EliasFano
from runledger.llm.encoding import TOKEN_ID_DTYPE, Encoder, Vocabulary
from runledger.llm.piece_cache import PieceCache
from runledger.llm.token_counts import count_tokens, build_length_table
from runledger.llm.token_files import read_token_files, write_token_files
from runledger.llm.token_shard import TokenShardReader
from tests.comparing import rows_of
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((3 * n, generate_text(n, n)) for n in range(10, 120)),
    (2**63 - 1, generate_text(1, 30_000)),
    (-(2**63), "x" * 20_000),
    *[(7, "a repeated row")] * 2,
]


def encode(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]), end_id=0)
    return [tokens[:-1].tolist() for tokens in np.split(ids, offsets[1:-1])]


def test_splitting_at_pretoken_boundaries_preserves_token_ids(vocabulary, ids_of):
    fragments = [*" \n\t\r\x0b\x1c'.,-<|>sS1é́漢🙂\x85\xa0    　à"]
    fragments += ["  ", "\n\n", "'ll", "re", "the", "42", "<|endoftext|>", "endoftext"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6000)]
    assert encode(Encoder(vocabulary), texts) == list(map(ids_of, texts))


def test_other_tokenizer_types_encode_unsplit_text():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(1, 300)]
    word_vocabulary = Vocabulary.load(tokenizer_dir / "word_bpe_49k.json")
    expected = word_vocabulary.tokenizer().encode_batch(texts, add_special_tokens=False)
    assert encode(Encoder(word_vocabulary), texts) == [
        encoding.ids for encoding in expected
    ]
    model_path = tokenizer_dir / "piece_bpe_32k.model"
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(texts)
    assert encode(Encoder(Vocabulary.load(model_path)), texts) == expected


def test_full_cache_returns_correct_results_and_avoids_recomputation():
    miss_counts, rng = [], random.Random(0)

    def reverse(pieces: pa.Array) -> pa.Array:
        miss_counts.append(len(pieces))
        return pc.binary_reverse(pieces)

    cache = PieceCache(reverse, slots=64, result_bytes=600)
    for size in [*range(80), 1]:
        pieces = [
            b"\0" * rng.randrange(28) + b"ab"[: rng.randrange(3)] for _ in range(size)
        ]
        assert cache(pa.array(pieces, pa.binary())).to_pylist() == [
            piece[::-1] for piece in pieces
        ]
    for _ in range(2):
        cache(pa.array([b"new"] * 5))
    assert miss_counts[-2:] == [1, 0]


@pytest.mark.parametrize("slots", [2, 1 << 18])
def test_token_counts_are_exact_for_every_lookup_tier(spark, vocabulary, ids_of, slots):
    docs_df = documents(spark, ROWS)
    counts_df = count_tokens(
        docs_df, vocabulary, build_length_table(docs_df, vocabulary, 60, slots)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in ROWS
    ]
    assert sorted(rows_of(counts_df)) == sorted(expected)


def test_length_table_contains_frequent_pretokens_and_counting_avoids_shuffle(
    spark, vocabulary, capsys
):
    docs_df = spark.range(50).selectExpr("id AS doc_id", "'a zqxj zqxj' AS text")
    table = build_length_table(docs_df, vocabulary)
    assert table.lookup(pa.array([b"a", b" zqxj", b" other", b"a\0"])).tolist() == [
        1,
        4,
        0,
        0,
    ]
    count_tokens(docs_df, vocabulary, table).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "values",
    [
        [],
        [0],
        [5] * 700,
        list(range(1000)),
        [0, 2**64 - 1],
        [*range(600), *range(10**12, 10**12 + 600)],
    ],
)
def test_elias_fano_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        encoded.take(np.array([len(values)]))


def test_elias_fano_bits_per_value_is_close_to_log2_of_mean_gap():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    encoded = EliasFano.encode(values)
    assert (encoded.take(np.arange(len(values))) == values).all()
    assert 8 * len(encoded.to_bytes()) / len(values) < np.log2(1000) + 2.5


@pytest.mark.parametrize("end_id, file_tokens", [(2, 3000), (70_000, 1 << 26)])
def test_token_files_round_trip_preserves_ids_and_order(
    spark, vocabulary, ids_of, tmp_path, end_id, file_tokens
):
    output_dir = tmp_path / "a folder é" / "tokens"
    write_token_files(
        documents(spark, ROWS), vocabulary, output_dir, end_id, file_tokens
    )
    expected, token_stream = [], []
    for doc_id, text in sorted(ROWS, key=lambda row: row[0]):
        ids = [*ids_of(text), end_id]
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(ids),
                np.array(ids, TOKEN_ID_DTYPE).tobytes(),
            )
        )
        token_stream += ids
    assert sorted(rows_of(read_token_files(spark, output_dir))) == expected

    shards = [
        TokenShardReader(pa.BufferReader(path.read_bytes()))
        for path in sorted(output_dir.glob("*.tokens"))
    ]
    shard_tokens = [shard.read(0, len(shard)).token_ids for shard in shards]
    assert np.concatenate(shard_tokens).tolist() == token_stream
    assert shards[0].tokens_of(3).tolist() == [*ids_of("one"), end_id]
    with pytest.raises(KeyError):
        shards[0].tokens_of(8)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), vocabulary, output_dir)


def test_rejects_truncated_token_file():
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenShardReader(pa.BufferReader(bytes(100)))


def test_no_documents(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), vocabulary, tmp_path / "tokens")
    assert read_token_files(spark, tmp_path / "tokens").collect() == []
    assert count_tokens(documents(spark, []), vocabulary).collect() == []

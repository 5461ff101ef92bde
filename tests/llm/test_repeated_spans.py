"""Tests for suffix sorting and span removal, against sorted() and a brute-force window lookup."""

import random
from itertools import pairwise

import numpy as np
import pytest

from runledger.llm.deep_shallow import sort_suffixes
from runledger.llm.repeated_spans import remove_repeated_spans
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 16, 17, 50, 200])
@pytest.mark.parametrize("rare_share", [0.0, 0.02, 0.5])
def test_suffixes_are_sorted_within_buckets(depth, rare_share):
    probabilities = [1 - rare_share, *[rare_share / 3] * 3]
    data = np.random.default_rng(depth).choice(
        np.array([97, 0, 98, 255], np.uint8), 3000, p=probabilities
    )
    starts = np.random.default_rng(0).permutation(len(data) - depth + 1)
    offsets = np.array([0, 1, 1, 3, 900, len(starts)])
    order, is_new = sort_suffixes(data, starts, offsets, depth)

    prefixes = [data[start : start + depth].tobytes() for start in starts]
    for begin, end in pairwise(offsets):
        actual = [prefixes[index] for index in order[begin:end]]
        assert sorted(order[begin:end]) == list(range(begin, end)) and actual == sorted(
            actual
        )
        assert is_new[begin:end].tolist() == [
            a != b for a, b in pairwise([None, *actual])
        ]


def assert_matches_brute_force(spark, rows, length, **options):
    result = remove_repeated_spans(documents(spark, rows), length, **options).collect()
    actual = [
        (row[0], row[1], list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert sorted(actual) == sorted(
        brute_force.remove_repeated_spans_reference(rows, length)
    )
    return {doc_id: removed_spans for doc_id, _, removed_spans, _ in actual}


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_bytes": 20_000}, {"shard_bytes": 20_000, "hot_documents": 3}],
)
def test_handles_edge_cases_and_frequent_spans_regardless_of_sharding(spark, options):
    source = "".join(map(str, range(100, 200)))
    footer = generate_text(1, 20)
    long_text = generate_text(2, 20_000)
    rows = [
        (-9, source),
        (20, f"({source[:49]})"),
        (21, f"<{source[:50]}>"),
        (22, source[:50] + source[100:150] + "|" + source[200:260]),
        (23, generate_text(3, 12) * 2),
        *enumerate(EDGE_CASE_TEXTS * 2),
        *enumerate(
            [
                "a" * 40_000,
                "a" * 50_000,
                "ab" * 300,
                "ba" * 30,
                "é" * 25,
                "©" + "é" * 30,
            ],
            30,
        ),
        (41, long_text),
        (40, replace_random_words(long_text, 0, 900)),
        *[(50, generate_text(4, 30))] * 2,
        (50, generate_text(4, 40)),
        *(
            (
                doc_id,
                f"{generate_text(doc_id, 9)} {footer} {generate_text(-doc_id - 999, 9)}",
            )
            for doc_id in range(100, 200)
        ),
    ]
    removed_spans = assert_matches_brute_force(spark, rows, 50, **options)
    assert [removed_spans[n] for n in (20, 21, 22, 23)] == [
        [],
        [(1, 51)],
        [(0, 100), (101, 161)],
        [],
    ]


@pytest.mark.parametrize("length", [3, 12, 33])
def test_spans_do_not_cross_document_boundaries(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", (12, 1), k=rng.randrange(60))) for _ in range(300)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), length, shard_bytes=150)


def test_handles_empty_corpus_and_null_or_empty_text(spark):
    assert_matches_brute_force(spark, [], 50)
    assert_matches_brute_force(spark, [(1, None), (2, "")], 50)


def test_texts_are_shuffled_only_once(spark, tmp_path, capsys):
    documents(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(str(tmp_path / "docs"))
    result_df = remove_repeated_spans(spark.read.parquet(str(tmp_path / "docs")))
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2

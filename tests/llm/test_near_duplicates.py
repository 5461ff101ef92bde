"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from runledger.llm.arrays import mix64
from runledger.llm.jaccard_tiles import intersection_sizes
from runledger.llm.minhash import PERMUTATION_SIZE, CirculantMinHash, permutations
from runledger.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


def hashes(start: int, end: int) -> np.ndarray:
    return mix64(np.arange(start, end, dtype=np.uint64))


def assert_matches_brute_force(spark, rows, threshold: str, **options):
    actual = rows_of(
        cluster_near_duplicates(documents(spark, rows), float(threshold), **options)
    )
    assert sorted(actual) == sorted(brute_force.near_duplicate_classes(rows, threshold))
    return {doc_id: component_id for doc_id, _, component_id, _ in actual}


def test_signature_is_derived_from_two_permutations():
    sigma, pi = permutations(0)
    assert (np.sort(sigma) == np.arange(PERMUTATION_SIZE)).all() and (
        np.sort(pi) == np.arange(PERMUTATION_SIZE)
    ).all()
    positions = sigma[hashes(0, 20_000) % PERMUTATION_SIZE]
    expected = [
        pi[(positions + shift) % PERMUTATION_SIZE].min() for shift in range(200)
    ]
    assert CirculantMinHash(40, 5).signature(hashes(0, 20_000)).tolist() == expected


def test_band_collision_rate_matches_theoretical_probability():
    minhash = CirculantMinHash.for_threshold(0.85)
    left = minhash.band_keys(
        [hashes(start, start + 185) for start in range(0, 200_000, 200)]
    )
    right = minhash.band_keys(
        [hashes(start + 15, start + 200) for start in range(0, 200_000, 200)]
    )
    assert (left == right).mean() == pytest.approx(0.85**minhash.rows, abs=0.01)
    assert (left == right).any(axis=1).all()


def test_intersection_sizes_are_exact():
    rng = np.random.default_rng(1)
    sets = [
        np.unique(rng.integers(0, 6000, 50 * size + 1, np.uint64)) for size in range(40)
    ]
    expected = [[len(np.intersect1d(a, b)) for a in sets] for b in sets]
    assert intersection_sizes(sets).tolist() == expected


def test_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 60_000)
    chain = [generate_text(3, 200)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], step, 2))
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS + EDGE_CASE_TEXTS + ["ONE", "one two", "two one", "É", "é"]
        ),
        (-5, " ".join(words)),
        (31, "\n".join(words[:89])),
        (32, " ".join(words[16:])),
        (40, long_text),
        (41, replace_random_words(long_text, 0, 500)),
        (42, long_text[: len(long_text) // 2]),
        *zip(range(58, 49, -1), chain),
        *[(2**62, generate_text(4, 30))] * 2,
    ]
    component_ids = assert_matches_brute_force(spark, rows, "0.85")
    assert [component_ids[doc_id] for doc_id in (31, 32, 41, 42, 58)] == [
        -5,
        32,
        40,
        42,
        50,
    ]


@pytest.mark.parametrize("block_docs", [512, 12])
def test_large_buckets_give_same_clusters_regardless_of_block_size(spark, block_docs):
    base_text = generate_text(5, 70)
    passage = generate_text(6, 80)
    texts = [
        replace_random_words(base_text, seed, 1 + seed % 3, choices=2)
        for seed in range(220)
    ]
    texts += [
        f"{passage} {generate_text(seed // 2, 14)} end{seed}"
        for seed in range(100, 220)
    ]
    component_ids = assert_matches_brute_force(
        spark,
        list(enumerate(texts + [generate_text(7, 50)] * 170)),
        "0.8",
        block_docs=block_docs,
    )
    assert 60 < len(set(component_ids.values())) < 280


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(8, 100)
    docs_df = documents(
        spark,
        [
            (3, text),
            (1, replace_random_words(text, 0, 1)),
            (5, None),
            (6, ""),
            *[(7, "a")] * 2,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(rows_of(deduplicated_df, "doc_id", "row")) == [
        (doc_id, "row") for doc_id in (1, 5, 6, 7)
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []

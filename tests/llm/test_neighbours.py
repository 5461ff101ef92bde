"""Tests for approximate nearest neighbour search, using brute-force search as the reference."""

import math

import numpy as np
import pytest

from runledger.llm.neighbours import (
    build_index,
    nearest_neighbours,
    recall_by_probes,
    search,
)
from runledger.llm.routing import (
    Router,
    partition_graph,
    normalize_vectors,
    build_knn_graph,
)
from tests.building import make_df
from tests.comparing import rows_of
from tests.llm.samples import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, list(rows), "vec_id long, embedding array<float>")
    )


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    noise = 0.3 * rng.normal(size=(count, 16))
    return (centres[np.arange(count) % 40] + noise).astype(np.float32)


def find_exact_neighbours(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    retrieved = {(query_id, vec_id, score) for query_id, _, vec_id, score in actual}
    return np.mean(
        [
            (query_id, vec_id, score) in retrieved
            for query_id, _, vec_id, score in expected
        ]
    )


def test_graph_partitions_are_balanced_with_small_edge_cut():
    graph = build_knn_graph(normalize_vectors(make_clustered_vectors(2001)))
    partition_ids = partition_graph(graph, 3)
    assert sorted(set(np.bincount(partition_ids))) == [250, 251]
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


def test_few_probes_give_high_recall_on_clustered_vectors(spark):
    vectors = make_clustered_vectors(4000)
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(df, sample_size=2000)
    queries_df = df.where("vec_id % 21 = 0")
    assert index.cell_sizes.sum() == 4000 and index.router.cells == 16
    actual_recall = recall(
        rows_of(search(index, queries_df, 10, 3)),
        find_exact_neighbours(vectors, range(0, 4000, 21), 10),
    )
    assert (
        actual_recall == pytest.approx(recall_by_probes(index, queries_df, 10)[2])
        and actual_recall > 0.9
    )


def test_builds_two_level_index_when_sample_is_too_small(spark):
    vectors = make_clustered_vectors(16_000)
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(df, sample_size=256)
    queries_df = df.where("vec_id % 101 = 0")
    assert index.cell_sizes.sum() == 16_000
    assert (index.router.outer.cells, index.router.cells) == (8, 32)
    assert np.count_nonzero(index.cell_sizes) > 16
    actual = rows_of(search(index, queries_df, 10, 6))
    assert (
        recall(actual, find_exact_neighbours(vectors, range(0, 16_000, 101), 10)) > 0.9
    )


@pytest.mark.parametrize(
    "sample", [make_clustered_vectors(1), make_clustered_vectors(3), np.ones((50, 16))]
)
def test_router_fits_with_few_distinct_vectors(sample):
    probabilities = np.exp(
        Router.fit(sample, 3).log_chances(normalize_vectors(make_clustered_vectors(5)))
    )
    assert probabilities.shape == (5, 8) and probabilities.sum(axis=1) == pytest.approx(
        1
    )


def test_recall_is_high_for_unclustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 32)) * rng.lognormal(size=(3000, 1))).astype(
        np.float32
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = rows_of(nearest_neighbours(df, df.where("vec_id % 3 = 0")))
    assert len(actual) == 20_000
    assert recall(actual, find_exact_neighbours(vectors, range(0, 3000, 3), 20)) > 0.92


def test_splits_skewed_cell_into_blocks_and_breaks_ties_by_lowest_id(spark):
    vectors = make_clustered_vectors(600)
    vectors[::3] = 3 * vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(df)
    result_df = search(
        index, df.where("vec_id % 5 = 0"), 20, index.router.cells, block_rows=37
    )
    assert sorted(rows_of(result_df)) == find_exact_neighbours(
        vectors, range(0, 600, 5), 20
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), *[(2, [-1.0, 0.5])] * 2]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 3), (None, [9.0, 9.0])]
    )
    vectors = np.array([vector for _, vector in valid_rows[:3]])
    actual = rows_of(nearest_neighbours(df, df))
    assert sorted(actual) == find_exact_neighbours(vectors, range(3), 20)


@pytest.mark.parametrize("count, queried", [(0, "true"), (1, "true"), (5, "false")])
def test_returns_empty_result_without_rows_candidates_or_queries(spark, count, queried):
    df = embeddings(spark, enumerate(make_clustered_vectors(count).tolist()))
    result_df = nearest_neighbours(df, df.where(queried))
    expected_types = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert result_df.dtypes == list(expected_types.items())
    assert result_df.collect() == []

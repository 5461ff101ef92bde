"""Approximate nearest neighbour search by inner product over a learned partition (see `routing`).

Each vector is assigned to its most probable cell, and each query probes several of its most
probable cells. The number of probes is calibrated by searching a sample of the queries by brute
force and adding probes until the target recall is reached.

Indexed rows and queries are ignored if the id or vector is null, or if the vector is all zeros,
contains a null or non-finite value, or differs from the most common length. Duplicates count once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.arrays import (
    pack_binary_column,
    changes,
    sizes_to_offsets,
    ranges,
    run_offsets,
)
from runledger.llm.corpus import bounded_sample
from runledger.llm.routing import HierarchicalRouter, Router
from runledger.llm.workers import Batches, map_batches
from runledger.operators.top import top_n_per_group
from runledger.session import get_shuffle_partitions
from runledger.sources.scratch import materialize

BLOCK_ROWS = 8192
SAMPLE_SIZE = 8192

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 256
_MAX_RANKS_PER_BATCH = 1 << 21
_SAMPLES_PER_CELL = 32


@dataclass(frozen=True)
class VectorIndex:
    """All valid rows as (vec_id, embedding, cell), with the router and the row count per cell."""

    rows: DataFrame
    router: HierarchicalRouter
    cell_sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.router.outer.weights)


def _filter_valid_embeddings(
    rows: DataFrame, dimensions: int | None = None
) -> DataFrame:
    rows = rows.select(F.col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    )
    return rows if dimensions is None else rows.where(F.size("embedding") == dimensions)


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["embedding"]), np.float64).reshape(
        len(rows), -1
    )


def _count_rows_per_cell(rows: DataFrame, num_cells: int) -> np.ndarray:
    counts = dict(rows.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(num_cells)])


def _slice_batches(batches: Batches, size: int) -> Batches:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def build_index(
    embeddings: DataFrame, sample_size: int = SAMPLE_SIZE
) -> VectorIndex | None:
    """Index the valid (vec_id, embedding) rows, or return None if there are none.

    An index of n rows has about sqrt(n) / 4 cells. Each router is fitted on at most `sample_size`
    rows and has at most one cell per 32 sampled rows. Two levels of routers therefore support up to
    65,536 cells by default, which corresponds to 69 billion rows.
    """
    length_counts = (
        _filter_valid_embeddings(embeddings)
        .groupBy(F.size("embedding").alias("size"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "size").first()
    if most_common is None:
        return None
    dimensions, num_rows = most_common
    rows = _filter_valid_embeddings(embeddings, dimensions)
    sample = _to_embedding_matrix(bounded_sample(rows, sample_size, "vec_id"))
    target_levels, max_levels = (
        max(round(math.log2(num_cells)), 0)
        for num_cells in (math.sqrt(num_rows) / 4, len(sample) / _SAMPLES_PER_CELL)
    )
    outer = Router.fit(sample, min(target_levels, max_levels))
    router = HierarchicalRouter(
        outer, (Router.indifferent(dimensions, 0),) * outer.cells
    )
    if (inner_levels := min(target_levels - max_levels, max_levels)) > 0:
        sampled_rows = rows.where(
            F.pmod(F.xxhash64("vec_id"), F.lit(num_rows)) < sample_size * outer.cells
        )
        inner = _fit_subrouters(
            _assign_cells(sampled_rows, router), outer, inner_levels, sample_size
        )
        router = HierarchicalRouter(outer, inner)

    indexed = materialize(_assign_cells(rows, router))
    return VectorIndex(indexed, router, _count_rows_per_cell(indexed, router.cells))


def _assign_cells(rows: DataFrame, router: HierarchicalRouter) -> DataFrame:
    def assign(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(router.homes(_to_embedding_matrix(batch)), pa.int32())
            )

    return map_batches(rows, assign, f"{rows.schema.toDDL()}, cell int")


def _fit_subrouters(
    rows: DataFrame, outer: Router, levels: int, sample_size: int
) -> tuple[Router, ...]:
    """Fit one inner router per outer `cell` on the executors, using a sample of the cell's rows."""

    def fit(sample: pa.Table) -> pa.Table:
        router = Router.fit(_to_embedding_matrix(sample.sort_by("vec_id")), levels)
        packed = np.vstack([router.weights, router.bias]).astype(np.float32).tobytes()
        return pa.table({"cell": sample["cell"][:1], "router": [packed]})

    dimensions = len(outer.weights)
    partitioned = rows.repartition(outer.cells, "cell")
    samples = top_n_per_group(
        partitioned, ["cell"], [F.hash("vec_id"), "vec_id"], sample_size
    )
    fitted = samples.groupBy("cell").applyInArrow(fit, "cell int, router binary")
    routers = [Router.indifferent(dimensions, levels)] * outer.cells
    for outer_cell, packed in fitted.collect():
        params = np.frombuffer(packed, np.float32).reshape(dimensions + 1, -1)
        routers[outer_cell] = Router(params[:-1], params[-1])
    return tuple(routers)


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, sample_size: int = 256
) -> np.ndarray:
    """Estimate recall@k for 1, 2, ... probes from a sample of the queries.

    The ground truth comes from a blockwise brute-force search over all indexed rows.
    """
    queries = _filter_valid_embeddings(queries, index.dimensions)
    sample = bounded_sample(queries, sample_size, "vec_id").sort_by("vec_id")
    sample_broadcast = queries.sparkSession.sparkContext.broadcast(sample)

    def brute_force_search(batches: Batches) -> Batches:
        for block in _slice_batches(batches, BLOCK_ROWS):
            for matches, row_indices in _iter_top_k_matches(
                sample_broadcast.value, block, k
            ):
                yield matches.append_column("cell", block["cell"].take(row_indices))

    ground_truth = _top_k_per_query(
        map_batches(index.rows, brute_force_search, f"{_MATCH_SCHEMA}, cell int"), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(index.router.cells)
    cell_ranks = np.argsort(index.router.ranking(_to_embedding_matrix(sample)), axis=1)
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    true_cell_ranks = cell_ranks[query_indices, ground_truth["cell"].to_numpy()]
    return np.cumsum(np.bincount(true_cell_ranks, minlength=index.router.cells)) / len(
        true_cell_ranks
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    num_probes: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` rows in `num_probes` cells.

    A query probes additional cells if those contain too few rows, and never matches its own id.
    Ties are broken by the smaller vec_id. A task compares about `block_rows` rows with as many
    queries at a time, regardless of how skewed the cells are.
    """
    router = index.router
    cell_sizes = index.cell_sizes

    def route_queries(batches: Batches) -> Batches:
        for batch in _slice_batches(batches, _MAX_RANKS_PER_BATCH // router.cells + 1):
            ranking = router.ranking(_to_embedding_matrix(batch))
            rows_before = np.cumsum(cell_sizes[ranking], axis=1) - cell_sizes[ranking]
            is_probed = (np.arange(router.cells) < num_probes) | (rows_before <= k)
            is_probed &= cell_sizes[ranking] > 0
            cells = ranking[is_probed].astype(np.int32)
            yield batch.append_column(
                "cells",
                pa.ListArray.from_arrays(
                    sizes_to_offsets(is_probed.sum(axis=1)), cells
                ),
            )

    queries = _filter_valid_embeddings(queries, index.dimensions)
    routed = materialize(
        map_batches(
            queries, route_queries, f"{queries.schema.toDDL()}, cells array<int>"
        )
    )
    query_cells = routed.select("vec_id", "embedding", F.explode("cells").alias("cell"))

    def count_blocks(sizes: np.ndarray) -> Column:
        counts_csv = F.lit(",".join(map(str, sizes // block_rows + 1)))
        return F.get(F.split(counts_csv, ",").cast("array<int>"), "cell")

    def hash_to_block(num_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), num_blocks).cast("int")

    def explode_blocks(num_blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), num_blocks - 1))

    def group_by_tile(rows: DataFrame, row_block: Column, query_block: Column):
        tile_keys = ["cell", "row_block", "query_block"]
        rows = rows.withColumn("row_block", row_block).withColumn(
            "query_block", query_block
        )
        return rows.repartition(
            get_shuffle_partitions(rows.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    num_row_blocks = count_blocks(cell_sizes)
    num_query_blocks = count_blocks(_count_rows_per_cell(query_cells, router.cells))
    tiles = group_by_tile(
        query_cells, explode_blocks(num_row_blocks), hash_to_block(num_query_blocks)
    ).cogroup(
        group_by_tile(
            index.rows, hash_to_block(num_row_blocks), explode_blocks(num_query_blocks)
        )
    )
    top_matches = _top_k_per_query(
        tiles.applyInArrow(partial(_search_tile, k), _MATCH_SCHEMA), k
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Build an index and `search` it with the fewest probes that reach `target_recall`."""
    index = build_index(embeddings, sample_size)
    if index is None:
        empty_df = embeddings.sparkSession.range(0)
        return empty_df.selectExpr(
            "id AS query_id", "0 AS rank", "id AS vec_id", "0D AS score"
        )
    num_probes = (
        int(np.searchsorted(recall_by_probes(index, queries, k), target_recall)) + 1
    )
    return search(index, queries, k, num_probes)


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _search_tile(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_batches(
        [matches for matches, _ in _iter_top_k_matches(queries, rows, k)], schema
    )


def _select_candidate_rows(rows: pa.Table | pa.RecordBatch, k: int) -> np.ndarray:
    """Return row indices by ascending id. Only the first k + 1 equal vectors can be in a top k."""
    _, indices_by_id = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    vectors = _to_embedding_matrix(rows)[indices_by_id]
    packed = pack_binary_column(
        vectors.ravel(), np.arange(len(vectors) + 1) * vectors.shape[1]
    )
    vector_codes = packed.dictionary_encode().indices.to_numpy()
    candidates = np.argsort(vector_codes, kind="stable")[
        ranges(0, np.bincount(vector_codes)) <= k
    ]
    return indices_by_id[np.sort(candidates)]


def _iter_top_k_matches(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each query's top `k` matches in a block, along with their row indices in the block.

    A matrix product selects the candidates. Its rounding error depends on a row's position in the
    block, so candidates are rescored in a fixed summation order to make equal vectors tie exactly.
    """
    if not len(queries) or not len(rows):
        return
    row_indices = _select_candidate_rows(rows, k)
    vec_ids = rows["vec_id"].to_numpy()[row_indices]
    query_ids, query_indices = np.unique(
        queries["vec_id"].to_numpy(), return_index=True
    )
    vectors = _to_embedding_matrix(rows)[row_indices].T.copy()
    query_vectors = _to_embedding_matrix(queries)[query_indices]
    tolerance = 4 * len(vectors) * np.finfo(np.float64).eps * np.abs(vectors).max()
    effective_k = min(k, len(vec_ids))
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch_ids, batch_vectors = (
            array[start : start + _QUERY_BATCH_SIZE]
            for array in (query_ids, query_vectors)
        )
        is_self_match = batch_ids[:, None] == vec_ids
        products = np.where(is_self_match, -np.inf, batch_vectors @ vectors)
        cutoff = np.partition(products, -effective_k)[
            :, -effective_k
        ] - tolerance * np.abs(batch_vectors).sum(axis=1)
        query_pos, row_pos = np.nonzero(~(is_self_match | (products < cutoff[:, None])))

        scores = np.zeros(len(query_pos))
        for query_values, vector_values in zip(batch_vectors.T, vectors):
            scores += query_values[query_pos] * vector_values[row_pos]
        order = np.lexsort((-scores, query_pos))
        top_k = order[ranges(0, np.diff(run_offsets(changes(query_pos)))) < k]
        matches = {
            "query_id": batch_ids[query_pos[top_k]],
            "vec_id": vec_ids[row_pos[top_k]],
            "score": scores[top_k],
        }
        yield pa.record_batch(matches), row_indices[row_pos[top_k]]

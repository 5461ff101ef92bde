"""Exact Jaccard similarity within tiles: sets of documents small enough to fit in one task."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.arrays import changes, mix64, ranges, run_offsets
from runledger.llm.words import build_shingle_sets, split_words
from runledger.llm.workers import Batches, map_batches, chunk_text_batches

_COLUMN_BATCH_SIZE = 2048
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class TileConfig:
    """Similarity threshold, shingle width, and a tile's block size in documents and shingles."""

    threshold: Fraction
    width: int
    block_docs: int = 512
    block_shingles: int = 1 << 20

    def load(self) -> Column:
        """Return the block capacity a document uses: its `n_shingles`, clamped to a fixed range."""
        min_load = self.block_shingles // self.block_docs
        max_load = self.block_shingles // 2
        return F.least(F.greatest("n_shingles", F.lit(min_load)), F.lit(max_load))

    def blocks_for(self, load: Column) -> Column:
        """Return the number of blocks needed for the given load."""
        return F.ceil(load / self.block_shingles)

    def links(self, assignments: DataFrame, doc_texts: DataFrame) -> DataFrame:
        """Return edges between groups that have similar documents in the same tile.

        `assignments` has columns (tile, doc_id, group). The edges are those of a spanning forest,
        so each tile yields fewer edges than it has documents.
        """

        def compute_edges(batches: Batches) -> Batches:
            documents = (
                document
                for batch in chunk_text_batches(batches)
                for document in zip(
                    batch["tile"].to_pylist(),
                    batch["group"].to_pylist(),
                    build_shingle_sets(split_words(batch["text"]), self.width),
                )
            )
            edges = (
                edge
                for _, tile_docs in groupby(documents, itemgetter(0))
                for edge in self._forest(tile_docs)
            )
            for chunk in batched(edges, _EDGES_PER_BATCH):
                yield pa.record_batch(
                    list(np.array(chunk, np.int64).T), names=["a", "b"]
                )

        tile_texts = assignments.join(doc_texts, "doc_id").select(
            "tile", "group", "text"
        )
        tile_texts = tile_texts.repartition("tile").sortWithinPartitions("tile")
        return map_batches(tile_texts, compute_edges, "a long, b long")

    def _forest(self, tile_docs) -> set[tuple[int, int]]:
        _, groups, shingle_sets = zip(*sorted(tile_docs, key=itemgetter(1)))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection = intersection_sizes(shingle_sets)
        union = sizes[:, None] + sizes - intersection
        roots = _label_connected_components(
            self.threshold.denominator * intersection
            >= self.threshold.numerator * union
        )
        return {
            (group, groups[root])
            for group, root in zip(groups, roots)
            if group != groups[root]
        }


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of membership matrices.

    Elements found in only one set need no column, and elements that belong to exactly the same
    sets are collapsed into one weighted column.
    """
    sizes = [len(elements) for elements in sets]
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    set_ids = np.repeat(np.arange(len(sets), dtype=np.uint64), sizes)[order]
    offsets = run_offsets(changes(elements[order]))
    counts = np.diff(offsets)
    shared = np.flatnonzero(counts > 1)
    membership_hashes = np.add.reduceat(mix64(set_ids + 1), offsets[:-1])[shared]
    _, representatives, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )

    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, len(representatives), _COLUMN_BATCH_SIZE):
        chunk = slice(start, start + _COLUMN_BATCH_SIZE)
        columns = shared[representatives[chunk]]
        membership = np.zeros((len(sets), len(columns)))
        row_indices = set_ids[ranges(offsets[columns], counts[columns])]
        membership[row_indices, np.repeat(np.arange(len(columns)), counts[columns])] = 1
        intersections += (membership * weights[chunk]) @ membership.T
    np.fill_diagonal(intersections, sizes)
    return intersections.astype(np.int64)


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its component. The diagonal must be all true."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = labels[np.where(adjacency, labels, len(labels)).min(axis=1)]
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels

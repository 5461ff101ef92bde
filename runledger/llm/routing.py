"""Learned partitioning of a vector space (Dong et al., "Learning Space Partitions", 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A softmax
classifier is then trained on the sample to predict which partitions hold a vector's neighbours. This
extends the partitioning to all vectors and ranks the partitions to probe for a query. One sample
supports a limited number of partitions, so to get more, each is subdivided by a second-level
classifier trained on its own sample.
"""

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 10

_ROWS_PER_BATCH = 256
_SMOOTHING_STEPS = 40
_REFINING_STEPS = 10
_TRAINING_STEPS = 100


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm. A query's norm does not affect its inner-product neighbours."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_knn_graph(points: np.ndarray, degree: int = GRAPH_DEGREE) -> np.ndarray:
    """Return the indices of each point's `degree` nearest neighbours, normally including itself."""
    degree = min(degree, len(points))
    batches = (
        points[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(points), _ROWS_PER_BATCH)
    )
    return np.concatenate(
        [
            np.argpartition(batch @ points.T, -degree)[:, -degree:].copy()
            for batch in batches
        ]
    )


def partition_graph(graph: np.ndarray, levels: int) -> np.ndarray:
    """Recursively bisect the graph `levels` times and return each node's partition id.

    Partition sizes differ by at most 1. Smoothing random values along a partition's edges
    approximates its Fiedler vector, and splitting that at the median gives a low-cost cut. The cut
    is refined by moving nodes toward the side with most of their neighbours and splitting again.
    """
    num_nodes = len(graph)
    nodes = np.repeat(np.arange(num_nodes), graph.shape[1])
    edges = np.array([np.append(nodes, graph), np.append(graph, nodes)])
    partition_ids = np.zeros(num_nodes, np.int64)
    rng = np.random.default_rng(0)
    for _ in range(levels):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        values = rng.normal(size=num_nodes)
        for _ in range(_SMOOTHING_STEPS):
            values = _smooth_values(values, edges)
            values -= (
                np.bincount(partition_ids, values)
                / np.maximum(np.bincount(partition_ids), 1)
            )[partition_ids]
        for _ in range(_REFINING_STEPS):
            values = _smooth_values(_split_at_median(values, partition_ids), edges)
        partition_ids = 2 * partition_ids + _split_at_median(values, partition_ids)
    return partition_ids


def _smooth_values(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Move each node's value 80% of the way to the mean over itself and its neighbours."""
    totals = values + np.bincount(edges[0], values[edges[1]], len(values))
    return 0.2 * values + 0.8 * totals / (
        1 + np.bincount(edges[0], minlength=len(values))
    )


def _split_at_median(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    sizes = np.bincount(partition_ids)
    ranks = np.empty(len(partition_ids), np.int64)
    ranks[np.lexsort((values, partition_ids))] = np.arange(len(partition_ids))
    return (ranks >= (np.cumsum(sizes) - sizes // 2)[partition_ids]).astype(np.int64)


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps normalized vectors to partition cells."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int) -> "Router":
        """Fit 2**levels cells, using the cell distribution of a point's neighbours as its soft label."""
        points = normalize_vectors(sample)
        graph = build_knn_graph(points)
        targets = np.zeros((len(points), 1 << levels), np.float32)
        for neighbour_cells in partition_graph(graph, levels)[graph].T:
            targets[np.arange(len(points)), neighbour_cells] += 1 / graph.shape[1]

        # Whiten the inputs so that one learning rate works for every direction and dataset.
        mean = points.mean(axis=0)
        variances, eigenvectors = np.linalg.eigh(
            (points - mean).T @ (points - mean) / len(points)
        )
        whitening = eigenvectors / np.sqrt(
            np.abs(variances) + 0.01 * variances.mean() + 1e-12
        )
        inputs = np.column_stack(
            [(points - mean) @ whitening, np.ones(len(points), np.float32)]
        )
        weights = velocity = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
        for _ in range(_TRAINING_STEPS):
            logits = inputs @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
            velocity = 0.9 * velocity - 2 * inputs.T @ errors / len(points)
            weights = weights + velocity
        coefficients = whitening @ weights[:-1]
        return cls(coefficients, weights[-1] - mean @ coefficients)

    @classmethod
    def indifferent(cls, dimensions: int, levels: int) -> "Router":
        """Create a router that predicts a uniform distribution over its 2**levels cells."""
        return cls(np.zeros((dimensions, 1 << levels)), np.zeros(1 << levels))

    @property
    def cells(self) -> int:
        return len(self.bias)

    def log_chances(self, points: np.ndarray) -> np.ndarray:
        """Return per-cell log probabilities for each point, as output by `normalize_vectors`."""
        logits = points.astype(np.float64) @ self.weights + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class HierarchicalRouter:
    """A two-level router: `outer` selects a region, and that region's `inner` router selects a cell.

    Every region has the same number of cells.
    """

    outer: Router
    inner: tuple[Router, ...]

    @property
    def cells(self) -> int:
        return self.outer.cells * self.inner[0].cells

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable cell within its most probable region."""
        points = normalize_vectors(vectors)
        regions = self.outer.log_chances(points).argmax(axis=1)
        cells = regions * self.inner[0].cells
        for region in np.unique(regions):
            in_region = regions == region
            cells[in_region] += (
                self.inner[region].log_chances(points[in_region]).argmax(axis=1)
            )
        return cells

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all cell ids for each vector, ordered by descending probability."""
        points = normalize_vectors(vectors)
        inner_log_probs = np.stack(
            [router.log_chances(points) for router in self.inner], axis=1
        )
        joint_log_probs = inner_log_probs + self.outer.log_chances(points)[:, :, None]
        return np.argsort(
            -joint_log_probs.reshape(len(points), self.cells), axis=1, kind="stable"
        )

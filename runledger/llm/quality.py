"""Document quality scoring from pairwise preferences, using the Bradley-Terry model.

A document's strength is a weighted sum of its features (see `extract_text_features`), and the
log-odds that one document is preferred to another is the difference of their strengths. The weights
are therefore fitted with a logistic loss on feature differences. Strengths only rank documents; the
pass/fail cutoff is a quantile of the strengths over the whole corpus.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.arrays import (
    pack_binary_column,
    unpack_binary_column,
    sizes_to_offsets,
)
from runledger.llm.corpus import bounded_sample, select_text_bytes, anti_join_docs
from runledger.llm.text_features import FEATURES, extract_text_features
from runledger.llm.workers import map_texts
from runledger.operators.top import first_per_group
from runledger.sources.scratch import materialize

PASSING_SCORE = 0.3

# Quantiles are computed from a fixed-width histogram of strengths with at most 65,537 bins.
_HISTOGRAM_BIN_WIDTH = 1 / 256
_MAX_HISTOGRAM_BIN = 1 << 15

# Prevents standardization from giving huge weights to features that are nearly constant in training.
_MIN_FEATURE_SPREAD = 0.02


class QualityCutoff(NamedTuple):
    """A `strength` threshold and the fraction of the corpus (`share`) that falls below it."""

    share: float
    strength: float


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, quality) row per document whose non-null labels are all 0 or all 1."""
    valid_labels = labels.select("doc_id", "quality").where(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    min_max = F.min("quality").alias("quality"), F.max("quality").alias("top")
    return (
        valid_labels.groupBy("doc_id").agg(*min_max).where("quality = top").drop("top")
    )


def build_preference_pairs(
    labels: DataFrame, max_examples: int = 20_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build (better, worse) pairs of a positive (`quality` 1) and a negative (`quality` 0) document.

    At most `max_examples` documents per class are sampled by a hash of their ids. Each appears in
    at least `pairs_per_doc` pairs. The result is empty if only one class is present.
    """
    consistent_labels = materialize(_get_consistent_labels(labels))
    class_dfs = (consistent_labels.where(F.col("quality") == label) for label in (1, 0))
    positives, negatives = (
        bounded_sample(df, max_examples, "doc_id")[0].to_numpy() for df in class_dfs
    )
    num_pairs = (
        pairs_per_doc * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    worse = np.random.default_rng(0).permutation(np.resize(negatives, num_pairs))
    pairs = pa.table({"better": np.resize(positives, num_pairs), "worse": worse})
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    docs: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 100_000,
    l2_penalty: float = 1e-3,
) -> np.ndarray:
    """Fit one weight per feature on at most `max_pairs` (better, worse) pairs of doc ids.

    Pairs with a null or unknown doc id are skipped. If no pairs remain, all weights are 0.
    """
    spark = docs.sparkSession
    training_pairs = pairs.select(
        F.col("better").cast("long"), F.col("worse").cast("long")
    ).dropna()
    training_pairs = bounded_sample(training_pairs, max_pairs, "better", "worse")
    pair_ids = np.array([column.to_numpy() for column in training_pairs.columns])
    training_ids = spark.createDataFrame(pa.table({"doc_id": np.unique(pair_ids)}))

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        offsets = np.arange(len(batch) + 1) * len(FEATURES)
        features = pack_binary_column(
            extract_text_features(batch["text"]).ravel(), offsets
        )
        return {"doc_id": batch["doc_id"], "features": features}

    examples = select_text_bytes(docs).join(
        F.broadcast(training_ids), "doc_id", "left_semi"
    )
    examples = map_texts(examples, featurize_batch, "doc_id long, features binary")
    examples = (
        first_per_group(examples, ["doc_id"], ["features"]).toArrow().sort_by("doc_id")
    )
    doc_ids = examples["doc_id"].to_numpy()
    features = unpack_binary_column(examples["features"], np.float64)[0].reshape(
        -1, len(FEATURES)
    )
    better, worse = np.searchsorted(
        doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    if not len(better):
        return np.zeros(len(FEATURES))
    scale = features.std(axis=0) + _MIN_FEATURE_SPREAD
    return (
        _fit_bradley_terry((features[better] - features[worse]) / scale, l2_penalty)
        / scale
    )


def _fit_bradley_terry(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimize the L2-regularized mean of log(1 + exp(-w . difference)) by damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + l2_penalty / 2 * weights @ weights
        )

    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    while True:
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - differences.T @ error_prob / num_pairs
        hessian = (
            (differences.T * error_prob * (1 - error_prob)) @ differences / num_pairs
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(num_features), gradient)
        if step @ gradient < 1e-12:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step


def compute_strengths(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return (doc_id, strength) for each row, computed only from that row's full text."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        strength = (extract_text_features(batch["text"]) * weights).sum(axis=1)
        return {"doc_id": batch["doc_id"], "strength": strength}

    return map_texts(
        select_text_bytes(docs), score_batch, "doc_id long, strength double"
    )


def compute_quantile_cutoff(
    strengths: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> QualityCutoff:
    """Compute a strength cutoff as a quantile of all (doc_id, strength) rows.

    With `reject_share`, use the highest quantile that rejects at most that fraction. Otherwise
    minimize the misclassification cost on labelled documents: a false negative costs
    1 - `PASSING_SCORE` and a false positive costs `PASSING_SCORE`. Ties are never split.
    """
    bin_expr = f"greatest(least(floor(strength / {_HISTOGRAM_BIN_WIDTH}), {_MAX_HISTOGRAM_BIN}), -{_MAX_HISTOGRAM_BIN}) AS step"
    label_counts = (F.count_if(F.col("quality") == label) for label in (1, 0))
    histogram = strengths.join(
        _get_consistent_labels(labels), "doc_id", "left"
    ).groupBy(F.expr(bin_expr))
    histogram = histogram.agg(F.count("*"), *label_counts).toArrow().sort_by("step")
    bins, totals, positives, negatives = (
        column.to_numpy() for column in histogram.columns
    )
    if not len(bins):
        return QualityCutoff(0.0, 0.0)

    # Candidate cutoff i rejects the first i bins and can lie anywhere from lower[i] to upper[i].
    cumulative_shares = sizes_to_offsets(totals) / totals.sum()
    lower = np.append(bins[0] - 1, bins + 1)
    upper = np.append(bins, bins[-1] + 2)
    if reject_share is not None:
        best_indices = [np.searchsorted(cumulative_shares, reject_share, "right") - 1]
    elif positives.any() and negatives.any():
        costs = (1 - PASSING_SCORE) * sizes_to_offsets(
            positives
        ) - PASSING_SCORE * sizes_to_offsets(negatives)
        best_indices = np.flatnonzero(costs == costs.min())
    else:
        best_indices = [0]
    midpoint = (lower[best_indices[0]] + upper[best_indices[-1]]) // 2
    return QualityCutoff(
        float(cumulative_shares[np.searchsorted(bins, midpoint)]),
        float(midpoint * _HISTOGRAM_BIN_WIDTH),
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = 20_000,
) -> DataFrame:
    """Train on `labels` (doc_id, quality) and return (doc_id, score, predicted) for each row.

    The score ranges from 0 to 1, increases with strength, and equals `PASSING_SCORE` at the cutoff
    from `compute_quantile_cutoff`. `predicted` is 1 at or above the cutoff and 0 below it. The
    ranker is fitted on at most `max_examples` documents per class; the quantile uses all documents.

    Null text is treated as empty, and identical texts get the same score. Null and conflicting
    labels are ignored. Training requires both classes; without them every document passes.
    """
    weights = fit_ranker(docs, build_preference_pairs(labels, max_examples))
    strengths = materialize(compute_strengths(docs, weights))
    cutoff = compute_quantile_cutoff(strengths, labels, reject_share)
    log_odds = (
        F.col("strength")
        - cutoff.strength
        + math.log(PASSING_SCORE / (1 - PASSING_SCORE))
    )
    score = 1 / (1 + F.exp(-log_odds))
    predicted = (score >= PASSING_SCORE).cast("int")
    return strengths.select(
        "doc_id", score.alias("score"), predicted.alias("predicted")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Return the documents that pass `score_quality`, preserving all columns."""
    return anti_join_docs(
        docs, score_quality(docs, labels, reject_share).where("predicted = 0")
    )

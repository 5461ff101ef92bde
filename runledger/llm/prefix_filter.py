"""Prefix filtering (Bayardo et al., 2007): join keys that any two similar shingle sets must share.

Sort all shingles in a global order. Sets x and y with Jaccard similarity t share at least t|x| and
at least t(|x| + |y|) / (1 + t) shingles, so both must have that many left from their first common
shingle onward. This holds for any order, but prunes the most candidates when rare shingles come
first, so the order is based on approximate frequencies from a fixed-size table of hashed counts.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.arrays import ranges
from runledger.llm.words import build_shingle_sets, split_words
from runledger.llm.workers import map_texts
from runledger.operators.joins import lookup
from runledger.sources.scratch import materialize

NUM_COUNT_BUCKETS = 1 << 18


def build_prefix_keys(
    docs: DataFrame, threshold: Fraction, shingle_size: int
) -> DataFrame:
    """Explode each row by the shingles (`key`) that could be its first match with a similar row.

    `docs` must have `text` and `n_shingles` columns. All columns except `text` are preserved.
    """
    bucket_counts = docs.sparkSession.sparkContext.broadcast(
        _count_shingles_by_bucket(docs, shingle_size)
    )

    def explode_prefixes(batch: pa.RecordBatch) -> dict:
        prefixes = []
        for shingles in build_shingle_sets(split_words(batch["text"]), shingle_size):
            rarest_first = np.argsort(
                bucket_counts.value[shingles % NUM_COUNT_BUCKETS], kind="stable"
            )
            max_unmatched = len(shingles) - math.ceil(threshold * len(shingles))
            prefixes.append(shingles[rarest_first[: max_unmatched + 1]])
        sizes = np.array([len(prefix) for prefix in prefixes])
        rows = batch.drop_columns("text").take(np.repeat(np.arange(len(batch)), sizes))
        key_columns = {
            "key": np.concatenate(prefixes).view(np.int64),
            "skipped": ranges(0, sizes),
        }
        return dict(zip(rows.column_names, rows.columns)) | key_columns

    schema = f"{docs.drop('text').schema.toDDL()}, key long, skipped long"
    prefixes = materialize(map_texts(docs, explode_prefixes, schema))
    key_stats = prefixes.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("n_shingles").alias("smallest")
    )
    numerator, denominator = threshold.as_integer_ratio()
    positional_filter = f"(n_shingles - skipped) * {numerator + denominator} >= (n_shingles + smallest) * {numerator}"
    candidates = lookup(prefixes, key_stats.where("holders > 1"), ["key"])
    return materialize(
        candidates.where(positional_filter).drop("skipped", "holders", "smallest")
    )


def _count_shingles_by_bucket(docs: DataFrame, shingle_size: int) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> dict:
        shingles = np.concatenate(
            build_shingle_sets(split_words(batch["text"]), shingle_size)
        )
        buckets, counts = np.unique(
            (shingles % NUM_COUNT_BUCKETS).view(np.int64), return_counts=True
        )
        return {"counter": buckets, "count": counts}

    by_bucket = map_texts(
        docs.select("text"), count_batch, "counter long, count long"
    ).groupBy("counter")
    buckets, counts = (
        column.to_numpy() for column in by_bucket.sum("count").toArrow().columns
    )
    return np.bincount(buckets, counts, NUM_COUNT_BUCKETS)

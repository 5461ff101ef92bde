"""Near-duplicate clustering using Circulant MinHash, LSH banding and exact Jaccard verification.

1. Each document is sketched once. Documents with identical shingle sets share one representative.
2. LSH buckets with the same minimum doc_id (the hub) are merged into a neighbourhood, so a text is
   shuffled once per neighbourhood instead of once per band.
3. A task verifies a neighbourhood on the full shingle sets and emits a spanning forest instead of
   all pairs. An oversized neighbourhood is split into blocks, and a few pivot documents are
   replicated to every block to connect them.
4. If an oversized neighbourhood is still not fully connected, an exact prefix filter finds the
   remaining candidates for cross-block matches, which are then verified per pair of blocks.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.corpus import semi_join_docs, select_text_bytes, anti_join_docs
from runledger.llm.jaccard_tiles import TileConfig
from runledger.llm.minhash import CirculantMinHash
from runledger.llm.prefix_filter import build_prefix_keys
from runledger.llm.words import build_shingle_sets, split_words
from runledger.llm.workers import map_texts
from runledger.operators.components import connected_components
from runledger.operators.joins import lookup
from runledger.operators.top import first_per_group
from runledger.sources.scratch import ScratchScope, materialize

NUM_PIVOT_DOCS = 8

_MEMBER_COLUMNS = ("doc_id", "n_shingles", "group")


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, block_docs: int = 512
) -> DataFrame:
    """Cluster near duplicates, returning (doc_id, n_shingles, component_id, kept) for each row.

    Two documents match if the Jaccard similarity of their sets of `width`-word shingles (see
    `words`) is at least `threshold`. A component is identified by its smallest doc_id, which is the
    document kept. LSH misses a match with probability at most 1e-6; there are no false positives.
    `block_docs` controls task size and does not affect the result.

    A null text, or one without words, has no shingles and matches nothing. Duplicate rows each get
    an output row, and rows that share a doc_id are a single node in the graph.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    tile_config = TileConfig(Fraction(threshold).limit_denominator(), width, block_docs)
    doc_texts = select_text_bytes(docs)
    with ScratchScope() as scope:
        sketches = materialize(
            _compute_minhash_signatures(
                doc_texts, CirculantMinHash.for_threshold(threshold), width
            )
        )
        representatives = materialize(
            sketches.where("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
            .withColumn("group", F.col("doc_id"))
        )
        buckets = representatives.select(
            *_MEMBER_COLUMNS, F.explode("bands").alias("key")
        )
        groups = representatives.select("digest", "group")
        for merges in _compute_cluster_merges(
            materialize(_build_candidate_neighbourhoods(buckets)),
            doc_texts,
            tile_config,
        ):
            groups = _apply_cluster_merges(groups, merges)
        component_id = F.coalesce("group", "doc_id")
        return scope.keep(
            lookup(sketches, groups, ["digest"], "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id, with all columns."""
    id_stats = cluster_near_duplicates(docs, threshold, width).groupBy("doc_id")
    id_stats = id_stats.agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept"))
    duplicate_ids = materialize(id_stats.where("rows > 1 OR NOT kept"))
    repeated_rows = semi_join_docs(docs, duplicate_ids.where("kept")).select(
        "doc_id", F.struct("*").alias("row")
    )
    deduplicated = first_per_group(
        repeated_rows, ["doc_id"], [F.col("row.text")]
    ).select("row.*")
    return anti_join_docs(docs, duplicate_ids).union(deduplicated)


def _compute_minhash_signatures(
    doc_texts: DataFrame, minhash: CirculantMinHash, width: int
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(split_words(batch["text"]), width)
        band_keys = minhash.band_keys(shingle_sets)
        offsets = np.arange(len(shingle_sets) + 1) * minhash.bands
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "bands": pa.ListArray.from_arrays(offsets, band_keys.ravel()),
        }

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    return map_texts(doc_texts, sketch_batch, schema)


def _compute_cluster_merges(
    members: DataFrame, doc_texts: DataFrame, tile_config: TileConfig
) -> list[DataFrame]:
    """Return (node, component) mappings that, applied in order, map documents to their clusters."""
    num_blocks = tile_config.blocks_for(F.sum(tile_config.load())).alias("blocks")
    hub_sizes = members.groupBy("hub").agg(F.count("*").alias("docs"), num_blocks)
    hub_sizes = materialize(hub_sizes.where("blocks > 1"))
    doc_texts = materialize(semi_join_docs(doc_texts, members))
    merges = [
        connected_components(
            tile_config.links(_build_pivot_tiles(members, hub_sizes), doc_texts)
        )
    ]
    if hub_sizes.isEmpty():
        return merges

    oversized = _apply_cluster_merges(
        members.join(hub_sizes, "hub", "left_semi"), merges[0]
    )
    unresolved = (
        _filter_multi_group_buckets(oversized.withColumnRenamed("hub", "key"))
        .select(*_MEMBER_COLUMNS)
        .distinct()
    )
    unresolved = materialize(unresolved.join(doc_texts, "doc_id"))
    doc_texts = unresolved.select("doc_id", "text")
    candidates = materialize(
        _build_candidate_neighbourhoods(
            build_prefix_keys(unresolved, tile_config.threshold, tile_config.width)
        )
    )
    if candidates.isEmpty():
        return merges
    return [
        *merges,
        connected_components(
            tile_config.links(
                _build_block_pair_tiles(candidates, tile_config), doc_texts
            )
        ),
    ]


def _apply_cluster_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = lookup(df, merges.withColumnRenamed("node", "group"), ["group"], "left")
    return joined.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )


def _filter_multi_group_buckets(buckets: DataFrame) -> DataFrame:
    """Keep rows whose `key` spans multiple groups, adding the key's minimum doc_id as `hub`."""
    hubs = buckets.groupBy("key").agg(
        F.min("doc_id").alias("hub"),
        (F.min("group") < F.max("group")).alias("is_mixed"),
    )
    return lookup(buckets, hubs.where("is_mixed").drop("is_mixed"), ["key"])


def _build_candidate_neighbourhoods(buckets: DataFrame) -> DataFrame:
    return (
        _filter_multi_group_buckets(buckets).select("hub", *_MEMBER_COLUMNS).distinct()
    )


def _hash_bucket(num_buckets: Column | str, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", *salt_cols), num_buckets)


def _build_pivot_tiles(members: DataFrame, oversized_hubs: DataFrame) -> DataFrame:
    block_ids = (
        F.when(F.col("blocks").isNull(), F.array(F.lit(0)))
        .when(
            _hash_bucket("docs", "hub") < NUM_PIVOT_DOCS,
            F.expr("sequence(0, blocks - 1)"),
        )
        .otherwise(F.array(_hash_bucket("blocks")))
    )
    assignments = members.join(oversized_hubs, "hub", "left").withColumn(
        "block", F.explode(block_ids)
    )
    return assignments.select(
        F.xxhash64("hub", "block").alias("tile"), "doc_id", "group"
    )


def _build_block_pair_tiles(members: DataFrame, tile_config: TileConfig) -> DataFrame:
    """Build two-block tiles that compare the documents outside a neighbourhood's largest group
    with each other and with that group. Pairs within the largest group need no comparison.
    """
    group_loads = members.groupBy("hub", "group").agg(
        F.sum(tile_config.load()).alias("load")
    )
    layouts = group_loads.groupBy("hub").agg(
        F.max(F.struct("load", "group"))["group"].alias("largest"),
        tile_config.blocks_for(F.max("load")).alias("inside"),
        tile_config.blocks_for(F.sum("load") - F.max("load")).alias("outside"),
    )
    in_largest_group = F.col("group") == F.col("largest")
    block_id = F.when(
        in_largest_group, F.col("outside") + _hash_bucket("inside")
    ).otherwise(_hash_bucket("outside"))
    num_partners = F.col("outside") + F.when(in_largest_group, 0).otherwise(
        F.col("inside")
    )
    assignments = lookup(members, layouts, ["hub"]).select(
        "*",
        block_id.alias("block"),
        F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
    )
    tile_id = F.xxhash64(
        "hub", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return assignments.where("block != partner").select(
        tile_id.alias("tile"), "doc_id", "group"
    )

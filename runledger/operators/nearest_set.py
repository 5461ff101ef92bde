"""Approximate nearest-neighbour search for sets by Jaccard similarity, within each block.

Implements a MinHash forest (Bawa et al., "LSH Forest", 2005). In each tree, the members of every
set are hashed and sorted into a signature, and the sets are sorted by signature. Similar sets tend
to share a longer signature prefix, so a probe is compared only with the nearest candidate on
either side. One of them shares the longest MinHash band with the probe.

The number of trees grows with the fourth root of a block's candidate count, to maintain recall as
blocks get larger. Identical sets are deduplicated first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import lookup
from runledger.operators.scan import (
    next_non_null,
    previous_non_null,
    with_window_calculations,
)
from runledger.operators.top import first_per_group
from runledger.session import get_shuffle_partitions
from runledger.sources.scratch import ScratchScope, materialize

TREES_PER_ROOT = 8


def find_nearest_sets(
    owners: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Return (owner, block, match, similarity) for every non-empty probe set.

    `owners` has (owner, block, is_probe) and `members` has distinct (owner, member). The match is
    the best candidate found, with its exact similarity, or null if none reaches `threshold`.
    """
    with ScratchScope() as scope:
        sets = materialize(build_hashed_sets(owners, members))
        distinct_sets = materialize(first_per_group(sets, ["set_id"], ["owner"]))
        candidates = distinct_sets.selectExpr(
            "set_id AS match_id", "owner AS match", "members AS theirs"
        )
        overlap = F.size(F.array_intersect("members", "theirs"))
        scored_pairs = (
            lookup(generate_candidate_pairs(distinct_sets), candidates, ["match_id"])
            .join(distinct_sets.select("set_id", "members"), "set_id")
            .withColumn(
                "similarity", overlap / (F.size("members") + F.size("theirs") - overlap)
            )
        )
        best_matches = first_per_group(
            scored_pairs, ["set_id"], [F.desc("similarity"), "match"]
        )
        best_matches = best_matches.where(F.col("similarity") >= threshold).select(
            "set_id", "match", "similarity"
        )
        probe_matches = lookup(sets.where("is_probe"), best_matches, ["set_id"], "left")
        return scope.keep(probe_matches.select("owner", "block", "match", "similarity"))


def build_hashed_sets(owners: DataFrame, members: DataFrame) -> DataFrame:
    """Return the owners with their hashed `members` and a `set_id`.

    Identical sets with the same `block` and `is_probe` get the same `set_id`.
    """
    hashes = F.sort_array(F.collect_set(F.xxhash64("member"))).alias("members")
    set_id = F.unhex(F.md5(F.to_json(F.struct("block", "is_probe", "members"))))
    return owners.join(members.groupBy("owner").agg(hashes), "owner").withColumn(
        "set_id", set_id
    )


def generate_candidate_pairs(sets: DataFrame) -> DataFrame:
    """Return distinct (set_id, match_id) pairs, at most two per distinct probe and tree."""
    block_stats = sets.groupBy("block").agg(
        F.count_if("is_probe").alias("probes"),
        F.ceil(TREES_PER_ROOT * F.pow(F.count_if(~F.col("is_probe")), 0.25)).alias(
            "trees"
        ),
    )
    # Each row is exploded once per tree, so Spark must not size these partitions by their input.
    eligible_sets = lookup(
        sets, block_stats.where("probes > 0 AND trees > 0"), ["block"]
    )
    eligible_sets = materialize(
        eligible_sets.repartition(get_shuffle_partitions(sets.sparkSession), "set_id")
    )
    signatures = eligible_sets.withColumn(
        "tree", F.explode(F.sequence(F.lit(1), "trees"))
    ).selectExpr(
        "xxhash64(block, tree) AS tree",
        "sort_array(transform(members, member -> hash(member, tree))) AS path",
        "if(is_probe, set_id, NULL) AS probe",
        "if(is_probe, NULL, set_id) AS candidate",
    )
    neighbours = {
        "before": previous_non_null("candidate"),
        "after": next_non_null("candidate"),
    }
    signature_count = eligible_sets.agg(F.zeroifnull(F.sum("trees"))).first()[0]
    return (
        with_window_calculations(
            signatures, ["tree"], ["path", "probe"], neighbours, signature_count
        )
        .where("probe IS NOT NULL")
        .selectExpr(
            "probe AS set_id",
            "explode(array_compact(array(before, after))) AS match_id",
        )
        .distinct()
    )

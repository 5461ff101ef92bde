"""Operations on sets stored as (owner, member) rows, without collecting any set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import lookup
from runledger.session import get_shuffle_partitions
from runledger.sources.scratch import materialize

PAIR_BLOCK_SIZE = 1_000


def compute_set_fingerprints(
    df: DataFrame, owner_col: str, member_cols: Sequence[str]
) -> DataFrame:
    """Return one row per owner with its `set_size` and a `fingerprint` that identical sets share.

    Members must be unique per owner. The fingerprint is the size and two independent 64-bit
    hashes, combined by XOR so that row order is irrelevant and map tasks can pre-aggregate. The
    collision probability for two different sets is about 2^-128.
    """
    size = F.count("*")
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), *member_cols)).alias(seed)
        for seed in ("high", "low")
    ]
    fingerprint = F.struct(size.alias("size"), *hashes)
    return df.groupBy(owner_col).agg(
        size.alias("set_size"), fingerprint.alias("fingerprint")
    )


def count_co_occurrences(
    df: DataFrame,
    owner_col: str,
    member_col: str,
    block_size: int = PAIR_BLOCK_SIZE,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Count the `shared` owners of each co-occurring member pair with `first` < `second`.

    Only pairs that appear in the result are generated. Identical sets are deduplicated and weighted
    by their number of owners. A set larger than `block_size` is hashed into blocks, and each pair
    of blocks gets its own join key, which spreads the set's pairs across the cluster.

    `figures` optionally provides per-owner metrics, which are also summed over the shared owners.
    """
    sets = compute_set_fingerprints(df, owner_col, [member_col]).where("set_size > 1")
    metric_cols = [] if figures is None else figures.drop(owner_col).columns
    metric_sums = [F.sum(name).alias(name) for name in metric_cols]
    distinct_sets = (
        (sets if figures is None else sets.join(figures, owner_col))
        .groupBy("fingerprint", "set_size")
        .agg(
            F.min(owner_col).alias(owner_col),
            F.count("*").alias("owners"),
            *metric_sums,
        )
        .select(
            owner_col,
            "owners",
            *metric_cols,
            F.ceil(F.col("set_size") / block_size).alias("blocks"),
        )
    )
    salted = materialize(
        lookup(df.select(owner_col, member_col), distinct_sets, [owner_col]).select(
            owner_col,
            member_col,
            "owners",
            F.pmod(F.xxhash64(member_col), "blocks").alias("own_block"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other_block"),
            *metric_cols,
        )
    )
    left = salted.toDF(
        owner_col, "first", "owners", "first_block", "second_block", *metric_cols
    )
    right = salted.drop("owners", *metric_cols).toDF(
        owner_col, "second", "second_block", "first_block"
    )
    join_keys = [owner_col, "first_block", "second_block"]
    # The join output is far larger than its input, so Spark must not size partitions by the input.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    pairs = (
        left.repartition(num_partitions, *join_keys)
        .join(right, join_keys)
        .where("first < second")
    )
    return pairs.groupBy("first", "second").agg(
        F.sum("owners").alias("shared"), *metric_sums
    )

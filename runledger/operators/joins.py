"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum bitmap size, in 64-bit words, for `selective_lookup` and `split_by_bloom_filter`.
_BITMAP_WORDS = 1 << 21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose join keys may be heavily skewed, to a per-key lookup table.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides of the join come
    directly from a shuffle. A table that was just grouped or joined on the key needs no shuffle,
    which would leave the hot key in one task. Rewriting its keys as `greatest(key, key)` preserves
    their values but hides that partitioning. Spark still broadcasts the table if it is small enough.
    """
    rekeyed_df = table.withColumns({key: F.greatest(key, key) for key in on})
    return rows.join(rekeyed_df, list(on), how)


def selective_lookup(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner `lookup` optimized for few matching rows. The join key types must match.

    `table` is read twice and may be too large to broadcast. A bounded bitmap of its keys is
    broadcast instead, and filters out most non-matching rows before the shuffle. A denser bitmap
    only raises the false positive rate; the result is the same.
    """
    if rows.select(*on).dtypes != table.select(*on).dtypes:
        raise TypeError(f"both tables must have the same types in {', '.join(on)}")
    key_hash = F.xxhash64(*on)
    word_idx = F.pmod(key_hash, F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.expr("1L"), F.shiftrightunsigned(key_hash, 58).cast("int")
    )
    bitmap_df = table.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    may_match = (word_idx == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return lookup(rows.join(F.broadcast(bitmap_df), may_match, "left_semi"), table, on)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, *probe_exprs: str, words: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches without shuffling them.

    `keys_df` has one column, and each probe is a SQL expression of the same type. The first result
    has every row where any probe matches a key, plus a few false positives. Rows with equal probe
    values always end up in the same result. A bitmap with fewer `words` is cheaper to broadcast
    but has a higher false positive rate.
    """
    word_idx = F.expr(f"pmod(_hash, {words or _BITMAP_WORDS}) AS _word")
    mask_sql = " | ".join(
        f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (46, 52, 58)
    )
    key_hashes_df = keys_df.select(F.xxhash64(*keys_df.columns).alias("_hash"))
    bitmap_df = F.broadcast(
        key_hashes_df.groupBy(word_idx).agg(F.expr(f"bit_or({mask_sql}) AS _bits"))
    )
    is_hit = F.expr(f"_hit OR (_bits & ({mask_sql})) <=> ({mask_sql})")
    flagged_df = rows.withColumn("_hit", F.lit(False))
    for probe_expr in probe_exprs:
        hashed_df = flagged_df.selectExpr(
            "*", f"xxhash64({probe_expr}) AS _hash"
        ).select("*", word_idx)
        flagged_df = hashed_df.join(bitmap_df, "_word", "left").withColumn(
            "_hit", is_hit
        )
        flagged_df = flagged_df.drop("_hash", "_word", "_bits")
    return flagged_df.where("_hit").drop("_hit"), flagged_df.where("NOT _hit").drop(
        "_hit"
    )


def skew_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join two DataFrames where the right side may be heavily skewed on the join key.

    Spark cannot split a hot key on the right side of a left join, but it can in an inner join.
    """
    unmatched_df = left_df.join(right_df.select(*on).distinct(), list(on), "left_anti")
    return lookup(right_df, left_df, on).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def lookup_with_fallback(
    rows: DataFrame,
    levels: Sequence[tuple[DataFrame, Sequence[str]]],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `value_cols` to each row from the first (table, join keys) level that matches it."""
    level_cols = [f"_level_{i}" for i in range(len(levels))]
    for level_col, (table, join_keys) in zip(level_cols, levels):
        rows = lookup(
            rows,
            table.select(*join_keys, F.struct(*value_cols).alias(level_col)),
            join_keys,
            "left",
        )
    first_match = F.coalesce(*level_cols)
    return rows.withColumns({name: first_match[name] for name in value_cols}).drop(
        *level_cols
    )

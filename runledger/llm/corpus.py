"""Shared helpers for reading, projecting, sampling and filtering corpus documents."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.session import PLAN_SETTINGS, set_default_configs
from runledger.sources.location import AnyPath

_BITMAP_WORDS = 1 << 20


def read_table(spark: SparkSession, corpus_dir: AnyPath, name: str) -> DataFrame:
    """Read `<name>.parquet` from the corpus directory."""
    set_default_configs(spark, PLAN_SETTINGS)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def select_text_bytes(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select the id and UTF-8 text bytes of rows with a non-null id. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return df.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias(id_col), text.alias("text")
    )


def bounded_sample(df: DataFrame, size: int, *key_cols: str) -> pa.Table:
    """Collect up to `size` rows with the lowest `key_cols` hashes, regardless of partitioning."""
    hash_fraction = F.pmod(F.xxhash64(F.lit(size), *key_cols), F.lit(1 << 53)) / (
        1 << 53
    )
    # Without this prefilter, every task would send its own top `size` rows.
    candidates_df = df.where(hash_fraction * df.count() < 2 * size + 100)
    return candidates_df.orderBy(hash_fraction).limit(size).toArrow()


def semi_join_docs(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is in `ids_df`, preserving all columns."""
    candidates_df = _prefilter_by_bitmap(docs, ids_df).where("is_suspect")
    return candidates_df.join(
        ids_df.select("doc_id").distinct(), "doc_id", "left_semi"
    ).select("row.*")


def anti_join_docs(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is non-null and not in `ids_df`, preserving all columns."""
    flagged_df = _prefilter_by_bitmap(docs, ids_df)
    false_positives_df = flagged_df.where("is_suspect").join(
        ids_df.select("doc_id"), "doc_id", "left_anti"
    )
    return (
        flagged_df.where("NOT is_suspect")
        .unionByName(false_positives_df)
        .select("row.*")
    )


def _prefilter_by_bitmap(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return each `row` with an `is_suspect` flag that is true if its id may be in `ids_df`.

    `ids_df` may be too large to broadcast, so a fixed-size bitmap is broadcast instead. Only the
    flagged documents then need to have their text shuffled.
    """
    hash_expr = "xxhash64(bigint(doc_id))"
    word_index = F.expr(f"pmod({hash_expr}, {_BITMAP_WORDS}) AS word")
    bit_mask = F.expr(f"shiftleft(1L, int(shiftrightunsigned({hash_expr}, 58)))")
    bitmap_df = ids_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    keyed_df = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", word_index, F.struct("*").alias("row")
    )
    is_candidate = F.zeroifnull("bits").bitwiseAND(bit_mask) != 0
    joined_df = keyed_df.join(F.broadcast(bitmap_df), "word", "left")
    return joined_df.select("doc_id", "row", is_candidate.alias("is_suspect"))

"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Text is split on line feeds. Each line is normalized to a key by trimming ASCII whitespace and
lowercasing A to Z. Keys are compared by their 128-bit hashes and counted in a `LineRunStore`.
Counting shuffles only hashes and line numbers, and everything runs in the JVM.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import pushdown_barrier
from runledger.llm.line_runs import LineRunStore
from runledger.operators.joins import lookup
from runledger.sources.scratch import ScratchScope, materialize, create_scratch_folder


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Drop every line whose key occurs in at least `min_documents` documents.

    Returns (doc_id, n_lines, n_dropped, document) per row, where `document` is a struct of all
    input columns with its text replaced by the remaining lines. Lines are counted in `batches`
    batches, which bounds the size of each shuffle without affecting the result.

    Blank lines are always kept. Null or empty text counts as one blank line and is returned as an
    empty string, as is text whose lines are all dropped. Rows with the same doc_id count as one
    document.
    """
    with ScratchScope() as scope:
        batch_col = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
        lines = materialize(_hash_lines(docs).select("*", batch_col), "batch")
        with LineRunStore(
            create_scratch_folder(docs.sparkSession), min_documents
        ) as run_store:
            for batch_id in range(batches):
                run_store.add(batch_id, lines.where(F.col("batch") == batch_id))
            return _drop_lines(
                docs, scope.keep(_find_common_line_numbers(lines, run_store))
            )


def drop_common_lines_incremental(
    docs: DataFrame, run_store: LineRunStore, batch_id: int
) -> DataFrame:
    """Add a batch of documents to `run_store` and drop the lines that are common so far.

    The output is as described in `drop_common_lines`. A replayed batch is not counted twice.
    """
    with ScratchScope() as scope:
        lines = materialize(_hash_lines(docs))
        run_store.add(batch_id, lines)
        return _drop_lines(
            docs, scope.keep(_find_common_line_numbers(lines, run_store))
        )


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct, keyed by (doc_id, text_hash) to distinguish texts sharing an id."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("document"),
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("document.text", F.lit("")), "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines = _with_document_key(docs).select(
        "doc_id", "text_hash", F.posexplode(_split_lines()).alias("number", "line")
    )
    trimmed = F.btrim("line", F.lit(string.whitespace))
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    normalized = F.when(
        F.octet_length(trimmed) == F.length(trimmed), F.lower(trimmed)
    ).otherwise(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    return lines.where(F.col("line").rlike(r"\S")).select(
        "doc_id", "text_hash", "number", F.unhex(F.md5(normalized)).alias("line_hash")
    )


def _find_common_line_numbers(lines: DataFrame, run_store: LineRunStore) -> DataFrame:
    common_lines = lookup(
        lines, materialize(run_store.common()), ["line_hash"], "left_semi"
    )
    return common_lines.groupBy("doc_id", "text_hash").agg(
        F.collect_set("number").alias("dropped")
    )


def _drop_lines(docs: DataFrame, line_numbers: DataFrame) -> DataFrame:
    joined_df = _with_document_key(docs).join(
        line_numbers, ["doc_id", "text_hash"], "left"
    )
    joined_df = joined_df.select(
        "doc_id", "document", "dropped", pushdown_barrier(_split_lines()).alias("lines")
    )
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    is_changed = F.col("dropped").isNotNull()
    text = F.coalesce(
        F.when(is_changed, F.array_join(remaining_lines, "\n")),
        "document.text",
        F.lit(""),
    )
    return joined_df.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(is_changed, F.size("dropped"))
        .otherwise(0)
        .cast("long")
        .alias("n_dropped"),
        F.col("document").withField("text", text).alias("document"),
    )

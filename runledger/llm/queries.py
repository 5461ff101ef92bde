"""Queries that run each operator on a corpus directory, reducing large outputs to checksums."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.chat import format_conversations, decode_and_summarize
from runledger.llm.common_lines import drop_common_lines
from runledger.llm.corpus import read_table
from runledger.llm.decontamination import score_contamination
from runledger.llm.encoding import Vocabulary
from runledger.llm.near_duplicates import cluster_near_duplicates
from runledger.llm.neighbours import nearest_neighbours
from runledger.llm.packing import (
    MAX_SEQUENCE_LENGTH,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from runledger.llm.quality import score_quality
from runledger.llm.repeated_spans import remove_repeated_spans
from runledger.llm.token_counts import count_tokens
from runledger.llm.token_files import read_token_files, write_token_files
from runledger.sources.scratch import resolve_output_folder

# Hold out 20% of the documents from training so they can be used to measure accuracy.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def load_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return read_table(spark, corpus_dir, "labels").where(f"NOT ({HOLDOUT_PREDICATE})")


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents with five-word shingle similarity of at least 85%; keep one per cluster."""
    return cluster_near_duplicates(
        read_table(spark, corpus_dir, "documents"), threshold=0.85
    )


def span_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove spans of 50 or more bytes found in an earlier document, and summarize the result."""
    return remove_repeated_spans(
        read_table(spark, corpus_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    return score_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on 80% of the labels."""
    docs = read_table(spark, corpus_dir, "documents")
    scored = score_quality(docs, load_training_labels(spark, corpus_dir))
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def similar_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each whose id is divisible by 20."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def formatted_chats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Render every conversation as text, token ids and a loss mask over the assistant's turns."""
    return format_conversations(
        read_table(spark, corpus_dir, "conversations"), Vocabulary.load()
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format the conversations for training, then decode and summarize each one."""
    vocabulary = Vocabulary.load()
    return decode_and_summarize(
        format_conversations(conversations, vocabulary), vocabulary
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each chunk's position."""
    chunks = tokenize_and_chunk(
        read_table(spark, corpus_dir, "documents"), Vocabulary.load()
    )
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents, and summarize the result per document."""
    cleaned = drop_common_lines(
        read_table(spark, corpus_dir, "documents"), min_documents=10
    )
    digest = F.sha2("document.text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def token_files(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to binary token files, then read back and summarize each document."""
    tokens_dir = resolve_output_folder(spark, output_dir) / "tokens"
    write_token_files(
        read_table(spark, corpus_dir, "documents"), Vocabulary.load(), tokens_dir
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over 1,024 tokens."""
    counts = count_tokens(read_table(spark, corpus_dir, "documents"), Vocabulary.load())
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_SEQUENCE_LENGTH)


def get_reference_sql() -> dict[str, str]:
    """Return the DuckDB statement for each query expressible in SQL, keyed by function name."""
    files = sorted(Path(__file__).parent.glob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}

"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory that also contains
the `labels` and `benchmark` tables. Every stage except the last preserves its input columns,
regardless of their names. Rows with a null doc_id are dropped, null text is treated as empty, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.common_lines import drop_common_lines
from runledger.llm.corpus import read_table
from runledger.llm.decontamination import drop_contaminated
from runledger.llm.encoding import Vocabulary
from runledger.llm.near_duplicates import drop_near_duplicates
from runledger.llm.packing import pack_documents
from runledger.llm.quality import drop_low_quality
from runledger.llm.queries import load_training_labels
from runledger.session import build_session
from runledger.sources.location import Location
from runledger.sources.publish import publishing
from runledger.sources.scratch import ScratchScope, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(docs, load_training_labels(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute `n_chars` if present.

    Rows are kept even if their text becomes empty.
    """
    cleaned_docs = drop_common_lines(docs, min_documents=10).select("document.*")
    if "n_chars" not in docs.columns:
        return cleaned_docs
    return cleaned_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at an 80% similarity threshold. Texts with no words are all kept."""
    return drop_near_duplicates(docs, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Duplicate rows are all kept or all dropped."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences.

    Returns one row per document chunk, with its token IDs and its position in the sequence.
    """
    return pack_documents(docs, Vocabulary.load()).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    Each intermediate table is deleted as soon as the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        stage_dir = create_scratch_folder(spark)
        with ScratchScope():
            docs = stage_dir.write_parquet(stage(spark, docs, sf_dir))
        stage_dir.remove_on_exit()
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    options = parser.parse_args()
    session = build_session()
    with publishing(Location(session, options.output_dir)) as staging:
        staging.write_parquet(run(session, options.corpus_dir))

"""End-to-end pipeline tests on a synthetic corpus that gives each stage something to remove."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from runledger.llm.encoding import TOKEN_ID_DTYPE
from tests.building import make_df
from tests.comparing import rows_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)

FOOTER = "all rights reserved"
ITEM = generate_text(1000, 30)


def write_corpus(spark, corpus_dir, rows, labels=()):
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": make_df(spark, list(labels), "doc_id long, quality int"),
        "benchmark": make_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return spark.read.parquet(str(corpus_dir / "documents.parquet"))


def test_applies_every_stage_and_packs_clean_documents(spark, tmp_path, ids_of):
    clean_texts = {
        doc_id: generate_text(doc_id, 120 + 15 * doc_id) for doc_id in range(40)
    }
    rows = [
        (doc_id, f"{text}\n{FOOTER}" if doc_id % 2 else text)
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (doc_id, generate_text(doc_id, 80).replace(" ", "### "))
        for doc_id in range(100, 120)
    ]
    rows += [
        (200, clean_texts[3]),
        (201, replace_random_words(clean_texts[4], 0, 2)),
        (202, f"{generate_text(202, 99)} {ITEM}"),
        rows[0],
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in [*range(30), *range(100, 110)]]
    write_corpus(spark, tmp_path, rows, labels)

    tokens_by_doc = {}
    for chunk in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.token_ids, TOKEN_ID_DTYPE)
        )

    assert tokens_by_doc == {
        doc_id: [*ids_of(text), 2] for doc_id, text in clean_texts.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_edge_case_rows_and_schema(spark, tmp_path, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(1, 30_000)),
        *((n, f"{n}\n{FOOTER}") for n in range(60, 70)),
    ]
    docs_df = write_corpus(spark, tmp_path, rows)

    result_df = stage(spark, docs_df, str(tmp_path))

    assert result_df.dtypes == docs_df.dtypes
    actual = rows_of(result_df, "doc_id", "a.b", "text", "n_chars")
    assert sorted(row[:2] for row in actual) == [(doc_id, "a.b") for doc_id, _ in rows]
    assert all(
        n_chars == len(text) for _, _, text, n_chars in actual if text is not None
    )


def test_no_documents(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Query tests on full sample corpora, using reference SQL, brute force and held-out labels."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from runledger.llm import queries
from runledger.llm.__main__ import main
from runledger.llm.encoding import TOKEN_ID_DTYPE
from tests.comparing import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.test_neighbours import find_exact_neighbours, recall


def table(corpus_dir, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        corpus_dir / f"{name}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


@pytest.fixture
def corpus(data_dir):
    return data_dir / "sf0.01"


@pytest.mark.parametrize("name", queries.get_reference_sql())
def test_query_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as connection:
        connection.read_parquet(str(corpus / "documents.parquet")).to_view("documents")
        expected = connection.sql(queries.get_reference_sql()[name])
        result_df = getattr(queries, name)(spark, corpus)
        assert result_df.columns == expected.columns
        assert_same_rows(rows_of(result_df), expected.fetchall())


def test_span_dedup(spark, corpus):
    expected = brute_force.remove_repeated_spans_reference(
        table(corpus, "documents", "doc_id", "text"), 50
    )
    assert sorted(rows_of(queries.span_dedup(spark, corpus))) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in expected
    ]


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, data_dir
):
    benchmark_items = [
        text.upper() for (text,) in table(data_dir / "sf0.1", "benchmark", "text")
    ]
    docs = [
        (n, text.upper())
        for n, text in table(data_dir / "sf0.1", "documents", "doc_id", "text")
    ]
    result_df = queries.benchmark_contamination(spark, data_dir / "sf0.1")
    expected = [
        (doc_id, any(item in text for item in benchmark_items)) for doc_id, text in docs
    ]
    assert sorted(rows_of(result_df, "doc_id", "contaminated")) == expected


def test_quality_predictions_are_accurate_on_held_out_documents(spark, data_dir):
    labels = dict(table(data_dir / "sf0.1", "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, data_dir / "sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.99
    training_ids = rows_of(
        queries.load_training_labels(spark, data_dir / "sf0.1"), "doc_id"
    )
    assert not set(training_ids) & {(row.doc_id,) for row in held_out}


def test_similar_vectors_meets_recall_target(spark, data_dir):
    vectors = np.array(
        [
            row[1]
            for row in table(data_dir / "sf0.1", "embeddings", "vec_id", "embedding")
        ]
    )
    actual = rows_of(queries.similar_vectors(spark, data_dir / "sf0.1"))
    expected = find_exact_neighbours(vectors, range(0, len(vectors), 20), 20)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95


def test_token_counts_files_and_packed_chunks_match_tokenizer(
    spark, corpus, ids_of, tmp_path
):
    ids = {
        n: np.array([*ids_of(text), 2], TOKEN_ID_DTYPE)
        for n, text in table(corpus, "documents", "doc_id", "text")
    }

    counts = rows_of(
        queries.token_counts(spark, corpus), "doc_id", "n_tokens", "over_limit"
    )
    assert sorted(counts) == [(n, len(ids[n]) - 1, len(ids[n]) > 1025) for n in ids]

    main(["token_files", str(corpus), str(tmp_path)])
    written_rows = rows_of(spark.read.parquet(str(tmp_path / "token_files")))
    offsets = np.cumsum([0, *map(len, ids.values())])
    assert sorted(written_rows) == [
        (n, offset, len(ids[n]), zlib.crc32(ids[n])) for n, offset in zip(ids, offsets)
    ]

    chunks = queries.packed_pieces(spark, corpus).collect()
    assert all(
        c.ids_crc32 == zlib.crc32(ids[c.doc_id][c.start :][: c.length]) for c in chunks
    )
    assert sum(chunk.length for chunk in chunks) == offsets[-1]
    assert len({chunk.sequence_id for chunk in chunks}) < 1.01 * offsets[-1] / 1024

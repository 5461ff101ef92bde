"""Tests for the quality ranker, using clean prose and deliberately corrupted text."""

import numpy as np
import pytest

from runledger.llm.quality import (
    PASSING_SCORE,
    drop_low_quality,
    fit_ranker,
    build_preference_pairs,
    compute_quantile_cutoff,
    score_quality,
    compute_strengths,
)
from tests.building import make_df
from tests.comparing import rows_of
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text[:8] * 40,
)


def is_good(doc_id: int) -> bool:
    return doc_id % 4 != 0


def make_document_text(doc_id: int) -> str:
    text = generate_text(doc_id, 20 + doc_id % 90)
    return text if is_good(doc_id) else TEXT_CORRUPTIONS[doc_id % 3](text)


def labels(spark, rows=()):
    return make_df(spark, list(rows), "doc_id long, quality int")


def test_classifies_unlabelled_documents_and_scores_edge_cases(spark):
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(400)]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (1100, generate_text(1, 60_000)),
        (1101, make_document_text(1)),
        rows[1],
    ]
    label_rows = [(doc_id, int(is_good(doc_id))) for doc_id in range(120)]
    label_rows += [
        (None, 1),
        (130, None),
        (131, 0),
        (131, 1),
        (1, 1),
        (5000, 0),
        (133, 7),
    ]
    scored = rows_of(
        score_quality(documents(spark, rows + edge_cases), labels(spark, label_rows))
    )

    assert sorted(row[0] for row in scored) == sorted(
        row[0] for row in rows + edge_cases
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= PASSING_SCORE)
        for _, score, predicted in scored
    )
    assert all(
        predicted == is_good(doc_id) for doc_id, _, predicted in scored if doc_id < 400
    )
    scores = {doc_id: score for doc_id, score, _ in scored}
    assert scores[1101] == scores[1] and scores[1000] == scores[1001]


def test_learns_ranking_from_preference_pairs_alone(spark):
    words = generate_text(1, 100).split()
    rows = [
        (
            n,
            " ".join(
                word + "#" * (position < 5 * n) for position, word in enumerate(words)
            ),
        )
        for n in range(20)
    ]
    pairs = [*((n, n + 2) for n in range(0, 18, 2)), (None, 1), (1, 99)]
    docs_df = documents(spark, rows)
    strengths_df = compute_strengths(
        docs_df, fit_ranker(docs_df, make_df(spark, pairs, "better long, worse long"))
    )
    assert (
        np.diff([strength for _, strength in sorted(rows_of(strengths_df))]) < 0
    ).all()


def test_preference_pairs_respect_max_examples(spark):
    labels_df = labels(spark, ((doc_id, int(is_good(doc_id))) for doc_id in range(500)))
    better, worse = zip(*rows_of(build_preference_pairs(labels_df, max_examples=30)))
    assert len(set(better)) == len(set(worse)) == 30
    assert all(map(is_good, better)) and not any(map(is_good, worse))


@pytest.mark.parametrize(
    "asked, rejected", [(0, 0), (0.25, 20), (0.3, 30), (1, 100), (None, 40)]
)
def test_quantile_cutoff_does_not_split_ties(spark, asked, rejected):
    strengths_df = spark.range(100).selectExpr(
        "id AS doc_id", "double(id DIV 10) - 3 AS strength"
    )
    cutoff = compute_quantile_cutoff(
        strengths_df, labels(spark, [(25, 0), (55, 1)]), asked
    )
    below_cutoff_count = strengths_df.where(
        strengths_df.strength < cutoff.strength
    ).count()
    assert below_cutoff_count == rejected == round(100 * cutoff.share)


@pytest.mark.parametrize("known", [[], [(1, 1)], [(4, 0)]])
def test_keeps_rows_unchanged_when_a_label_class_is_missing(spark, known):
    docs_df = documents(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(8)]
    )
    result_df = drop_low_quality(docs_df, labels(spark, known))
    assert sorted(result_df.collect()) == sorted(
        docs_df.where("doc_id IS NOT NULL").collect()
    )


def test_no_documents(spark):
    assert (
        score_quality(documents(spark, []), labels(spark, [(1, 1), (2, 0)])).collect()
        == []
    )

"""Test detection of benchmark items inserted into documents. All questions are synthetic."""

from runledger.llm.decontamination import (
    score_contamination,
    drop_contaminated,
    find_benchmark_leaks,
)
from tests.building import make_df
from tests.comparing import rows_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to school and {} walks {} {} to school. If {} waits for {} at the gate, "
    "how much farther has {} gone than {}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "km", "Tom", 2, "km", "Ann", "Tom", "Ann", "Tom"
)
PASSAGE = generate_text(1, 60) + " straße"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "what colour is the ninth moon"),
    (4, "17 4 99 23 8 15 16 42 7 61"),
    (5, "一个农夫有三只羊和两头牛请问共有几只动物"),
    (6, PASSAGE),
    (7, "one"),
    (8, None),
    (9, ""),
    (None, generate_text(2, 40)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(make_df(spark, items, "item_id long, text string"))


def within_prose(text: str) -> str:
    return f"{generate_text(3, 40)} {text} {generate_text(4, 40)}"


def test_detects_verbatim_and_reparameterized_copies_without_false_positives(spark):
    words = PASSAGE.split()
    reparameterized = QUESTION_TEMPLATE.format(
        "Ida", "1,250.5", "miles", "Max", "nine", "miles", *["Ida", "Max"] * 2
    )
    contaminated_texts = {
        ORIGINAL_QUESTION: (1, True),
        ORIGINAL_QUESTION.upper().replace(" ", " \n "): (1, True),
        reparameterized: (1, False),
        ORIGINAL_QUESTION.lower().replace("3", "8").replace("2", "5"): (1, False),
        PASSAGE.upper(): (2, True),
        replace_random_words(PASSAGE, 0, 2): (2, True),
        " ".join(words[20:33]): (2, True),
        f"{generate_text(5, 80_000)} {PASSAGE}": (2, True),
        "What colour is the ninth moon?": (3, True),
        "17, 4, 99, 23, 8, 15, 16, 42, 7, 61": (4, True),
        "题目:一个农夫有三只羊和两头牛,请问共有几只动物?": (5, True),
    }
    clean_texts = [
        QUESTION_TEMPLATE.format(
            "Ida", 7, "miles", "Max", 9, "hours", "Eve", "Joe", "Sam", "Kim"
        ),
        QUESTION_TEMPLATE.format("Ida", 7, "km", "Ida", 7, "km", *["Ida"] * 4),
        " ".join(words[20:32]),
        " ".join(reversed(words)),
        "what colour is the ninth planet",
        " ".join(map(str, range(100))),
        generate_text(2, 40),
    ]
    split_across_docs = ["what colour is", "the ninth moon"] * 6
    texts = [
        *map(within_prose, [*contaminated_texts, *clean_texts]),
        *EDGE_CASE_TEXTS,
        *split_across_docs,
    ]
    leaks_df = find_benchmark_leaks(
        documents(spark, enumerate(texts)), benchmark(spark)
    )
    expected = [
        (doc_id, *match) for doc_id, match in enumerate(contaminated_texts.values())
    ]
    assert sorted(rows_of(leaks_df, "doc_id", "item_id", "verbatim")) == expected


def test_scores_every_row_and_preserves_clean_rows(spark):
    docs_df = documents(
        spark,
        [*[(1, f"{ORIGINAL_QUESTION} {PASSAGE}")] * 2, (2, None), *[(3, "fine")] * 2],
    )
    scores = sorted(rows_of(score_contamination(docs_df, benchmark(spark))))
    assert scores == [
        *[(1, True, 2, 1.0)] * 2,
        (2, False, 0, 0.0),
        *[(3, False, 0, 0.0)] * 2,
    ]
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert sorted(clean_df.collect()) == sorted(docs_df.where("doc_id > 1").collect())


def test_empty_corpus_or_benchmark(spark):
    assert score_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        find_benchmark_leaks(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
        ).collect()
        == []
    )

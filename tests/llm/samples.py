"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row document lines dropped number batch shard bucket key group hub tile length piece start "
    "score strength quality cell kept component_id rejected_id n_tokens section part a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünïcödé ÜNÏCÖDÉ straße 漢字かな 🙂🙂 é a  b  　 c\x85 d\x00e \x1c f",
    "it's  they'll\n\n\n'S 3rd x2 1,000.5 -- a.'s ",
    "a\n\n<|endoftext|>b <|endoftext|> <|endoftext",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Different seeds are very unlikely to give the same text."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu wä yé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(
    text: str, seed: int, num_edits: int, choices: int = 10**9
) -> str:
    """Replace `num_edits` random words, each with one of `choices` possible substitutes."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(choices)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the conflicting columns, each with its own name as the value, and repartition."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(3)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a (doc_id, text) DataFrame with conflicting columns and, if nonempty, a null-id row."""
    rows = list(rows)
    null_id_rows = [(None, "a row without an id")] if rows else []
    return with_conflicting_columns(
        make_df(spark, rows + null_id_rows, "doc_id long, text string")
    )

"""Test common-line removal against a brute-force reference, and compaction of sorted runs."""

import re

import pyarrow.parquet as pq
import pytest

from runledger.llm.common_lines import drop_common_lines, drop_common_lines_incremental
from runledger.llm.line_runs import LineRunStore
from runledger.sources.location import Location
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


def outcome(cleaned_df) -> list[tuple]:
    return sorted((*row[:3], row.document.text) for row in cleaned_df.collect())


def graded(number: int) -> str:
    """Return document `number` of a 12-document corpus where "line in k" has document frequency k."""
    return "\n".join(f"line in {count}" for count in range(number + 1, 13))


@pytest.mark.parametrize("batches", [1, 5])
def test_edge_cases_match_reference_regardless_of_batch_count(spark, batches, capsys):
    line_variants = [
        "Menü",
        " menü\t",
        "MENü\r",
        "\x0b\x0cmenü",
        "MENÜ",
        " menü",
        "men ü",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 4,
        *(
            f"{generate_text(number, 5)}\n\n{line}\n"
            for number, line in enumerate(line_variants)
        ),
        *map(graded, range(12)),
        "\n".join(["often in one document"] * 20),
        "\n".join(f"{number}\nmenü" for number in range(30_000)),
    ]
    rows = [
        *enumerate(texts),
        *[(-1, "a repeated row\nmenü")] * 5,
        (-1, "menü\nanother text"),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = drop_common_lines(docs_df, 4, batches)
    assert outcome(cleaned_df) == sorted(
        brute_force.remove_common_lines_reference(rows, 4)
    )
    assert cleaned_df.select("document.*").columns == docs_df.columns
    cleaned_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_store_compacts_runs_by_level_and_resumes_after_restart(spark, tmp_path):
    rows = [(number, graded(number)) for number in range(10)]

    def add_and_check_batch(store: LineRunStore, number: int) -> None:
        expected = brute_force.remove_common_lines_reference(rows[: 2 * number + 2], 5)[
            -2:
        ]
        batch_df = documents(spark, rows[2 * number : 2 * number + 2])
        assert (
            outcome(drop_common_lines_incremental(batch_df, store, number)) == expected
        )

    with LineRunStore(Location(spark, tmp_path), 5, fan_in=2) as store:
        for number in range(3):
            add_and_check_batch(store, number)
        assert [(run.level, run.first, run.end) for run in store.runs] == [
            (1, 0, 2),
            (0, 2, 3),
        ]
        with pytest.raises(ValueError, match="batch 3 must be added"):
            add_and_check_batch(store, 4)

    (tmp_path / "up-to-5" / "level0-batches3to4-buckets4-unfinished").mkdir()
    with LineRunStore(Location(spark, tmp_path), 5, fan_in=2) as store:
        for number in (2, 3, 4):
            add_and_check_batch(store, number)
        assert [(run.level, run.first, run.end) for run in store.runs] == [
            (2, 0, 4),
            (0, 4, 5),
        ]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]

    buckets = [
        pq.read_table(file)["line_hash"].to_pylist()
        for file in tmp_path.glob("*/level2*/*.parquet")
    ]
    assert all(hashes == sorted(hashes) for hashes in buckets) and len(buckets) <= 4
    assert sum(map(len, buckets)) == 12


def test_empty_input(spark):
    assert drop_common_lines(documents(spark, []), batches=2).collect() == []

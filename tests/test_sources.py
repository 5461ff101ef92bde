"""Test loading, saving and publishing data."""

import csv
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from runledger import Registry, load_registry
from runledger.schema import DEPLOYMENT, EVALUATION_METRIC, STORED_TABLES
from runledger.session import run_concurrently
from runledger.sources import versioned
from runledger.sources.csv_files import export_csv, import_csv
from runledger.sources.location import Location
from runledger.sources.publish import publish_once, publishing
from runledger.sources.registry import SchemaMismatch
from runledger.sources.scratch import (
    IterationState,
    ScratchScope,
    materialize,
    get_shared_folder,
)
from runledger.sources.transfer import (
    export_registry,
    import_csv_dump_job,
    open_saved_registry,
    save_registry,
)
from tests.building import make_df, write_registry
from tests.comparing import assert_same_rows, rows_of

EDGE_CASE_STRINGS = [
    "",
    " ",
    ' a, "b" ',
    '"',
    '""',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "a\r",
    "\n",
    "#a",
]
EDGE_CASE_STRINGS += [
    "\x00",
    '"\x00',
    "\ufeffa",
    "\t",
    "null",
    " NULL",
    "\U0001f600",
    "x" * 100_000,
    None,
]


@given(st.lists(st.text(',"\\\r\n \t#\x00aé'), min_size=100))
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, texts):
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(1, 1, 1, 0, 0, 0, 1),
        datetime.max,
    ]
    rows = [
        (text, timestamps[n % 4], text)
        for n, text in enumerate(EDGE_CASE_STRINGS + texts)
    ]
    df = make_df(spark, rows, "first string, at timestamp_ntz, last string")
    path = tmp_path_factory.mktemp("csv") / "table"

    export_csv(df, path)

    assert_same_rows(rows_of(import_csv(spark, path, df.schema)), rows)
    csv_reader_values = set()
    for part in path.glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            csv_reader_values |= {
                record["first"] for record in csv.DictReader(csv_file)
            }
    assert csv_reader_values == {
        "NULL" if text is None else text for text, _, _ in rows
    }


@pytest.mark.parametrize(
    "text", ["b,a\n1,2\n", "a,b\n1,x\n", "a,b\n1\n", "a,b\n1,2,3\n"]
)
def test_csv_import_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "table.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        import_csv(
            spark, tmp_path / "table.csv", make_df(spark, [], "a int, b int").schema
        ).collect()


@pytest.mark.parametrize(
    "damage, message",
    [
        (
            lambda table: table.drop_columns("status"),
            "status should be string, is missing",
        ),
        (lambda table: table.set_column(2, "status", pa.array([1])), "is bigint"),
    ],
)
def test_schema_validation_detects_missing_and_mistyped_columns(
    spark, tmp_path, damage, message
):
    path = write_registry(tmp_path, deployment=[{}]) / "deployment.parquet"
    pq.write_table(damage(pq.read_table(path)), path)
    with pytest.raises(SchemaMismatch, match=message):
        load_registry(spark, tmp_path, verify=True)


def test_registry_round_trips_through_normalized_layout_and_csv_dump(
    spark, data_dir, tmp_path
):
    original = load_registry(spark, data_dir / "sf0.001")
    save_registry(original, tmp_path / "saved")
    export_registry(load_registry(spark, tmp_path / "saved"), tmp_path / "dump")

    summary_rows = rows_of(import_csv_dump_job(spark, tmp_path / "dump", tmp_path))

    assert len(summary_rows) == 15
    assert (
        "deploys",
        spark.sql("SELECT deployment_role FROM deploys").count(),
        0,
    ) in summary_rows
    imported = load_registry(spark, tmp_path / "imported_registry", verify=True)
    for table in STORED_TABLES:
        normalized_file_types = "sort_array(array_distinct(array_compact(file_types)))"
        columns = [
            normalized_file_types if column == "file_types" else column
            for column in table.columns
        ]
        expected = original.table(table.name).selectExpr(*columns)
        assert_same_rows(rows_of(imported.table(table.name)), rows_of(expected))


def test_failed_save_leaves_no_partial_output(spark, awkward_dir, tmp_path):
    registry = load_registry(spark, awkward_dir)
    failing_df = registry.deployment.where("raise_error('stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        save_registry(
            registry.replacing({"deployment": failing_df}), tmp_path / "saved"
        )

    assert list(tmp_path.iterdir()) == []
    with pytest.raises(FileNotFoundError):
        open_saved_registry(spark, tmp_path / "saved")


def test_in_memory_registry_provides_empty_tables_and_sql_views(spark):
    Registry.of(spark, {"users": spark.range(2)}).create_views()
    assert spark.table("users").count() == 2
    assert spark.table("deployment").schema == DEPLOYMENT.spark_schema


def test_publishing_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError), publishing(Location(spark, tmp_path / "mine")):
        pass
    assert (tmp_path / "mine" / "notes.txt").read_text() == "keep"


def test_output_is_reused_only_for_the_same_input(spark, tmp_path):
    target = Location(spark, tmp_path / "out")
    write_calls = []
    for _ in range(2):
        publish_once(target, "first input", write_calls.append)
    assert len(write_calls) == 1
    with pytest.raises(FileExistsError):
        publish_once(target, "other input", write_calls.append)


def test_upsert_replaces_all_rows_per_key_across_compactions_and_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "CHANGES_BEFORE_REWRITE", 3)
    schema = "key string, value int"
    table = versioned.VersionedTable(
        Location(spark, tmp_path), make_df(spark, [], schema).schema, ["key"]
    )
    expected = []
    assert rows_of(table.read()) == expected

    for step, keys in enumerate(["aab", "ac", "", "bba", "c", "a"]):
        rows = [(key, step * 10 + i) for i, key in enumerate(keys)]
        table.upsert(make_df(spark, rows, schema), f"step-{step}")
        expected = [row for row in expected if row[0] not in keys] + rows
        assert_same_rows(rows_of(table.read()), expected)

    with pytest.raises(Exception, match="stopped"):
        table.upsert(table.read().where("raise_error('stopped') IS NULL"), "failing")
    assert_same_rows(rows_of(table.read()), expected)
    assert len(table.superseded()) == 4
    assert table.labels() == [f"step-{step}" for step in range(6)]


def test_small_upsert_reads_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(versioned, "CHANGES_BEFORE_REWRITE", 3)
    configure(versioned.STATE_BUCKETS_CONF, 16)
    df = spark.range(20_000).selectExpr("id AS key", "id AS value")

    def open_table() -> versioned.VersionedTable:
        return versioned.VersionedTable(Location(spark, tmp_path), df.schema, ["key"])

    open_table().upsert(df, "all")
    configure(versioned.STATE_BUCKETS_CONF, 5)
    for key in (7, 8, 9, 7):
        table = open_table()
        existing_df = table.read_for(df.where(f"key = {key}"), ["key"])
        table.upsert(existing_df.selectExpr("key", "value * 10 AS value"), f"key-{key}")

    result_df = open_table().read_for(df.where("key = 7"), ["key"])
    assert rows_of(result_df) == [(7, 700)]
    assert spark.read.parquet(*result_df.inputFiles()).count() < 20_000 / 10
    version_types = [
        version.name.split("-")[1] for version in sorted(tmp_path.iterdir())
    ]
    assert version_types == ["full", *["changes"] * 3, "merged", "changes"]
    assert len(open_table().superseded()) == 3 and open_table().read().count() == 20_000


def test_csv_without_free_text_is_read_in_multiple_partitions(
    spark, awkward_dir, tmp_path, configure
):
    snapshots = load_registry(spark, awkward_dir).evaluation_metric
    export_csv(snapshots.coalesce(1), tmp_path / "dump")
    configure("spark.sql.files.maxPartitionBytes", "10k")

    imported = import_csv(
        spark, tmp_path / "dump", snapshots.schema, EVALUATION_METRIC.has_free_text
    )

    assert imported.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(rows_of(imported), rows_of(snapshots))


def test_publishing_cleans_up_intermediate_tables_unless_retained(spark, tmp_path):
    def materialize_single_file(_) -> Location:
        return Location(
            spark, *materialize(spark.range(1, numPartitions=1)).inputFiles()
        )

    scratch_files = []
    publish_once(
        Location(spark, tmp_path / "out"),
        "",
        lambda _: scratch_files.extend(
            run_concurrently(spark, materialize_single_file, "ab")
        ),
    )
    with ScratchScope() as scope:
        scratch_files.append(materialize_single_file(None))
        retained_df = scope.keep(scratch_files[-1].read_parquet())
    assert [file.exists() for file in scratch_files] == [
        False
    ] * 3 and retained_df.count() == 1


def test_intermediate_tables_use_shared_folder_and_old_iterations_are_deleted(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).path.removeprefix("file:") in file

    state = IterationState()
    (first_file,) = state.save(spark.range(1, numPartitions=1)).inputFiles()
    assert state.save(spark.range(3)).count() == 3
    assert not Location(spark, first_file).exists()

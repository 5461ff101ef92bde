"""Test integrity check behavior not covered by the reference SQL, and the combined audit."""

import json
from collections import defaultdict

import pytest

from runledger import load_registry
from runledger.integrity.audit import CHECK_KINDS, registry_audit_job
from runledger.integrity.pending_writes import check_primary_keys, check_types_job
from runledger.integrity.row_checks import check_enums
from runledger.integrity.stored_rows import check_stored_rows
from runledger.plain_sql import get_reference_sql
from runledger.schema import STORED_TABLES, TARGET_TABLES
from tests.brute_force import (
    parse_ordered_writes,
    get_key,
    find_malformed_columns,
    find_invalid_enum_values,
)
from tests.building import setting, make_uuid
from tests.comparing import assert_same_rows, create_duckdb_connection, rows_of


def row_key(table, row):
    return "|".join(map(str, get_key(row, table.key)))


def find_all_invalid_enum_values(tables):
    return [
        (table.name, column, row_key(table, row), value)
        for table in STORED_TABLES
        for row in tables[table.name]
        for column, value in find_invalid_enum_values(table, row)
    ]


def test_each_invalid_enum_value_is_reported_once_per_row(spark, awkward, awkward_dir):
    violations = rows_of(check_enums(load_registry(spark, awkward_dir)))
    assert_same_rows(violations, find_all_invalid_enum_values(awkward))
    assert {"file_types", "role", "status"} <= {rule for _, rule, _, _ in violations}


def test_each_malformed_value_is_reported_once_per_write(spark, awkward, awkward_dir):
    expected = []
    for write in parse_ordered_writes(awkward["registry_write"]):
        if write["table_name"] not in TARGET_TABLES:
            rules = ["table_name"]
        elif write["fields"] is None:
            rules = ["payload"]
        else:
            rules = find_malformed_columns(
                TARGET_TABLES[write["table_name"]], write["fields"]
            )
        if write["write_kind"] in ("insert", "update"):
            expected += [
                (write["table_name"], rule, write["write_id"]) for rule in rules
            ]

    assert_same_rows(rows_of(check_types_job(spark, awkward_dir)), expected)


def insert(write_id: int | None, table: str, **fields: str | None) -> dict:
    payload = json.dumps(fields)
    return {
        "write_id": write_id,
        "table_name": table,
        "write_kind": "insert",
        "payload": payload,
    }


def repeated_keys(registry) -> list[tuple]:
    return rows_of(check_primary_keys(registry))


@pytest.mark.parametrize("is_crowded", [False, True])
def test_primary_key_check_is_exact_with_nulls_and_duplicates(
    registry_of, monkeypatch, is_crowded
):
    if is_crowded:
        monkeypatch.setattr("runledger.integrity.pending_writes._MOST_WORDS", 1)
    user_inserts = [
        (1, "held"),
        (2, "held twice"),
        (3, "resent"),
        (3, "resent"),
        (5, "new"),
        (4, "new"),
    ]
    user_inserts += [
        (6, None),
        (7, None),
        (8, ""),
        (None, "held"),
        (None, "unnumbered"),
    ]
    user_inserts += [(i, str(i)) for i in range(100, 300)]
    existing_ids = ("held", "held twice", "held twice", "", None, "unnumbered")
    registry = registry_of(
        users=[{"user_id": user} for user in existing_ids],
        hyperparameter=[setting("a|b", "c", "1"), setting("a", None, "1")],
        evaluation_metric=[{"snapshot_id": 7}],
        registry_write=[
            *(
                insert(write_id, "users", user_id=user)
                for write_id, user in user_inserts
            ),
            insert(9, "model", model_id="held"),
            insert(10, "hyperparameter", run_id="a", parameter_name="b|c"),
            insert(11, "hyperparameter", run_id="a"),
            insert(12, "evaluation_metric", run_id="x", snapshot_id=" +07"),
        ],
    )

    assert sorted(repeated_keys(registry)) == [
        ("evaluation_metric", "x|7", True, 1, 12),
        ("users", "", True, 1, 8),
        ("users", "held", True, 1, 1),
        *[("users", "held twice", True, 1, 2)] * 2,
        ("users", "new", False, 2, 4),
        ("users", "unnumbered", True, 0, None),
    ]


def test_primary_key_check_reports_nothing_without_pending_inserts(registry_of):
    assert repeated_keys(registry_of(users=[{}, {}])) == []


def test_non_conflicting_keys_are_not_shuffled(
    registry_of, configure, with_shuffled_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    registry = registry_of(
        users=[{"user_id": str(i)} for i in range(5000)],
        registry_write=[insert(n, "users", user_id=str(n)) for n in range(4999, 5199)],
    )

    duplicates, shuffled_rows = with_shuffled_rows(repeated_keys, registry)

    assert duplicates == [("users", "4999", True, 1, 4999)]
    assert shuffled_rows < 500


def test_stored_rows_are_checked_for_types_nulls_and_duplicate_keys(registry_of):
    run_id = make_uuid(1, 1)
    settings = [
        (run_id, "sound", "1"),
        (run_id, "twice", "1"),
        (run_id, "twice", "2"),
        (run_id, "empty", None),
    ]
    settings += [
        (run_id, "long", "é" * 256),
        (run_id, "just fits", "é" * 255),
        ("17", "sound", "1"),
    ]

    violations_df = check_stored_rows(
        registry_of(hyperparameter=[setting(*row) for row in settings])
    )

    assert sorted(rows_of(violations_df)) == [
        ("hyperparameter", "key", f"{run_id}|twice"),
        ("hyperparameter", "not_null:value", f"{run_id}|empty"),
        ("hyperparameter", "type:run_id", "17|sound"),
        ("hyperparameter", "type:value", f"{run_id}|long"),
    ]


def test_audit_matches_individual_checks(spark, awkward, awkward_dir, tmp_path):
    violations = [(*row[:3], "enum") for row in find_all_invalid_enum_values(awkward)]
    checks = {
        "unique": "unique",
        "orphan": "foreign_keys",
        "range": "ranges",
        "row_rule": "row_rules",
    }
    with create_duckdb_connection(awkward_dir) as connection:
        for kind, check in checks.items():
            rows = connection.sql(get_reference_sql()[f"check_{check}"]).fetchall()
            violations += [(*row[:3], kind) for row in rows]
    invalid_keys = defaultdict(set)
    for table, _, key, kind in violations:
        invalid_keys[table, kind].add(key)
        invalid_keys[table, "any"].add(key)

    summary_df = registry_audit_job(spark, awkward_dir, tmp_path)

    expected_counts = [
        (
            t.name,
            len(awkward[t.name]),
            *(len(invalid_keys[t.name, k]) for k in (*CHECK_KINDS, "any")),
        )
        for t in STORED_TABLES
    ]
    assert_same_rows(rows_of(summary_df), expected_counts)
    audit_dir = tmp_path / "registry_audit"
    assert_same_rows(
        rows_of(spark.read.parquet(str(audit_dir / "violations.parquet"))),
        list(set(violations)),
    )
    for subdir, is_invalid in [("passing", False), ("quarantined", True)]:
        output_registry = load_registry(spark, audit_dir / subdir)
        for table in STORED_TABLES:
            quarantined_keys = invalid_keys[table.name, "any"]
            rows = [
                row
                for row in awkward[table.name]
                if (row_key(table, row) in quarantined_keys) == is_invalid
            ]
            assert_same_rows(
                rows_of(output_registry.table(table.name)),
                [tuple(r.values()) for r in rows],
            )

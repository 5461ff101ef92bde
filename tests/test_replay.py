"""Test that applying both write feeds to the 15 tables matches a strictly serial replay."""

import json
from collections import Counter, defaultdict

from runledger import load_registry
from runledger.sources.normalized import CATALOG_TABLES, NORMALIZED_LAYOUT
from runledger.writes.catalog_append import catalog_append_job
from runledger.writes.deletes import delete_versions_job
from runledger.writes.retention import snapshot_retention_job
from runledger.writes.validated_append import append_batch
from tests import brute_force
from tests.brute_force import get_key
from tests.building import (
    START_TIME,
    make_experiment_tables,
    make_df,
    make_uuid,
    write_registry,
)
from tests.comparing import assert_same_rows, rows_of


def feed(*writes: tuple[str, str, dict], first_id: int = 0) -> list[dict]:
    return [
        {
            "write_id": n,
            "write_kind": kind,
            "table_name": table,
            "payload": json.dumps(fields),
        }
        for n, (kind, table, fields) in enumerate(writes, first_id)
    ]


def make_dependent_writes() -> list[tuple[str, str, dict, str]]:
    """Return order-dependent writes as (kind, table, fields, expected outcome) tuples.

    All values are synthetic.
    """
    users = [{"user_id": make_uuid(7, i)} for i in range(4)]
    account = {"password_hash": "none", "role": "Surfer", "first_name": "n"}
    model = {"model_id": make_uuid(8, 0), "description": ""}
    metadata = {
        "model_name": "m",
        "problem_type": "NLP",
        "license_type": "MIT",
        "category": "Other",
    }
    v1, v2 = (
        model | {"version_no": v, "algorithm": "a", "status": "Staging"}
        for v in ("1", "2")
    )
    run = {"run_id": make_uuid(9, 0)}
    started_run = (
        run | v1 | users[3] | {"status": "Running", "start_time": "2025-01-02 00:00:00"}
    )
    old, new = ({"deployment_id": make_uuid(10, i)} for i in range(2))
    rollout = model | {"status": "Staging", "server_info": "", "environment": "Staging"}
    challenger = (
        new | rollout | {"version_number": "2", "compared_with": old["deployment_id"]}
    )
    return [
        *(
            ("insert", "users", user | account | {"email": str(n)}, "inserted")
            for n, user in enumerate(users)
        ),
        # The first update is rejected, so its old email stays in use and the next two updates
        # violate the unique constraint in turn.
        ("update", "users", users[0] | {"email": "3"}, "refused"),
        ("update", "users", users[1] | {"email": "0"}, "refused"),
        ("update", "users", users[2] | {"email": "1"}, "refused"),
        ("update", "users", users[0] | {"email": "spare"}, "updated"),
        ("update", "users", users[2] | {"email": "0"}, "updated"),
        ("insert", "model_version", v1, "refused"),
        ("insert", "model", model | metadata, "inserted"),
        ("insert", "model_version", v1, "inserted"),
        ("insert", "training_run", started_run, "inserted"),
        ("update", "training_run", run | {"version_no": "2"}, "refused"),
        ("insert", "model_version", v2, "inserted"),
        ("update", "training_run", run | {"version_no": "2"}, "updated"),
        (
            "update",
            "training_run",
            run | {"end_time": "2025-01-01 23:59:59.9"},
            "refused",
        ),
        ("insert", "deployment", challenger, "refused"),
        ("insert", "deployment", old | rollout | {"version_number": "1"}, "inserted"),
        ("insert", "deployment", challenger, "inserted"),
        ("delete", "model_version", v1, "deleted deleted unlinked"),
        ("delete", "users", users[3], "deleted unlinked"),
        ("update", "users", users[1] | {"email": "3"}, "updated"),
        ("insert", "model_version", v1, "inserted"),
        ("delete", "model", model, "deleted deleted deleted deleted deleted"),
        ("delete", "training_run", run, "refused"),
    ]


def compute_expected_catalog_outcomes(tables):
    rows = brute_force.normalize_tables(tables)
    stored_keys = {
        name: {get_key(row, t.key) for row in rows[name]}
        for name, t in NORMALIZED_LAYOUT.tables.items()
    }
    inserts = [
        w
        for w in brute_force.parse_ordered_writes(tables["catalog_write"])
        if w["write_kind"] == "insert"
    ]
    for name, table in CATALOG_TABLES.items():
        seen_keys = set(stored_keys[name])
        batches = defaultdict(list)
        for write in (write for write in inserts if write["table_name"] == name):
            key, errors = None, {"unreadable": True}
            if write["fields"] is not None:
                row = brute_force.build_inserted_row(table, write)
                key = get_key(row, table.key)
                errors = {
                    "bad_type": brute_force.find_malformed_columns(
                        table, write["fields"]
                    ),
                    "missing_value": brute_force.violates_not_null(table, row),
                    "bad_enum": brute_force.find_invalid_enum_values(table, row),
                    "unknown_parent": any(
                        get_key(row, fk.columns) not in stored_keys[fk.parents[0]]
                        for fk in table.foreign_keys
                    ),
                    "duplicate_key": key in seen_keys,
                }
                seen_keys.add(key)
            error = next(filter(errors.get, errors), None)
            batches[write["batch_id"]].append((write["write_id"], error, key))
        for batch_id, batch in batches.items():
            is_appended = not any(error for _, error, _ in batch)
            stored_keys[name] |= {key for _, _, key in batch if is_appended}
            yield from (
                (write_id, batch_id, name, error, is_appended)
                for write_id, error, _ in batch
            )


def test_catalog_batches_are_fully_appended_or_quarantined(
    spark, awkward, awkward_dir, tmp_path
):
    expected = list(compute_expected_catalog_outcomes(awkward))
    assert len({row[3] for row in expected}) == 7
    for _ in range(2):
        assert_same_rows(
            rows_of(catalog_append_job(spark, awkward_dir, tmp_path)), expected
        )

    def count_output_rows(name: str) -> int:
        return spark.read.parquet(
            str(tmp_path / "catalog_append" / f"{name}.parquet")
        ).count()

    append_counts = Counter(row[2] for row in expected if row[4])
    stored_rows = brute_force.normalize_tables(awkward)
    assert all(
        count_output_rows(name) - len(stored_rows[name]) == append_counts[name] > 0
        for name in CATALOG_TABLES
    )
    assert count_output_rows("quarantine") == len(expected) - append_counts.total()


def test_dataset_can_be_registered_without_version(spark, registry_of):
    schema = "dataset_name string, description string, status string, source string"
    batch_df = make_df(spark, [("d", "", "Draft", "here")], schema)

    registry, rejected_df = append_batch(registry_of(), "dataset", batch_df, START_TIME)

    datasets = rows_of(
        registry.normalized_table("dataset"), "dataset_name", "created_at", "is_public"
    )
    assert (datasets, rejected_df.count(), registry.dataset_version.count()) == (
        [("d", START_TIME, False)],
        0,
        0,
    )


def test_deleting_last_versions_preserves_parent_model_and_dataset(spark, tmp_path):
    deletes = feed(
        ("delete", "model_version", {"model_id": "x", "version_no": "x"}),
        ("delete", "dataset_version", {"dataset_id": "x", "version_no": "x"}),
        ("delete", "model_version", {"model_id": "x", "version_no": "never stored"}),
        ("delete", "model_version", {"model_id": "x"}),
    )
    challenger = {
        "deployment_id": "rival",
        "version_number": "never stored",
        "compared_with": "x",
    }
    tables = make_experiment_tables(
        ("x", "x", "x", [0.5]), dataset_version=[{}], dataset_used=[{}]
    )
    tables["model_artifact"] = [{"run_id": "x", "file_types": ["log"]}]
    write_registry(
        tmp_path / "in", **tables, deployment=[{}, challenger], catalog_write=deletes
    )

    assert delete_versions_job(spark, tmp_path / "in", tmp_path).count() == 9

    registry = load_registry(spark, tmp_path / "registry_after_withdrawals")
    non_empty_tables = {
        name
        for name in NORMALIZED_LAYOUT.tables
        if not registry.normalized_table(name).isEmpty()
    }
    assert non_empty_tables == {"model", "dataset", "deployment"}
    assert rows_of(registry.deployment, "deployment_id", "compared_with") == [
        ("rival", None)
    ]


def test_snapshot_retention_is_lossless_and_idempotent(
    spark, awkward, awkward_dir, tmp_path
):
    snapshot_retention_job(spark, awkward_dir, tmp_path)
    retained, archived = (
        spark.read.parquet(
            str(tmp_path / "snapshot_retention" / f"{name}.parquet")
        ).collect()
        for name in ("evaluation_metric", "archived_snapshots")
    )
    assert archived
    assert_same_rows(
        retained + archived,
        [tuple(row.values()) for row in awkward["evaluation_metric"]],
    )

    snapshots = [row.asDict() for row in retained]
    write_registry(
        tmp_path / "kept",
        training_run=awkward["training_run"],
        evaluation_metric=snapshots,
    )
    rerun_df = snapshot_retention_job(spark, tmp_path / "kept", tmp_path / "again")
    assert rerun_df.where("archived_snapshots > 0").isEmpty()

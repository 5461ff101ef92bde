"""Test the write jobs against a row-by-row reference implementation in plain Python."""

import json
import shutil
from collections import defaultdict

import pytest

from runledger import load_registry
from runledger.plain_sql import get_reference_sql
from runledger.schema import (
    ENTITIES,
    EVALUATION_METRIC,
    STORED_TABLES,
    TARGET_TABLES,
    TRAINING_RUN,
    UUID,
)
from runledger.sources import versioned
from runledger.sources.location import Location
from runledger.writes.deletes import delete_rows, delete_users_set_null_job
from runledger.writes.metric_ingest import metric_ingest_quarantine_job
from runledger.writes.run_merge import (
    merge_runs,
    validate_run_writes,
    training_run_merge_job,
)
from runledger.writes.validated_append import (
    append_batch,
    validated_append,
    validated_append_job,
)
from runledger.writes.version_means import VersionMeans
from tests import brute_force
from tests.brute_force import (
    parse_ordered_writes,
    build_inserted_row,
    get_key,
    find_malformed_columns,
)
from tests.building import START_TIME, make_experiment_tables, make_df, make_uuid
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of


def get_table_inserts(tables, name):
    writes = parse_ordered_writes(tables["registry_write"])
    return [w for w in writes if (w["table_name"], w["write_kind"]) == (name, "insert")]


def replay_batches(tables):
    """Return the validation result for each batch and the accepted rows for each table."""
    entity_keys = {
        name: {get_key(row, e.key) for row in tables[e.table]}
        for name, e in ENTITIES.items()
    }
    results, accepted = [], {}
    for name, table in TARGET_TABLES.items():
        unique_keys = [table.key, *((column,) for column in table.unique_columns)]
        seen_keys = {
            (columns, get_key(row, columns))
            for row in tables[name]
            for columns in unique_keys
        }
        batches = defaultdict(list)
        for write in get_table_inserts(tables, name):
            if write["fields"] is None:
                batches[write["batch_id"]].append(None)
                continue
            row = build_inserted_row(table, write)
            row_keys = {(columns, get_key(row, columns)) for columns in unique_keys}
            foreign_keys = [
                (get_key(row, key.columns), key.parents[0])
                for key in table.foreign_keys
            ]
            is_invalid = (
                find_malformed_columns(table, write["fields"])
                or brute_force.violates_not_null(table, row)
                or brute_force.find_invalid_enum_values(table, row)
                or brute_force.is_out_of_range(row)
                or brute_force.violates_row_constraint(row)
                or row_keys & seen_keys
                or any(
                    None not in key and key not in entity_keys[parent]
                    for key, parent in foreign_keys
                )
            )
            seen_keys |= row_keys
            batches[write["batch_id"]].append(None if is_invalid else row)
        results += [
            (b, name, len(r), r.count(None), None not in r) for b, r in batches.items()
        ]
        accepted[name] = [
            row for rows in batches.values() if None not in rows for row in rows
        ]
        entity_keys[name] |= {get_key(row, table.key) for row in accepted[name]}
    return results, accepted


def test_batches_are_appended_atomically_or_quarantined(
    spark, awkward, awkward_dir, tmp_path
):
    expected, accepted = replay_batches(awkward)
    for _ in range(2):
        assert_same_rows(
            rows_of(validated_append_job(spark, awkward_dir, tmp_path)), expected
        )

    appended = load_registry(spark, tmp_path / "validated_append")
    for name in TARGET_TABLES:
        assert accepted[name]
        assert appended.row_count(name) == len(awkward[name]) + len(accepted[name])
    snapshots = awkward["evaluation_metric"] + accepted["evaluation_metric"]
    assert_same_rows(
        rows_of(appended.evaluation_metric), [tuple(r.values()) for r in snapshots]
    )

    quarantine_df = spark.read.parquet(
        str(tmp_path / "validated_append" / "quarantine.parquet")
    )
    violations = [row.broken_rules for row in quarantine_df.collect()]
    assert len(violations) == sum(
        size for _, _, size, _, is_accepted in expected if not is_accepted
    )
    assert sum(map(bool, violations)) == sum(
        num_invalid for _, _, _, num_invalid, _ in expected
    )


def test_rejection_cascades_to_descendants_regardless_of_write_order(registry_of):
    writes = []
    for batch_id, license_type in [(1, "MIT"), (2, "mit")]:
        version = {"model_id": make_uuid(1, batch_id), "version_no": "v1"}
        run = {"run_id": make_uuid(2, batch_id)}
        enum_values = {
            "problem_type": "NLP",
            "category": "Other",
            "license_type": license_type,
        }
        payloads = {
            "hyperparameter": {
                **run,
                "parameter_name": "n",
                "data_type": "int",
                "value": "1",
            },
            "training_run": {
                **run,
                **version,
                "status": "Failed",
                "start_time": "2025-01-01 00:00:00",
            },
            "model_version": {
                **version,
                "algorithm": "a",
                "status": "Staging",
                "description": "",
            },
            "model": {**version, **enum_values, "model_name": "m", "description": ""},
        }
        for table, payload in payloads.items():
            write = {"write_id": len(writes), "batch_id": batch_id, "table_name": table}
            writes.append(
                {**write, "write_kind": "insert", "payload": json.dumps(payload)}
            )

    quarantine_df = validated_append(registry_of(registry_write=writes))["quarantine"]

    assert sorted(rows_of(quarantine_df, "batch_id", "table_name", "broken_rules")) == [
        (2, "hyperparameter", ["orphan:run_id"]),
        (2, "model", ["enum:license_type"]),
        (2, "model_version", ["orphan:model_id"]),
        (2, "training_run", ["orphan:model_id,version_no"]),
    ]


@pytest.mark.parametrize("explicit_null", [False, True])
def test_omitted_flag_uses_default_but_explicit_null_is_rejected(
    spark, registry_of, explicit_null
):
    columns = ("model_name", "description", "problem_type", "license_type", "category")
    df = make_df(
        spark,
        [("m", "", "NLP", "MIT", "Other")],
        ", ".join(f"{c} string" for c in columns),
    )
    if explicit_null:
        df = df.selectExpr("*", "boolean(NULL) AS is_public")

    registry, rejected_df = append_batch(registry_of(), "model", df, START_TIME)

    stored = rows_of(registry.model, "is_public", "created_at")
    expected = (
        ([], [(["not_null:is_public"],)])
        if explicit_null
        else ([(False, START_TIME)], [])
    )
    assert (stored, rows_of(rejected_df, "broken_rules")) == expected


def replay_metric_inserts(tables):
    table = EVALUATION_METRIC
    run_ids = {run["run_id"] for run in tables["training_run"]}
    run_ids |= {
        (write["fields"] or {}).get("run_id")
        for write in get_table_inserts(tables, "training_run")
    }
    seen_keys = {get_key(row, table.key) for row in tables[table.name]}
    for write in get_table_inserts(tables, table.name):
        row = None if write["fields"] is None else build_inserted_row(table, write)
        if row is None:
            outcome = "unreadable"
        elif find_malformed_columns(table, write["fields"]):
            outcome = "bad_type"
        elif brute_force.violates_not_null(table, row):
            outcome = "missing_value"
        elif brute_force.is_out_of_range(row):
            outcome = "out_of_range"
        elif row["run_id"] not in run_ids:
            outcome = "unknown_run"
        elif get_key(row, table.key) in seen_keys:
            outcome = "duplicate_key"
        else:
            outcome = "accepted"
            seen_keys.add(get_key(row, table.key))
        values = [
            row[column] if outcome == "accepted" else None for column in table.columns
        ]
        yield write["write_id"], outcome, *values


def test_metric_inserts_are_validated_per_row(spark, awkward, awkward_dir, tmp_path):
    expected = list(replay_metric_inserts(awkward))
    assert len({row[1] for row in expected}) == 7
    for _ in range(2):
        outcomes_df = metric_ingest_quarantine_job(spark, awkward_dir, tmp_path)
        assert_same_rows(rows_of(outcomes_df), expected)

    num_accepted = sum(row[1] == "accepted" for row in expected)
    saved = load_registry(spark, tmp_path / "metric_ingest")
    assert (
        saved.row_count("evaluation_metric")
        == len(awkward["evaluation_metric"]) + num_accepted
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "metric_ingest" / "quarantine.parquet")
    )
    assert quarantine_df.count() == len(expected) - num_accepted


def replay_run_writes(tables):
    table = TRAINING_RUN
    runs = {run["run_id"]: dict(run) for run in tables[table.name]}
    required = {field.name for field in table.fields if not field.nullable}
    for write in parse_ordered_writes(tables["registry_write"]):
        fields, kind = write["fields"], write["write_kind"]
        if write["table_name"] != table.name or (fields or {}).get("run_id") is None:
            continue
        row = build_inserted_row(table, write)
        if find_malformed_columns(
            table, fields
        ) or brute_force.find_invalid_enum_values(table, row):
            continue
        if any(fields[column] is None for column in required & set(fields)):
            continue
        if kind == "insert" and not brute_force.violates_not_null(table, row):
            runs[row["run_id"]] = row
        elif kind == "update" and row["run_id"] in runs:
            runs[row["run_id"]].update(
                {column: row[column] for column in row if column in fields}
            )
        elif kind == "delete":
            runs.pop(row["run_id"], None)
    return [tuple(run.values()) for run in runs.values()]


def test_merge_matches_replay_and_is_idempotent(spark, awkward, awkward_dir, tmp_path):
    expected = replay_run_writes(awkward)
    merged_df = training_run_merge_job(spark, awkward_dir, tmp_path)
    assert_same_rows(rows_of(merged_df), expected)

    writes_df = validate_run_writes(load_registry(spark, awkward_dir).registry_write)
    assert_same_rows(rows_of(merge_runs(merged_df, writes_df)), expected)


def test_deleting_users_nulls_user_id_on_runs_and_artifacts(
    spark, awkward, awkward_dir, tmp_path
):
    deleted_ids = {
        row.user_id
        for row in delete_users_set_null_job(spark, awkward_dir, tmp_path).collect()
    }
    remaining = load_registry(spark, tmp_path / "tables_after_erasure")

    assert deleted_ids
    for name in ("users", "user_link"):
        expected = [
            tuple(row.values())
            for row in awkward[name]
            if row["user_id"] not in deleted_ids
        ]
        assert_same_rows(rows_of(remaining.table(name)), expected)
    for name in ("training_run", "model_artifact"):
        rows = [
            {**r, "user_id": None} if r["user_id"] in deleted_ids else r
            for r in awkward[name]
        ]
        assert_same_rows(
            rows_of(remaining.table(name)), [tuple(row.values()) for row in rows]
        )


def test_only_entities_can_be_deleted(spark, registry_of):
    with pytest.raises(ValueError, match="run_notes"):
        delete_rows(registry_of(), {"run_notes": make_df(spark, [("x",)], "id string")})


def test_incremental_means_match_full_recompute_with_repeated_loads(
    spark, awkward_dir, tmp_path
):
    registry = load_registry(spark, awkward_dir)
    means = VersionMeans(Location(spark, tmp_path))
    for part in (0, 1, 0, 2, 2):
        means.merge(
            registry.evaluation_metric.where(f"pmod(snapshot_id, 3) = {part}"),
            f"p{part}",
        )

    reference_sql = f"SELECT * EXCLUDE (added_snapshots) FROM ({get_reference_sql()['version_means_refresh']})"
    assert_matches_sql(
        means.read(registry).drop("added_snapshots"), reference_sql, awkward_dir
    )


def test_load_is_idempotent_after_old_versions_are_pruned(
    spark, registry_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "CHANGES_BEFORE_REWRITE", 1)
    registry = registry_of(
        **make_experiment_tables(("run", "A", "v1", [0.1, 0.2, 0.3, 0.4]))
    )
    loads = {"first": "snapshot_id <= 2", "second": "snapshot_id > 2"}
    for load_id, condition in loads.items():
        means = VersionMeans(Location(spark, tmp_path / "all"))
        means.merge(registry.evaluation_metric.where(condition), load_id)
    latest_version_dir = max((tmp_path / "all").iterdir())
    shutil.copytree(latest_version_dir, tmp_path / "pruned" / latest_version_dir.name)

    means = VersionMeans(Location(spark, tmp_path / "pruned"))
    means.merge(registry.evaluation_metric.where(loads["first"]), "first")

    assert rows_of(means.read(registry), "snapshots") == [(4,)]

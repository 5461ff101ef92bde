"""Tests for exporting a registry and restoring it from dumps."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from runledger import load_registry
from runledger.exports.public_copy import (
    PrivacyViolationError,
    public_registry_export_job,
    verify_public_copy,
)
from runledger.exports.restore import (
    DUMPED_TABLES,
    check_referential_integrity,
    registry_restore_job,
)
from runledger.schema import STORED_LAYOUT
from runledger.sources.normalized import NORMALIZED_LAYOUT
from tests.brute_force import get_key, normalize_tables
from tests.building import fill_missing_columns, setting
from tests.comparing import assert_same_rows, rows_of


@pytest.fixture
def unfoldable(registry_of):
    """Return a registry with a versionless dataset, an orphan version and an orphan file."""
    versions = [{"dataset_id": name} for name in ("whole", "versionless", "lost")]
    artifacts = [
        {"artifact_id": name, "file_types": ["log"]} for name in ("whole", "lost")
    ]
    link = {"object_type": "dataset", "object_id": "versionless"}
    registry = registry_of(
        users=[{}], dataset_version=versions, model_artifact=artifacts, user_link=[link]
    )
    delete_conditions = {
        "dataset": "dataset_id = 'lost'",
        "dataset_version": "dataset_id = 'versionless'",
        "model_artifact": "artifact_id = 'lost'",
    }
    return registry.replacing_normalized(
        {
            name: registry.normalized_table(name).where(
                f"NOT {delete_conditions[name]}"
            )
            for name in delete_conditions
        }
    )


def profile_foreign_keys(tables: dict[str, list[dict]]):
    for child in NORMALIZED_LAYOUT.tables.values():
        for foreign_key in child.foreign_keys:
            parent = NORMALIZED_LAYOUT.tables[foreign_key.parents[0]]
            child_counts = Counter(
                get_key(row, foreign_key.columns) for row in tables[child.name]
            )
            parent_counts = Counter(
                get_key(row, parent.key) for row in tables[parent.name]
            )
            nulls = sum(count for k, count in child_counts.items() if None in k)
            orphans = sum(
                count
                for k, count in child_counts.items()
                if None not in k and k not in parent_counts
            )
            unreferenced = sum(
                count
                for k, count in parent_counts.items()
                if None in k or k not in child_counts
            )
            row_counts = child_counts.total(), parent_counts.total()
            yield child.name, foreign_key.name, parent.name, *row_counts, nulls, orphans, unreferenced


def test_restore_preserves_rows_and_profiles_all_foreign_keys(
    spark, data_dir, tmp_path
):
    def read_rows(name: str, columns=None) -> list[dict]:
        return pq.read_table(
            data_dir / "sf0.01" / f"{name}.parquet", columns=columns
        ).to_pylist()

    tables = normalize_tables({name: read_rows(name) for name in STORED_LAYOUT.tables})
    tables |= {
        name: read_rows(f"dump_{name}", NORMALIZED_LAYOUT.tables[name].columns)
        for name in DUMPED_TABLES
    }
    expected = list(profile_foreign_keys(tables))

    assert_same_rows(
        rows_of(registry_restore_job(spark, data_dir / "sf0.01", tmp_path)), expected
    )

    restored = load_registry(spark, tmp_path / "restored_registry")
    for name in DUMPED_TABLES:
        assert_same_rows(
            rows_of(restored.normalized_table(name)),
            [(*row.values(),) for row in tables[name]],
        )
    orphans = spark.read.parquet(
        str(tmp_path / "restored_registry" / "orphans.parquet")
    ).collect()
    assert len(expected) == 19
    assert Counter(row[:3] for row in orphans) == Counter(
        {row[:3]: row[6] for row in expected}
    )
    assert all(
        json.loads(row.content) in tables["files"]
        for row in orphans
        if row[0] == "files"
    )


def test_integrity_check_lists_foreign_keys_of_empty_tables(registry_of):
    actual = rows_of(check_referential_integrity(registry_of())["references"])
    assert_same_rows(
        actual, list(profile_foreign_keys(dict.fromkeys(NORMALIZED_LAYOUT.tables, [])))
    )


def collected_census(registry) -> dict[str, list[tuple]]:
    return {
        name: rows_of(df) for name, df in check_referential_integrity(registry).items()
    }


def test_integrity_check_counts_null_keys_and_duplicates_in_parent_and_child(
    registry_of,
):
    tables = {
        "users": [{"user_id": user} for user in ("x", "x", "idle", None)],
        "model_version": [{"version_no": version} for version in ("x", "", None)],
        "training_run": [
            {"user_id": "x"},
            {"version_no": None},
            {"run_id": None, "model_id": ""},
        ],
        "hyperparameter": [
            setting(run, "seed", "1") for run in ("x", "lost", "lost", "", None)
        ],
        "evaluation_metric": [{"run_id": "lost"}],
        "deployment": [
            {"compared_with": "x"},
            {"deployment_id": None, "compared_with": "lost"},
        ],
    }
    normalized = normalize_tables(
        {
            name: fill_missing_columns(name, tables.get(name, []))
            for name in STORED_LAYOUT.tables
        }
    )
    expected = list(profile_foreign_keys(normalized))

    report = collected_census(registry_of(**tables))

    assert_same_rows(report["references"], expected)
    orphans = report["orphans"]
    assert Counter(row[:3] for row in orphans) == Counter(
        {row[:3]: row[6] for row in expected}
    )
    orphan_hyperparameters = [
        (row[3], json.loads(row[4])) for row in orphans if row[0] == "hyperparameter"
    ]
    assert sorted(orphan_hyperparameters, key=str) == [
        (f"{run}|seed", setting(run, "seed", "1")) for run in ("lost", "lost", "")
    ]


@pytest.mark.parametrize("lost", [0, 1])
def test_integrity_check_rescans_only_tables_with_orphans(
    registry_of, with_task_counts, lost
):
    runs = [{"run_id": str(n)} for n in range(500)]
    registry = registry_of(
        model=[{}],
        model_version=[{}],
        training_run=runs,
        evaluation_metric=runs,
        hyperparameter=runs + [{"run_id": "lost"}] * lost,
    )

    report, rows_read = with_task_counts("Records Read", collected_census, registry)

    assert len(report["orphans"]) == lost
    assert sum(rows_read) // len(runs) == 3 + lost


def test_orphan_lookup_defers_json_serialization_and_shuffles_only_orphans(
    registry_of, configure, with_shuffled_rows, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    snapshots = [{"snapshot_id": n} for n in range(500)] + [{"run_id": "lost"}]
    registry = registry_of(
        model=[{}], model_version=[{}], training_run=[{}], evaluation_metric=snapshots
    )
    orphans_df = check_referential_integrity(registry)["orphans"]
    orphans_df.explain()
    downstream_plan, _, upstream_plan = capsys.readouterr().out.rpartition(
        "Generate stack"
    )

    actual, shuffled_row_count = with_shuffled_rows(rows_of, orphans_df, "row_key")

    assert "Json" in downstream_plan and "Json" not in upstream_plan
    assert actual == [("lost|1",)] and shuffled_row_count < 10


def test_public_export_is_idempotent(spark, awkward_dir, tmp_path):
    first_summary = rows_of(public_registry_export_job(spark, awkward_dir, tmp_path))
    second_summary = rows_of(
        public_registry_export_job(
            spark, tmp_path / "public_registry", tmp_path / "again"
        )
    )
    assert_same_rows(
        second_summary,
        [(name, row_count, 0, nulls) for name, row_count, _, nulls in first_summary],
    )


def test_rejects_public_copy_with_privacy_violations(spark, awkward_dir):
    violations = "a private dataset, a private model, a run's user, an artifact's user, an orphan"
    with pytest.raises(PrivacyViolationError, match=violations):
        verify_public_copy(load_registry(spark, awkward_dir))

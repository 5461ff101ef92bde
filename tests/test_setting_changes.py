"""Test hyperparameter change detection: key constraint violations, shuffle volume and skew."""

import pytest

from runledger.analytics.tuning.settings import hyperparameter_changes
from runledger.operators.segments import MIN_SEGMENT_ROWS_CONF
from tests.building import setting
from tests.comparing import assert_same_rows, rows_of


def changes(registry) -> list[tuple]:
    return rows_of(hyperparameter_changes(registry))


def runs(model_id: str | None, *run_ids: str | None) -> list[dict]:
    return [{"model_id": model_id, "run_id": run_id} for run_id in run_ids]


@pytest.mark.parametrize(
    "segment_rows, broadcast_bytes", [(2, -1), (1000, -1), (1000, "10m")]
)
def test_null_names_never_match_and_duplicate_keys_fan_out(
    registry_of, configure, segment_rows, broadcast_bytes
):
    configure(MIN_SEGMENT_ROWS_CONF, segment_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    settings = [
        ("a", None, "1"),
        ("b", None, "1"),
        ("a", "unset", None),
        ("b", "unset", None),
    ]
    settings += [
        ("a", "", None),
        ("b", "", ""),
        ("a", "tag", "1", None),
        ("b", "tag", "1"),
    ]
    settings += [("c", "twice", value) for value in "112"]
    settings += [("d", "twice", value) for value in "23"]
    settings += [
        ("f", "seed", "1"),
        ("g", "seed", "2"),
        ("h", "seed", "3"),
        ("h", "new", "1"),
    ]
    settings += [(None, "seed", "4"), ("orphan", "seed", "5")]
    registry = registry_of(
        training_run=runs(None, None, "a", "b")
        + runs("m", *"cdef")
        + runs("n", *"ghh"),
        hyperparameter=[setting(*row) for row in settings],
    )

    assert_same_rows(
        changes(registry),
        [
            (None, "b", "a", None, "removed", "1", None),
            (None, "b", "a", None, "added", None, "1"),
            (None, "b", "a", "", "changed", None, ""),
            (None, "b", "a", "tag", "changed", "1", "1"),
            *[("m", "d", "c", "twice", "changed", "1", new) for new in "2233"],
            ("m", "d", "c", "twice", "changed", "2", "3"),
            *[("m", "e", "d", "twice", "removed", old, None) for old in "23"],
            ("m", "f", "e", "seed", "added", None, "1"),
            *[
                ("n", "h", prev_run_id, "seed", "changed", "2", "3")
                for prev_run_id in "gh"
            ],
        ],
    )


def test_returns_no_changes_when_runs_or_settings_are_empty(registry_of):
    assert changes(registry_of(training_run=runs("m", "a", "b"))) == []
    assert changes(registry_of(hyperparameter=[{}])) == []


def test_each_setting_is_shuffled_at_most_twice(
    registry_of, configure, with_shuffled_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    run_ids = [f"{number:04}" for number in range(1000)]
    settings = [
        setting(run_id, f"name {n}", run_id) for run_id in run_ids for n in range(10)
    ]
    registry = registry_of(training_run=runs("m", *run_ids), hyperparameter=settings)

    actual, shuffled_row_count = with_shuffled_rows(changes, registry)

    assert len(actual) == len(settings) - 10
    assert shuffled_row_count < 2 * len(settings) + 5 * len(run_ids)


def test_skewed_run_is_distributed_across_tasks(
    registry_of, configure, with_task_counts
):
    configure(MIN_SEGMENT_ROWS_CONF, 200)
    settings = [setting("b", f"name {number}", "1") for number in range(4000)]
    registry = registry_of(
        training_run=runs("m", "a", "b", "c"), hyperparameter=settings
    )

    actual, rows_read = with_task_counts("Total Records Read", changes, registry)

    assert [row[4] for row in sorted(actual)] == ["added"] * 4000 + ["removed"] * 4000
    assert max(rows_read) < len(settings) / 2

"""Hand-computed test cases for report values, sort order, and the report export suite."""

import csv
from datetime import timedelta
from decimal import Decimal

import pytest

from runledger import load_registry
from runledger.analytics.deployments.evidence import deployment_scores_as_of
from runledger.analytics.training.failures import failure_spike_days
from runledger.reports import suite
from runledger.reports.category_statistics import category_statistics
from runledger.reports.deployment_ab import deployment_ab
from runledger.reports.export import export_report
from runledger.reports.learning_rate_sensitivity import (
    QUARANTINE_DIR,
    learning_rate_sensitivity_job,
)
from runledger.reports.model_leaderboard import model_leaderboard
from runledger.reports.model_lifecycle import LIFECYCLE_STATUSES, model_lifecycle
from runledger.reports.monthly_activity import monthly_activity
from runledger.reports.problem_type_champions import problem_type_champions
from runledger.reports.user_scorecard import (
    OVERFLOW_DIR,
    export_storage_overflows,
    find_storage_overflows,
    user_scorecard,
    user_scorecard_job,
)
from runledger.reports.version_deltas import version_deltas
from runledger.sources.csv_files import import_csv
from runledger.sources.location import Location
from tests.building import START_TIME, make_experiment_tables, setting, write_registry
from tests.comparing import rows_of


def format_rows(result, *columns):
    return [" ".join(map(str, row)) for row in rows_of(result, *columns)]


def test_leaderboard_keeps_tied_rows_and_leaves_rank_gaps(registry_of):
    runs = [
        ("1", "A", "v", [0.9, 0.1, 0.9]),
        ("2", "B", "v", [0.8]),
        ("3", "B", "v", [1], "Failed"),
    ]
    report = model_leaderboard(registry_of(**make_experiment_tables(*runs)))
    assert format_rows(report, "model_name", "global_rank") == ["A 1", "A 1", "B 3"]


def test_version_deltas_weight_by_snapshot_and_sort_lexicographically(registry_of):
    first_version_runs = [
        ("1", "A", "v1.0.0", [0.2, 0.4, 0.6]),
        ("2", "A", "v1.0.0", [1]),
        ("3", "A", "v1.0.0", []),
    ]
    later_version_runs = [("4", "A", "v1.2.0", [0.6]), ("5", "A", "v1.10.0", [0.9])]
    report = version_deltas(
        registry_of(**make_experiment_tables(*first_version_runs, *later_version_runs))
    )
    assert format_rows(
        report, "version_no", "avg_f1", "run_count", "f1_delta_vs_prev"
    ) == [
        "v1.0.0 0.5500 2 None",
        "v1.10.0 0.9000 1 0.3500",
        "v1.2.0 0.6000 1 -0.3000",
    ]


def test_storage_total_includes_join_fan_out_unless_exact(registry_of):
    registry = registry_of(
        users=[
            {"first_name": "A", "middle_name": "", "last_name": "B"},
            {"user_id": "idle"},
        ],
        training_run=[{"run_id": run, "user_id": "x"} for run in "123"],
        user_link=[
            {"object_type": "model", "object_id": r, "role": r}
            for r in ("Owner", "Viewer")
        ],
        model_artifact=[{"user_id": "x", "file_size": 2**30}],
    )
    columns = ("full_name", "models_owned", "total_storage_gb")
    assert format_rows(user_scorecard(registry), *columns) == [
        "A  B 1 6.000",
        "None 0 0.000",
    ]
    assert format_rows(user_scorecard(registry, "exact"), *columns) == [
        "A  B 1 1.000",
        "None 0 0.000",
    ]


@pytest.mark.parametrize(
    "scores, figures",
    [
        ([0.1234, 0.5679], "0.3457 0.3457 0.3143"),
        ([0.7], "0.7000 0.7000 None"),
        ([0.7, 0.7, 0.7, 0.7001], "0.7000 0.7000 0.0001"),
    ],
)
def test_category_statistics_round_half_up(registry_of, scores, figures):
    report = category_statistics(
        registry_of(**make_experiment_tables(("1", "A", "v", scores)))
    )
    assert format_rows(report, "avg_f1", "median_f1", "f1_std_dev") == [figures]


def test_ab_verdicts_at_threshold_with_and_without_imputation(registry_of):
    scores = {"base": [0.5], "edge": [0.52], "up": [0.5201], "down": [0.4799, 0.4799]}
    comparisons = [
        ("A", version, "base") for version in ("edge", "up", "down", "untrained")
    ]
    comparisons += [("A", "base", None), ("B", "blank", "blank")]
    deployments = [
        {
            "deployment_id": v,
            "model_id": m,
            "version_number": v,
            "compared_with": baseline,
        }
        for m, v, baseline in comparisons
    ]
    runs = [(v, "A", v, f1) for v, f1 in scores.items()] + [("none", "B", "blank", [])]
    registry = registry_of(**make_experiment_tables(*runs, deployment=deployments))

    columns = ("challenger_version", "f1_improvement", "ab_verdict")
    expected = [
        "down -0.0201 baseline_wins",
        "up 0.0201 challenger_wins",
        "edge 0.0200 no_significant_diff",
        "untrained 0.0000 no_significant_diff",
    ]
    assert format_rows(deployment_ab(registry), *columns) == [
        "blank 0.1300 challenger_wins",
        *expected,
    ]
    unimputed_df = deployment_ab(registry, impute=False)
    assert format_rows(unimputed_df, *columns) == [
        *expected,
        "blank None insufficient_data",
    ]


def test_unfinished_runs_lower_the_success_rate(registry_of):
    runs = [
        {"run_id": str(n), "status": "Running" if n else "Completed"} for n in range(16)
    ]
    assert format_rows(monthly_activity(registry_of(training_run=runs))) == [
        "2025-01 16 1 0 0 6.3 0 1"
    ]


def test_champions_tie_only_on_unrounded_means(registry_of):
    runs = [("1", "A", "near", [0.9, 0.9001]), ("2", "A", "one", [0.9001])]
    runs += [("3", "A", "three", [0.9, 0.9001, 0.9002])]
    report = problem_type_champions(registry_of(**make_experiment_tables(*runs)))
    assert format_rows(report, "version_no", "avg_f1") == ["one 0.9001", "three 0.9001"]


def test_buckets_and_sorts_unrounded_rates_and_quarantines_invalid_rates(
    spark, tmp_path
):
    rates = ["0.1", "1e-3", "0.000" + "9" * 20, "5E-2", " 0.01", "abc", "1e12"]
    runs = [(str(i), "A", "v", [0.9, 0.4]) for i in range(len(rates))]
    settings = [setting(str(i), "learning_rate", rate) for i, rate in enumerate(rates)]
    registry_dir = write_registry(
        tmp_path / "in", **make_experiment_tables(*runs, hyperparameter=settings)
    )

    report = learning_rate_sensitivity_job(spark, registry_dir, tmp_path)

    assert format_rows(report, "learning_rate", "lr_bucket", "final_f1") == [
        "0.001000 very_low 0.4000",
        "0.001000 low 0.4000",
        "0.010000 medium 0.4000",
        "0.050000 high 0.4000",
        "0.100000 very_high 0.4000",
    ]
    assert sorted(format_rows(spark.read.parquet(str(tmp_path / QUARANTINE_DIR)))) == [
        "5 abc",
        "6 1e12",
    ]


def test_lifecycle_status_follows_the_latest_deployment(registry_of):
    scores = {"a": [0.8], "b": [0.7999], "c": [], "d": [0.9], "e": []}
    deployments = [
        {"deployment_id": m, "model_id": m, "status": "Production"} for m in "abcd"
    ]
    deployments += [
        {"model_id": "d", "status": "Staging", "deployed_at": START_TIME + timedelta(1)}
    ]
    tables = make_experiment_tables(
        *((m, m, "v", f1) for m, f1 in scores.items()), deployment=deployments
    )

    actual = rows_of(
        model_lifecycle(registry_of(**tables)), "model_name", "lifecycle_status"
    )

    assert actual == [
        (m, LIFECYCLE_STATUSES[stage]) for m, stage in zip("abcde", (0, 1, 1, 2, 3))
    ]


@pytest.mark.parametrize("baseline_runs, is_spike", [(10, False), (11, True)])
def test_failure_spike_threshold_is_exclusive(registry_of, baseline_runs, is_spike):
    runs = [
        {"run_id": str(n), "status": "Completed" if n else "Failed"}
        for n in range(baseline_runs)
    ]
    runs += [{"status": "Failed", "start_time": START_TIME + timedelta(28)}]
    days = failure_spike_days(registry_of(training_run=runs)).orderBy("day")
    assert rows_of(days, "is_spike") == [(False,), (is_spike,)]


REPORT_SORT_KEYS = {
    "model_leaderboard": lambda row: int(row["global_rank"]),
    "version_deltas": lambda row: (row["model_name"], row["version_no"]),
    "dataset_size_performance": lambda row: -int(row["num_rows"]),
    "user_scorecard": lambda row: -int(row["runs_triggered"]),
    "category_statistics": lambda row: -Decimal(row["avg_f1"]),
    "deployment_ab": lambda row: -abs(Decimal(row["f1_improvement"])),
    "monthly_activity": lambda row: row["year_month"],
    "problem_type_champions": lambda row: row["problem_type"],
    "learning_rate_sensitivity": lambda row: Decimal(row["learning_rate"]),
    "model_lifecycle": lambda row: (
        LIFECYCLE_STATUSES.index(row["lifecycle_status"]),
        -Decimal(row["best_f1"].replace("NULL", "-99")),
    ),
}


def test_as_of_scores_include_snapshots_at_or_before_deployment_time(registry_of):
    midnight = START_TIME.replace(hour=0, minute=0)
    snapshot_hours = [2, 4, 6, 26]
    deployment_hours = [1, 2, 3, 6, 7, 26]
    tables = make_experiment_tables(
        *((str(h), str(h), "v", [0.1, 0.2, 0.3, 0.4]) for h in deployment_hours)
    )
    for row in tables["evaluation_metric"]:
        row["recorded_at"] = midnight + timedelta(
            hours=snapshot_hours[row["snapshot_id"] - 1]
        )
    deployments = [
        {"deployment_id": str(h), "model_id": str(h), "version_number": "v"}
        | {"deployed_at": midnight + timedelta(hours=h)}
        for h in deployment_hours
    ]
    scores_df = deployment_scores_as_of(registry_of(**tables, deployment=deployments))
    assert dict(rows_of(scores_df, "deployment_id", "version_snapshots")) == {
        "1": 0,
        "2": 1,
        "3": 1,
        "6": 3,
        "7": 3,
        "26": 4,
    }


def test_storage_overflow_is_reported_at_full_precision(spark, registry_of, tmp_path):
    count = 400_000
    registry = registry_of(
        users=[{}, {"user_id": "idle"}],
        model_artifact=[{"user_id": "x", "file_size": 2**62}] * 1024,
    )
    base_df = spark.range(count).selectExpr(
        "'x' AS user_id", "string(id) AS object_id", "'' AS role"
    )
    links_df = base_df.selectExpr(
        "*", "explode(array('model', 'dataset', 'deployment')) AS object_type"
    )
    registry = registry.replacing({"training_run": base_df, "user_link": links_df})

    assert rows_of(user_scorecard(registry), "total_storage_gb") == [(None,), (0,)]
    assert rows_of(find_storage_overflows(registry)) == [
        ("x", 2**72, *[count] * 4, f"{2**42 * count**4}.000")
    ]
    export_storage_overflows(
        registry, user_scorecard(registry), Location(spark, tmp_path), ""
    )
    overflow_df = import_csv(spark, tmp_path / OVERFLOW_DIR)
    assert rows_of(overflow_df, "user_id", "total_storage_gb") == [
        ("x", f"{2**42 * count**4}.000")
    ]


def test_overflow_export_is_header_only_without_overflows(spark, awkward_dir, tmp_path):
    user_scorecard_job(spark, awkward_dir, tmp_path)
    overflow_df = import_csv(spark, tmp_path / OVERFLOW_DIR)
    assert (
        overflow_df.columns
        == find_storage_overflows(load_registry(spark, awkward_dir)).columns
    )
    assert overflow_df.collect() == []


def test_checks_for_existing_export_before_computing_report(
    spark, awkward_dir, tmp_path
):
    def fail_if_called(registry):
        raise AssertionError("the report was computed again")

    expected = rows_of(
        export_report(spark, "deltas", version_deltas, awkward_dir, tmp_path)
    )

    assert (
        rows_of(export_report(spark, "deltas", fail_if_called, awkward_dir, tmp_path))
        == expected
    )
    with pytest.raises(FileExistsError):
        export_report(
            spark,
            "deltas",
            fail_if_called,
            write_registry(tmp_path / "other"),
            tmp_path,
        )


def test_empty_reports_are_exported_with_their_headers(spark, tmp_path):
    summary_df = suite.report_suite_export_job(
        spark, write_registry(tmp_path / "in"), tmp_path
    )

    headers = {
        name: header
        for name, header, row_count in rows_of(summary_df)
        if row_count == 0
    }
    assert headers.keys() == REPORT_SORT_KEYS.keys()
    assert headers["monthly_activity"].startswith("year_month,total_runs,")


def test_suite_resumes_after_failure_and_exports_sorted_rows(
    spark, awkward_dir, tmp_path, monkeypatch, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setitem(
            suite.REPORTS,
            "monthly_activity",
            lambda registry: monthly_activity(registry).where(
                "raise_error('stopped') IS NULL"
            ),
        )
        suite.report_suite_export_job(spark, awkward_dir, tmp_path)
    completed_files = set(tmp_path.glob("*/part-*"))
    assert {path.name for path in tmp_path.iterdir()} == {
        *REPORT_SORT_KEYS,
        QUARANTINE_DIR,
        OVERFLOW_DIR,
    } - {"monthly_activity"}

    summary_rows = rows_of(suite.report_suite_export_job(spark, awkward_dir, tmp_path))

    assert completed_files < set(tmp_path.glob("*/part-*"))
    assert sorted(name for name, _, _ in summary_rows) == sorted(REPORT_SORT_KEYS)
    for name, header, row_count in summary_rows:
        records = []
        for part in sorted((tmp_path / name).glob("part-*.csv")):
            with part.open(newline="", encoding="utf-8") as csv_file:
                records += csv.DictReader(csv_file)
        assert (",".join(records[0]), len(records)) == (header, row_count)
        assert (
            row_count == suite.REPORTS[name](load_registry(spark, awkward_dir)).count()
        )
        assert records == sorted(records, key=REPORT_SORT_KEYS[name])

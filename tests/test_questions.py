"""Test the sort order of jobs that return ordered results."""

from datetime import timedelta

from runledger.questions.deployments import deployment_log_job
from runledger.questions.runs import longest_runs_job
from tests.building import START_TIME, write_registry


def test_deployment_log_sorts_by_environment_then_time_desc_then_id(spark, tmp_path):
    rollouts = [("e", "Staging", 5), ("a", "Production", 1), ("d", "Production", 2)]
    rollouts += [
        ("c", "Production", 2),
        ("b", "production", 9),
        ("f", "Development", 0),
    ]
    deployments = [
        {
            "deployment_id": deployment_id,
            "environment": environment,
            "deployed_at": START_TIME + timedelta(day),
        }
        for deployment_id, environment, day in rollouts
    ]
    log_df = deployment_log_job(spark, write_registry(tmp_path, deployment=deployments))
    assert "".join(row.deployment_id for row in log_df.collect()) == "fcdaeb"


def test_longest_runs_sort_by_duration_desc_with_nulls_last(spark, tmp_path):
    hours_by_run = {"b": None, "f": 1, "a": None, "e": 30, "c": -2, "d": 1}
    runs = [
        {
            "run_id": run_id,
            "end_time": None if hours is None else START_TIME + timedelta(hours=hours),
        }
        for run_id, hours in hours_by_run.items()
    ]
    longest_runs_df = longest_runs_job(
        spark, write_registry(tmp_path, training_run=runs)
    )
    assert "".join(row.run_id for row in longest_runs_df.collect()) == "edfcab"

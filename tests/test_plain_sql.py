"""Test that jobs expressible in SQL return the same rows as their reference queries."""

import pytest

from runledger.catalog import discover_jobs, writes_files
from runledger.plain_sql import get_reference_sql
from runledger.reports.suite import REPORTS
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
STATEMENTS = get_reference_sql()


def check(spark, job_name, registry_dir, output_dir):
    job = JOBS[job_name]
    result_df = (
        job(spark, registry_dir, output_dir)
        if writes_files(job)
        else job(spark, registry_dir)
    )
    assert assert_matches_sql(result_df, STATEMENTS[job_name], registry_dir) > 0


@pytest.mark.parametrize(
    "name", [*REPORTS, "learning_curves", "deployment_scores_as_of"]
)
def test_job_matches_reference_sql_on_sample_registry(spark, name, data_dir, tmp_path):
    check(spark, name, data_dir / "sf0.01", tmp_path)

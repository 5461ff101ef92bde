"""Tests for the command-line interface."""

import pytest

from runledger.catalog import discover_jobs
from runledger.cli import EXIT_RULE_VIOLATIONS, main
from tests.building import write_registry


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name} " in help_text for name in discover_jobs())


def test_export_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["report_suite_export", "registry"])
    assert "needs an output_dir" in capsys.readouterr().err


@pytest.mark.parametrize(
    "role, status", [("Surfer", 0), ("surfer", EXIT_RULE_VIOLATIONS)]
)
def test_audit_exit_code_reflects_rule_violations(spark, tmp_path, role, status):
    registry_dir = write_registry(tmp_path / "in", users=[{"role": role}])
    assert main(["registry_audit", str(registry_dir), str(tmp_path / "out")]) == status


def test_query_output_table_is_replaced_on_rerun(spark, awkward_dir, tmp_path):
    for _ in range(2):
        assert (
            main(["check_row_rules", str(awkward_dir), str(tmp_path), "--show", "0"])
            == 0
        )
    first, second = sorted((tmp_path / "check_row_rules").iterdir())
    assert (
        spark.read.parquet(str(first)).count()
        == spark.read.parquet(str(second)).count()
        > 0
    )

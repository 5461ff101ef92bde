"""Command-line interface: `python -m runledger JOB REGISTRY_DIR [OUTPUT_DIR]`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runledger.catalog import discover_jobs, get_job_summary, writes_files
from runledger.session import build_session
from runledger.sources.location import Location
from runledger.sources.registry import load_registry
from runledger.sources.scratch import ScratchScope
from runledger.sources.versioned import replace_table

# Exit code for an audit that finds rule violations; 1 means a crash and 2 a usage error.
EXIT_RULE_VIOLATIONS = 3


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:<30}{get_job_summary(job)}"
        for name, job in sorted(discover_jobs().items())
    )
    parser = argparse.ArgumentParser(
        prog="runledger",
        description="Run one job over a registry of machine-learning experiments.",
        epilog=f"registry_audit exits with {EXIT_RULE_VIOLATIONS} if a rule is broken.\n\njobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    parser.add_argument(
        "registry_dir", help="the folder with one <table>.parquet per table"
    )
    parser.add_argument(
        "output_dir", nargs="?", help="where outputs go; many jobs can share it"
    )
    parser.add_argument(
        "--master", help="a Spark master such as local[8]; not for spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--verify", action="store_true", help="check all tables' schemas first"
    )
    return parser


def run_job(
    spark: SparkSession, name: str, registry_dir: str, output_dir: str | None
) -> DataFrame:
    """Run a job by name.

    If `output_dir` is set and the job writes no files itself, save its result to `output_dir/name`.
    """
    job = discover_jobs()[name]
    if writes_files(job):
        return job(spark, registry_dir, output_dir)
    if output_dir is None:
        return job(spark, registry_dir)
    with ScratchScope():
        return replace_table(
            Location(spark, output_dir) / name, job(spark, registry_dir)
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the command-line arguments, run the requested job and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.output_dir is None and writes_files(discover_jobs()[args.job]):
        parser.error(f"{args.job} writes files, so it needs an output_dir")
    spark = build_session(args.master)
    if args.verify:
        load_registry(spark, args.registry_dir, verify=True)
    result = run_job(spark, args.job, args.registry_dir, args.output_dir)
    if args.show:
        result.show(args.show, truncate=40)
    if args.job == "registry_audit" and not result.where("bad_rows > 0").isEmpty():
        return EXIT_RULE_VIOLATIONS
    return 0

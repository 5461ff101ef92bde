"""Test that streams match batch results regardless of batching, ordering, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from runledger.catalog import discover_jobs
from runledger.plain_sql import get_reference_sql
from runledger.streaming.runner import FILES_PER_BATCH_SETTING, POLL_INTERVAL_SETTING
from tests.building import write_table
from tests.comparing import assert_matches_sql, rows_of

STREAMED_TABLES = {
    "stream_write_ingest": "registry_write",
    "stream_run_turnaround": "registry_write",
    "stream_monthly_activity": "training_run",
    "stream_latest_deployment": "deployment",
    "stream_model_best": "evaluation_metric",
    "stream_run_progress": "evaluation_metric",
    "stream_metric_windows": "evaluation_metric",
    "stream_logging_sessions": "evaluation_metric",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, name, awkward, tmp_path, configure
):
    configure(FILES_PER_BATCH_SETTING, 1)
    configure("spark.sql.shuffle.partitions", 2)
    source_table = STREAMED_TABLES[name]
    registry_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for table in awkward.keys() - {source_table}:
        write_table(registry_dir / f"{table}.parquet", table, awkward[table])
    rows = Random(0).sample(awkward[source_table], len(awkward[source_table]))

    def write_input_file(part: int) -> None:
        write_table(
            registry_dir / f"{source_table}.parquet" / f"{part}.parquet",
            source_table,
            rows[part::3],
        )

    write_input_file(0)
    write_input_file(1)
    discover_jobs()[name](spark, registry_dir, output_dir)
    # Simulate a crash after the second micro-batch is written but before it is committed.
    commits_dir = output_dir / name / "checkpoint" / "commits"
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink()
    write_input_file(2)
    result_df = discover_jobs()[name](spark, registry_dir, output_dir)

    reference_sql = get_reference_sql()
    assert_matches_sql(
        result_df,
        reference_sql.get(name, reference_sql["monthly_activity"]),
        registry_dir,
    )


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path, configure):
    configure(POLL_INTERVAL_SETTING, "200 milliseconds")
    commits_dir = tmp_path / "stream_run_progress" / "checkpoint" / "commits"

    def write_input_file(snapshot_id: int, loss: float) -> None:
        staging_path = tmp_path / "evaluation_metric.parquet" / "_arriving"
        write_table(
            staging_path,
            "evaluation_metric",
            [{"snapshot_id": snapshot_id, "validation_loss": loss}],
        )
        staging_path.rename(staging_path.with_name(f"{snapshot_id}.parquet"))

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 60
        while (
            not (commits_dir / str(batch_id)).exists() and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    write_input_file(0, 0.2)
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            discover_jobs()["stream_run_progress"], spark, tmp_path, tmp_path
        )
        wait_for_batch(0)
        write_input_file(1, 0.5)
        wait_for_batch(1)
        for query in spark.streams.active:
            query.stop()

    assert rows_of(job_future.result(), "snapshots", "diverging") == [(2, True)]

"""Test the physical plan properties that jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from runledger import load_registry
from runledger.analytics.training.curves import early_stopping_points
from runledger.analytics.training.run_summary import run_summary
from runledger.catalog import discover_jobs, writes_files
from runledger.integrity.row_checks import check_enums, check_ranges
from runledger.operators.joins import lookup, selective_lookup, split_by_bloom_filter
from runledger.operators.segments import MIN_SEGMENT_ROWS_CONF
from runledger.plans.scores import aggregate_run_scores
from runledger.reports.category_statistics import category_statistics
from runledger.reports.model_lifecycle import get_latest_deployments
from runledger.sources.location import Location
from runledger.writes.deletes import delete_rows
from tests.building import write_registry


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def registry(spark, awkward_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return load_registry(spark, awkward_dir)


def test_lookup_splits_skewed_partitions_unlike_plain_join(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    max_ids_df = skewed_df.groupBy("key").agg(F.max("id").alias("peak"))

    for joined_df, expect_skew_join in [
        (lookup(skewed_df, max_ids_df, ["key"]), True),
        (skewed_df.join(max_ids_df, "key"), False),
    ]:
        assert len(joined_df.collect()) == 60_000
        assert ("skew=true" in plan_of(joined_df)) == expect_skew_join


def test_selective_lookup_filters_unmatched_rows_before_shuffle(
    spark, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(20_000).selectExpr("id", "nullif(id % 5000, 0) AS key")
    lookup_df = spark.range(0, 5000, 100).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )

    joined_df = selective_lookup(df, lookup_df, ["key"])

    plan = plan_of(joined_df)
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("BroadcastHashJoin")
    )
    assert sorted(joined_df.collect()) == sorted(df.join(lookup_df, "key").collect())
    with pytest.raises(TypeError):
        selective_lookup(df, lookup_df.selectExpr("int(key) AS key"), ["key"])


def test_bloom_filter_has_no_false_negatives_with_undersized_bitmap(spark, monkeypatch):
    monkeypatch.setattr("runledger.operators.joins._BITMAP_WORDS", 4)
    df = spark.range(2000).selectExpr("id", "nullif(id % 500, 0) AS parent")
    keys_df = spark.range(0, 500, 10)

    candidates, excluded = (
        part.collect()
        for part in split_by_bloom_filter(df, keys_df, "id - 1", "parent")
    )

    matches = {
        row
        for row in candidates + excluded
        if {row.id - 1, row.parent} & set(range(0, 500, 10))
    }
    assert sorted(candidates + excluded) == df.collect()
    assert excluded and matches < set(candidates)


@pytest.mark.parametrize("segment_rows", [3, 1_000_000])
def test_early_stopping_applies_window_to_completed_runs_only(
    registry, configure, plan_of, segment_rows
):
    configure(MIN_SEGMENT_ROWS_CONF, segment_rows)
    plan_above_join, join, _ = plan_of(early_stopping_points(registry)).partition(
        "LeftSemi"
    )
    assert join and "Window" in plan_above_join
    assert "Exchange" not in plan_above_join.rpartition("Window")[2]


def test_final_scores_avoid_sort_and_prune_columns(registry, plan_of):
    plan = plan_of(
        aggregate_run_scores(registry.evaluation_metric).select("run_id", "final_f1"),
        "formatted",
    )
    assert "Sort" not in plan
    assert (
        "ReadSchema: struct<run_id:string,snapshot_id:bigint,f1_score:decimal(5,4)>"
        in plan
    )


def test_run_summary_shuffles_each_table_once(registry, plan_of):
    assert plan_of(run_summary(registry)).count("Exchange") == 5


def test_latest_deployments_apply_window_group_limit_before_shuffle(registry, plan_of):
    plan = plan_of(get_latest_deployments(registry))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_row_checks_push_down_filters_and_avoid_shuffles(registry, plan_of):
    assert "LessThanOrEqual(file_size,0)" in plan_of(
        check_ranges(registry), "formatted"
    )
    assert "Exchange" not in plan_of(check_ranges(registry)) + plan_of(
        check_enums(registry)
    )


def test_category_statistics_and_deletes_each_scan_snapshots_once(
    spark, registry, tmp_path
):
    snapshots_df = registry.evaluation_metric
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_registry = registry.replacing(
        {"evaluation_metric": snapshots_df.mapInArrow(count_rows, snapshots_df.schema)}
    )
    category_statistics(instrumented_registry).collect()
    assert rows_read.value == snapshots_df.count()

    deletion = delete_rows(
        instrumented_registry,
        {"model": registry.model.where("is_public").select("model_id")},
    )
    deletion.write(Location(spark, tmp_path), {})
    assert rows_read.value == 2 * snapshots_df.count()
    rows_written = load_registry(spark, tmp_path).row_count("evaluation_metric")
    assert (
        0
        < rows_written
        == deletion.remaining("evaluation_metric").count()
        < snapshots_df.count()
    )


@pytest.mark.parametrize(
    "name",
    [
        "model_leaderboard",
        "approx_frequent_settings",
        "baseline_chain_roots",
        "lineage_components",
        "lineage_influence",
        "team_communities",
        "run_failure_risk",
        "final_f1_forecast",
        "run_outcome_clusters",
        "dataset_adjusted_scores",
        "nearest_completed_run",
        "anomalous_learning_curves",
        "snapshot_retention",
        "deployment_manifests",
        "stream_write_ingest",
        "stream_monthly_activity",
    ],
)
def test_job_returns_no_rows_for_empty_registry(spark, tmp_path, name):
    job = discover_jobs()[name]
    registry_dir = write_registry(tmp_path / "in")
    result_df = job(
        spark, registry_dir, *([tmp_path / "out"] if writes_files(job) else [])
    )
    assert result_df.collect() == []

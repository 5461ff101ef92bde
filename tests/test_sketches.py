"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from runledger import Registry, load_registry
from runledger.analytics.sketches import (
    QUANTILES,
    approx_active_counts_job,
    approx_frequent_settings,
    approx_score_quantiles,
)
from tests.comparing import create_duckdb_connection, rows_of


@pytest.fixture(params=["awkward", "sf0.1"])
def registry_dir(request, awkward_dir, data_dir):
    return awkward_dir if request.param == "awkward" else data_dir / request.param


def test_active_counts_are_within_five_percent(spark, registry_dir, tmp_path):
    exact = create_duckdb_connection(registry_dir).sql(
        """SELECT period, count(*), count(DISTINCT run_id), count(DISTINCT model_id),
                  count(DISTINCT user_id)
           FROM evaluation_metric JOIN training_run USING (run_id),
                unnest([recorded_at::DATE::TEXT, strftime(recorded_at, '%Y-%m'), 'all']) t (period)
           GROUP BY period"""
    )
    expected = {period: counts for period, *counts in exact.fetchall()}

    actual = rows_of(approx_active_counts_job(spark, registry_dir, tmp_path))

    assert sorted(row[1] for row in actual) == sorted(expected)
    for _, period, snapshots, *estimates in actual:
        assert snapshots == expected[period][0]
        assert estimates == pytest.approx(expected[period][1:], rel=0.05, abs=2)


def test_quantiles_are_input_values_within_rank_error(spark, registry_dir):
    exact = create_duckdb_connection(registry_dir).sql(
        """SELECT category, problem_type, metric, list(reading ORDER BY reading)
           FROM (UNPIVOT evaluation_metric ON f1_score, validation_loss
                 INTO NAME metric VALUE reading)
           JOIN training_run USING (run_id) JOIN model USING (model_id)
           WHERE status = 'Completed' GROUP BY ALL"""
    )
    groups = {row[:3]: row[3] for row in exact.fetchall()}

    actual = rows_of(approx_score_quantiles(load_registry(spark, registry_dir)))

    assert sorted(row[:4] for row in actual) == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for row in actual:
        values = groups[row[:3]]
        tolerance = 0.001 * row[3] + 1
        for quantile, estimate in zip(QUANTILES.values(), row[4:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_frequent_settings_are_detected_in_long_tailed_data(spark):
    total = 400_000
    settings = spark.range(total, numPartitions=70).selectExpr(
        "CASE WHEN id < 2000 THEN '1:a' WHEN id % 2 = 1 THEN 'tail' ELSE '' END AS parameter_name",
        """CASE WHEN id < 2000 THEN 'b' WHEN id % 10 = 0 THEN '1:ab' WHEN id % 260 = 2 THEN 'rare'
                ELSE string(id) END AS value""",
    )

    actual = rows_of(
        approx_frequent_settings(Registry.of(spark, {"hyperparameter": settings}))
    )

    assert {row[3] for row in actual} == {total}
    counts = {(name, value): count for name, value, count, _ in actual}
    assert counts == pytest.approx(
        {("1:a", "b"): 2_000, ("", "1:ab"): 39_800}, abs=0.0005 * total
    )

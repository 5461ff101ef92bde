"""Test the sparse linear system solver."""

import numpy as np
import pytest

from runledger.operators.linear_system import solve_dominant
from runledger.operators.segments import MIN_SEGMENT_ROWS_CONF
from tests.building import make_df


def test_off_diagonal_entries_are_not_reshuffled_per_iteration(
    spark, configure, with_shuffled_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MIN_SEGMENT_ROWS_CONF, 100)
    rng, size = np.random.default_rng(3), 150
    weights = np.triu(rng.random((size, size)), 1)
    # The first node is isolated: it has no off-diagonal entries.
    weights[0] = 0
    weights += weights.T
    diagonal = weights.sum(axis=0) + 1
    rhs = 100 + 50 * rng.random(size)
    nodes = list(zip(range(size), diagonal, rhs))
    entries = [(*index, weights[index]) for index in zip(*weights.nonzero())]
    equations_df = make_df(spark, nodes, "node long, diagonal double, total double")
    off_diagonal_df = make_df(spark, entries, "node long, other long, weight double")

    solution_df, shuffled_rows = with_shuffled_rows(
        solve_dominant, equations_df, off_diagonal_df, 1e-9
    )

    expected = np.linalg.solve(weights + np.diag(diagonal), rhs)
    assert [row.value for row in sorted(solution_df.collect())] == pytest.approx(
        expected, rel=1e-9
    )
    assert 0 < shuffled_rows < 4 * len(entries)

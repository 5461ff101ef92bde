"""Test set operators against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from runledger import load_registry
from runledger.analytics.tuning.nearest_run import nearest_completed_run
from runledger.operators.nearest_set import (
    build_hashed_sets,
    find_nearest_sets,
    generate_candidate_pairs,
)
from runledger.operators.segments import MIN_SEGMENT_ROWS_CONF
from runledger.operators.sets import count_co_occurrences, compute_set_fingerprints
from tests.building import make_df
from tests.comparing import assert_same_rows, rows_of

OWNERS = "owner int, block string, is_probe boolean"
MEMBERS = "owner int, member int"


def assert_best_matches(actual, owners, sets, threshold, share=1.0, tolerance=0.0):
    """Assert that Jaccard similarities are exact and recall is at least `share`.

    A match counts toward recall if it is within `tolerance` of the best similarity.
    `owners` maps each owner to its (block, is_probe).
    """
    assert sorted(row[0] for row in actual) == sorted(
        o for o in sets if owners[o][1] and sets[o]
    )
    within_tolerance = []
    for owner, block, match, similarity in actual:
        candidates = (other for other in sets if owners[other] == (block, False))
        similarities = {
            c: len(sets[owner] & sets[c]) / len(sets[owner] | sets[c])
            for c in candidates
        }
        assert similarity == similarities.get(match) and (
            match is None or similarity >= threshold
        )
        if (best := max(similarities.values(), default=0)) >= threshold:
            within_tolerance.append(
                match is not None and similarity >= best - tolerance
            )
    assert sum(within_tolerance) >= share * len(within_tolerance) > 0


def make_input_dfs(spark, owners, sets):
    owner_rows = [(owner, *attributes) for owner, attributes in owners.items()]
    member_rows = [(owner, member) for owner in sets for member in sets[owner]]
    return make_df(spark, owner_rows, OWNERS), make_df(spark, member_rows, MEMBERS)


def make_random_sweep(num_runs: int, num_settings: int, num_values: int):
    """Generate one block of independently sampled settings, so the best match has a small margin."""
    rng = Random(num_settings)
    owners = {owner: ("block", owner % 10 == 0) for owner in range(num_runs)}
    return owners, {
        o: {100 * s + rng.randrange(num_values) for s in range(num_settings)}
        for o in owners
    }


@pytest.mark.parametrize("settings, values", [(6, 8), (14, 3), (40, 2)])
def test_nearest_sets_have_high_recall_across_set_sizes(spark, settings, values):
    owners, sets = make_random_sweep(3000, settings, values)
    actual = rows_of(find_nearest_sets(*make_input_dfs(spark, owners, sets), 0.5))
    assert_best_matches(actual, owners, sets, 0.5, share=0.95, tolerance=0.05)


def test_candidate_pair_count_scales_roughly_linearly(spark):
    small_pair_count, large_pair_count = (
        generate_candidate_pairs(
            build_hashed_sets(
                *make_input_dfs(spark, *make_random_sweep(num_runs, 14, 3))
            )
        ).count()
        for num_runs in (1500, 3000)
    )
    assert 2 * small_pair_count < large_pair_count < 2.6 * small_pair_count


def test_nearest_sets_handle_duplicates_blocks_and_segmented_trees(spark, configure):
    rng = Random(4)
    owners = {owner: (rng.choice("aab"), rng.random() < 0.4) for owner in range(240)}
    sets = {}
    for owner in owners:
        shared_members = set(range(100, 140)) if owner % 10 == 0 else set()
        unique_members = {1_000 + owner} if owner % 4 == 0 else set()
        sets[owner] = (
            set(rng.sample(range(24), rng.randrange(13)))
            | shared_members
            | unique_members
        )
    sets[238] = sets[239] = sets[237]
    configure(MIN_SEGMENT_ROWS_CONF, 3)
    configure("spark.sql.shuffle.partitions", 24)

    actual = rows_of(find_nearest_sets(*make_input_dfs(spark, owners, sets), 0.5))

    assert_best_matches(actual, owners, sets, 0.5, share=0.95, tolerance=0.05)
    assert {match is None for _, _, match, _ in actual} == {True, False}


def test_failed_runs_are_matched_to_nearest_completed_run(spark, awkward, awkward_dir):
    runs = [
        run
        for run in awkward["training_run"]
        if run["status"] in ("Completed", "Failed")
    ]
    owners = {
        run["run_id"]: (run["model_id"], run["status"] == "Failed") for run in runs
    }
    sets = {run: set() for run in owners}
    for row in awkward["hyperparameter"]:
        sets.get(row["run_id"], set()).add((row["parameter_name"], row["value"]))

    actual = rows_of(nearest_completed_run(load_registry(spark, awkward_dir)))

    assert_best_matches(actual, owners, sets, 0.5)


def test_co_occurrences_count_duplicate_sets_and_sets_split_into_blocks(spark):
    sets = [range(30), range(30), range(25, 34), [1, 2], [2, 1], [5]]
    rows = [(owner, member) for owner, members in enumerate(sets) for member in members]

    result_df = count_co_occurrences(
        make_df(spark, rows, MEMBERS), "owner", "member", 4
    )

    pair_counts = Counter(
        pair for members in sets for pair in combinations(sorted(members), 2)
    )
    assert_same_rows(
        rows_of(result_df), [(*pair, count) for pair, count in pair_counts.items()]
    )


def test_fingerprints_depend_on_column_boundaries_and_pairings_but_not_row_order(spark):
    sets = [[("ab", "c")], [("a", "bc")], [("c", "ab")], [("a", "1"), ("b", "2")]]
    sets += [[("a", "2"), ("b", "1")], [("b", "2"), ("a", "1")]]
    rows = [
        (owner, *member) for owner, members in enumerate(sets) for member in members
    ]
    df = make_df(spark, rows, "owner int, name string, value string")

    fingerprints = dict(
        rows_of(
            compute_set_fingerprints(df, "owner", ["name", "value"]),
            "owner",
            "fingerprint",
        )
    )

    assert fingerprints[3] == fingerprints[5] and len(set(fingerprints.values())) == 5

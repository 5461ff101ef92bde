"""Test graph jobs against pure-Python reference implementations."""

from collections import Counter, defaultdict
from random import Random

from runledger import load_registry
from runledger.analytics.assets.lineage import lineage_components, lineage_influence
from runledger.analytics.people.teams import team_communities
from runledger.operators.chains import resolve_roots
from runledger.operators.communities import label_propagation
from runledger.operators.components import connected_components
from tests.building import make_df
from tests.comparing import assert_same_rows, rows_of


def find_components_reference(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def test_resolve_roots_handles_long_chains_and_detects_cycles(spark):
    chain = [(node, node - 1 if node else None, node % 2) for node in range(1_500)]
    cycle = [(2_000 + step, 2_000 + (step + 1) % 16, 1) for step in range(16)]
    paths_to_cycles = [(3_000, 3_000, 0), (3_001, 3_000, 0), (3_002, 2_005, 0)]
    nodes_df = make_df(
        spark, chain + cycle + paths_to_cycles, "node int, parent int, cost int"
    )

    expected = [(node, 0, node, (node + 1) // 2, False) for node, _, _ in chain]
    expected += [
        (node, None, None, None, True) for node, _, _ in cycle + paths_to_cycles
    ]
    assert_same_rows(rows_of(resolve_roots(nodes_df)), expected)


def test_connected_components_match_reference_on_path_star_and_sparse_graphs(spark):
    rng = Random(5)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((499, leaf) for leaf in range(300, 400)),
        (7, 7),
        (600, 600),
    ]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)]

    actual = rows_of(
        connected_components(make_df(spark, edges + edges[:9], "a int, b int"))
    )

    labels = find_components_reference({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        actual, [(node, label) for node, label in labels.items() if node != label]
    )


def test_lineage_components_ignore_dangling_edges_and_distinguish_node_types(
    registry_of,
):
    inputs = {
        "m1": ["d1", "gone"],
        "m2": ["d1", "d2"],
        "m3": ["gone"],
        "gone": ["d2", "same:id"],
    }
    registry = registry_of(
        model=[{"model_id": name} for name in ("m1", "m2", "m3", "same:id")],
        dataset_version=[
            {"dataset_id": name, "version_no": v}
            for name in ("d1", "d2", "same:id")
            for v in "12"
        ],
        training_run=[{"run_id": model, "model_id": model} for model in inputs],
        dataset_used=[
            {"run_id": run, "dataset_id": d} for run in inputs for d in inputs[run]
        ],
    )

    assert sorted(rows_of(lineage_components(registry))) == [
        ("dataset", "d1", "dataset:d1", 2, 2),
        ("dataset", "d2", "dataset:d1", 2, 2),
        ("dataset", "same:id", "dataset:same:id", 0, 1),
        ("model", "m1", "dataset:d1", 2, 2),
        ("model", "m2", "dataset:d1", 2, 2),
        ("model", "m3", "model:m3", 1, 0),
        ("model", "same:id", "model:same:id", 1, 0),
    ]


def test_lineage_influence_matches_weighted_pagerank(spark, awkward, awkward_dir):
    model_by_run = {
        r["run_id"]: r["model_id"]
        for r in awkward["training_run"]
        if r["status"] == "Completed"
    }
    graph = defaultdict(Counter)
    for run, dataset in {
        (row["run_id"], row["dataset_id"]) for row in awkward["dataset_used"]
    }:
        if run in model_by_run:
            graph["model", model_by_run[run]]["dataset", dataset] += 1
            graph["dataset", dataset]["model", model_by_run[run]] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        contributions = {
            n: sum(scores[src] * w / graph[src].total() for src, w in graph[n].items())
            for n in graph
        }
        scores = {
            node: 0.15 / len(graph) + 0.85 * contributions[node] for node in graph
        }

    actual = rows_of(lineage_influence(load_registry(spark, awkward_dir)))

    assert_same_rows(
        actual, [(*node, len(graph[node]), scores[node]) for node in graph]
    )


def test_team_detection_is_robust_to_automation_accounts_and_globally_shared_objects(
    registry_of,
):
    rng = Random(2)
    teams = [[f"t{team}-u{member}" for member in range(5)] for team in range(12)]
    links = {(user, "dataset", "handbook") for team in teams for user in team}
    runs = [{"run_id": "anonymous", "model_id": "m0-0"}]
    for team_index, team in enumerate(teams):
        for model in (f"m{team_index}-{i}" for i in range(8)):
            links |= {
                (user, "model", model) for user in [*rng.sample(team, 4), "unknown"]
            }
            runs.append({"run_id": model, "user_id": "robot", "model_id": model})
        links.add((team[0], "model", f"m{(team_index + 1) % len(teams)}-0"))
    registry = registry_of(
        users=[{"user_id": user} for user in [*sum(teams, []), "robot", "idle"]],
        user_link=[
            dict(zip(("user_id", "object_type", "object_id"), link)) for link in links
        ],
        training_run=runs,
    )

    users = team_communities(registry).collect()

    members_by_team = defaultdict(list)
    for user in sorted(users, key=lambda user: user.user_id):
        members_by_team[user.team_id].append(user.user_id)
    assert members_by_team.pop(None) == ["idle", "robot"]
    assert sorted(members_by_team.values()) == sorted(teams)
    assert [user.user_id for user in users if user.is_automation] == ["robot"]
    assert {user.team_size for user in users} == {5, None}


def test_label_propagation_runs_until_convergence(spark):
    # Each member shares more groups with its predecessor than with its successor, so the first
    # label propagates one hop per iteration.
    links = [(n, f"{n}-{i}") for n in range(19) for i in range(20 - n)]
    memberships = [(n + offset, group) for n, group in links for offset in (0, 1)]

    labels_df = label_propagation(
        make_df(spark, memberships, "member int, group string")
    )

    assert sorted(rows_of(labels_df)) == [(member, 1) for member in range(20)]

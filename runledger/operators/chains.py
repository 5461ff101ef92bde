"""Resolve parent-pointer chains to their roots by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import lookup
from runledger.sources.scratch import IterationState

JUMPS_PER_PASS = 3


def resolve_roots(nodes_df: DataFrame) -> DataFrame:
    """Return (node, root, depth, cost, loops) for input rows of (node, parent, cost).

    `parent` is null for a root and otherwise references a node. The input `cost` is the edge cost
    to the parent; the output `cost` is the total along the path. For a node on or leading into a
    cycle, `loops` is true and root, depth and cost are null. Each iteration quadruples the distance
    a pointer spans, so a chain of a million edges takes ten iterations.
    """
    state = IterationState()
    pointers_df = nodes_df.selectExpr(
        "node",
        "ifnull(parent, node) AS ancestor",
        "if(parent IS NULL, 0L, 1L) AS depth",
        "if(parent IS NULL, 0L, bigint(cost)) AS cost",
        "parent IS NULL AS rooted",
    )
    prev_unresolved_count = None
    while True:
        pointers_df, metrics = state.save_and_measure(
            pointers_df, still_open=F.count_if(~F.col("rooted"))
        )
        # Each iteration resolves at least the shallowest unresolved node of any acyclic chain,
        # so an unchanged count means that only nodes on or leading into cycles remain.
        if metrics["still_open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["still_open"]
        active_df = pointers_df.where("NOT rooted")
        for _ in range(JUMPS_PER_PASS):
            active_df = _jump_pointers(active_df, pointers_df)
        pointers_df = pointers_df.where("rooted").unionByName(active_df)
    return pointers_df.selectExpr(
        "node",
        "if(rooted, ancestor, NULL) AS root",
        "if(rooted, depth, NULL) AS depth",
        "if(rooted, cost, NULL) AS cost",
        "NOT rooted AS loops",
    )


def _jump_pointers(df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    """Advance each pointer to its ancestor's ancestor, accumulating depth and cost."""
    next_hop_df = pointers_df.toDF(
        "ancestor", "next_ancestor", "next_depth", "next_cost", "next_rooted"
    )
    return lookup(df, next_hop_df, ["ancestor"]).selectExpr(
        "node",
        "next_ancestor AS ancestor",
        "depth + next_depth AS depth",
        "cost + next_cost AS cost",
        "next_rooted AS rooted",
    )

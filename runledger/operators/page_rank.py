"""Weighted PageRank on an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import lookup
from runledger.sources.scratch import IterationState, materialize

CHECKPOINT_INTERVAL = 5


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return (node, neighbours, score) for distinct edges (one, other, weight). Scores sum to 1.

    Scores start uniform and are updated synchronously. Nodes get numeric ids first so that the
    iterations shuffle only numbers, and contributions to high-degree nodes are summed map-side.
    """
    edges = materialize(edges.toDF("node", "target", "weight"))
    directed_edges = edges.union(edges.select("target", "node", "weight"))
    nodes = materialize(
        directed_edges.groupBy("node")
        .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumn("number", F.monotonically_increasing_id())
    )
    targets = nodes.selectExpr("node AS target", "number AS target_number")
    transitions = materialize(
        directed_edges.join(nodes, "node")
        .join(targets, "target")
        .selectExpr("number", "target_number", "weight / strength AS share")
    )

    uniform_score = 1 / max(nodes.count(), 1)
    incoming_score = F.sum(F.col("score") * F.col("share"))
    new_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )
    target_id = F.col("target_number").alias("number")
    state = IterationState()
    scores = nodes.select("number", F.lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = state.save(scores)
        scores = (
            lookup(transitions, scores, ["number"]).groupBy(target_id).agg(new_score)
        )
    return nodes.join(scores, "number").select("node", "neighbours", "score")

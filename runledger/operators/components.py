"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and long paths shrink geometrically. Each step is a per-node min aggregation
followed by a join, so no task has to hold all the neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import lookup
from runledger.sources.scratch import IterationState


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column DataFrame of undirected edges.

    `component` is the minimum reachable node. That node itself is omitted, as are isolated nodes.
    """
    state = IterationState()
    oriented_df = edges_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    oriented_df = oriented_df.where("high > low").distinct()
    prev_checksum = None
    while True:
        oriented_df, checksum = state.save_and_measure(
            oriented_df, edges=F.count("*"), digest=F.bit_xor(F.xxhash64("high", "low"))
        )
        if checksum == prev_checksum:
            return oriented_df.toDF("node", "component")
        prev_checksum = checksum
        oriented_df = _small_star(_large_star(oriented_df))


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = lookup(edges_df, min_neighbours_df, ["low"], "left")
    return joined_df.selectExpr("high", "ifnull(lowest, low) AS low").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = lookup(edges_df, _get_min_neighbours(edges_df), ["high"])
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()

"""Conjugate gradient solver for large sparse linear systems stored as DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import lookup
from runledger.operators.segments import get_min_segment_rows
from runledger.session import get_shuffle_partitions
from runledger.sources.scratch import IterationState, materialize

_MIN_TOLERANCE = 1e-10
_EDGES_PER_TASK = 50_000
_SLICE_KEY = ["other", "slice"]


def solve_dominant(
    equations: DataFrame, couplings: DataFrame, relative_error: float
) -> DataFrame:
    """Solve a symmetric, diagonally dominant linear system and return (node, value).

    Each node has the equation diagonal * value + sum(weight * other's value) = total. `equations`
    has (node, diagonal, total), and `couplings` has (node, other, weight) in both directions.

    Each diagonal must exceed the sum of its absolute weights by at least 1. The largest residual
    then bounds the error of every value, and iteration stops once it is within `relative_error` of
    every value. The recurrences follow Chronopoulos and Gear (1989) with a Jacobi preconditioner,
    and need one join and one checkpoint per iteration.

    To keep the many iterations cheap, nodes get numeric ids and the edges are partitioned once and
    cached. The edges of high-degree nodes are salted into slices to avoid skew.
    """
    spark = equations.sparkSession
    num_slices = (
        F.ceil(F.count("*") / get_min_segment_rows(spark)).cast("int").alias("slices")
    )
    slice_counts = couplings.groupBy(F.col("other").alias("node")).agg(num_slices)
    nodes = equations.join(slice_counts, "node", "left")
    # Materialize the ids, because a retried task could assign different ones.
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    edges = lookup(couplings, nodes.select("node", "id"), ["node"]).select(
        "id", "other", "weight"
    )
    edges = lookup(
        edges, nodes.selectExpr("node AS other", "id AS other_id", "slices"), ["other"]
    )
    edges = materialize(
        edges.selectExpr(
            "id",
            "other_id AS other",
            "int(pmod(xxhash64(id), slices)) AS slice",
            "weight",
        )
    )
    # Spark treats a single partition as unpartitioned and would shuffle it for every join.
    num_partitions = max(
        2, min(get_shuffle_partitions(spark), edges.count() // _EDGES_PER_TASK)
    )
    edges = (
        edges.repartition(num_partitions, *_SLICE_KEY)
        .sortWithinPartitions(*_SLICE_KEY)
        .persist()
    )
    try:
        # Spark only uses a cached table's partitioning once the cache is populated.
        edges.count()
        solution = _iterate_until_converged(nodes, edges, relative_error)
    finally:
        edges.unpersist()
    return nodes.join(solution, "id").select("node", "value")


def _with_matvec_product(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `image`, the product of the system matrix and the preconditioned residual `scaled`."""
    salted_vector = df.selectExpr(
        "id AS other", "explode(sequence(0, slices - 1)) AS slice", "scaled"
    )
    neighbour_sums = (
        edges.join(salted_vector, _SLICE_KEY)
        .groupBy("id")
        .agg(F.expr("sum(weight * scaled) AS pull"))
    )
    return df.join(neighbour_sums, "id", "left").selectExpr(
        *df.columns, "diagonal * scaled + zeroifnull(pull) AS image"
    )


def _iterate_until_converged(
    nodes: DataFrame, edges: DataFrame, relative_error: float
) -> DataFrame:
    state = IterationState()
    alpha = None
    prev_gamma = None
    constant_cols = ["id", "slices", "diagonal"]
    df = nodes.selectExpr(
        *constant_cols,
        "0D AS value",
        "double(total) AS residual",
        "0D AS way",
        "0D AS way_image",
    )
    while True:
        df = df.withColumn("scaled", F.col("residual") / F.col("diagonal"))
        df, metrics = state.save_and_measure(
            _with_matvec_product(df, edges),
            energy=F.expr("sum(residual * scaled)"),
            curvature=F.expr("sum(image * scaled)"),
            worst=F.expr("zeroifnull(max(abs(residual)))"),
            least=F.expr("zeroifnull(min(abs(value)))"),
        )
        if metrics["worst"] <= max(relative_error * metrics["least"], _MIN_TOLERANCE):
            return df.select("id", "value")

        gamma = metrics["energy"]
        delta = metrics["curvature"]
        beta = gamma / prev_gamma if alpha else 0.0
        alpha = gamma / (delta - beta * gamma / alpha) if alpha else gamma / delta
        prev_gamma = gamma
        direction = F.col("scaled") + beta * F.col("way")
        direction_matvec = F.col("image") + beta * F.col("way_image")
        df = df.select(
            *constant_cols,
            (F.col("value") + alpha * direction).alias("value"),
            (F.col("residual") - alpha * direction_matvec).alias("residual"),
            direction.alias("way"),
            direction_matvec.alias("way_image"),
        )

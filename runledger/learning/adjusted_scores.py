"""Adjust model scores for dataset difficulty so that they are comparable across datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.decimals import sum_scores
from runledger.operators.joins import lookup
from runledger.operators.linear_system import solve_dominant
from runledger.plans.scores import scored_runs
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import ScratchScope, materialize


def dataset_adjusted_scores(
    registry: Registry, relative_error: float = 9e-4
) -> DataFrame:
    """Return the raw and adjusted mean F1 for each scored model and each scored dataset.

    A completed run with a final F1 in [0, 1] contributes one observation per validation or test
    dataset. Observations are modeled as the global mean plus a model effect and a dataset effect,
    fitted by ridge regression. `adjusted_f1` is the global mean plus the fitted effect.
    """
    final_scores_df = scored_runs(registry).where("final_f1 BETWEEN 0 AND 1")
    eval_datasets_df = registry.dataset_used.where(
        "split_type IN ('Validation', 'Test')"
    )
    observations_df = lookup(
        eval_datasets_df.select("run_id", "dataset_id").distinct(),
        final_scores_df,
        ["run_id"],
    )
    model_node, dataset_node = (
        f"struct('{object_type}' AS object_type, {object_type}_id AS object_id)"
        for object_type in ("model", "dataset")
    )
    symmetric_edges_sql = f"stack(2, {model_node}, {dataset_node}, {dataset_node}, {model_node}) AS (node, other)"
    with ScratchScope() as scope:
        pair_stats_df = observations_df.groupBy("model_id", "dataset_id").agg(
            F.count("*").alias("weight"), sum_scores("final_f1").alias("f1_total")
        )
        edges_df = materialize(
            pair_stats_df.selectExpr(symmetric_edges_sql, "weight", "f1_total")
        )
        agg_exprs = ("sum(weight) AS observations", "double(sum(f1_total)) AS f1_total")
        nodes_df = materialize(edges_df.groupBy("node").agg(*map(F.expr, agg_exprs)))
        global_mean = (
            nodes_df.agg(F.sum("f1_total") / F.sum("observations")).first()[0] or 0.0
        )

        # Build the normal equations, with global mean + effect as the unknowns.
        diagonal = F.col("observations") + 1
        rhs = F.col("f1_total") + diagonal * global_mean
        equations_df = nodes_df.select(
            "node", diagonal.alias("diagonal"), rhs.alias("total")
        )
        solution_df = nodes_df.join(
            solve_dominant(equations_df, edges_df, relative_error), "node"
        )
        return scope.keep(
            solution_df.selectExpr(
                "node.*",
                "observations",
                "f1_total / observations AS raw_f1",
                "value AS adjusted_f1",
            )
        )


def dataset_adjusted_scores_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Separate each model's performance from the difficulty of the datasets it was evaluated on."""
    return dataset_adjusted_scores(load_registry(spark, registry_dir))

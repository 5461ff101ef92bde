"""Analytics on the bipartite lineage graph that links models to the datasets their runs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.components import connected_components
from runledger.operators.joins import lookup
from runledger.operators.page_rank import page_rank
from runledger.plans.runs import get_completed_runs
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry

# Prefix node IDs with their type, since a model and a dataset could share an ID.
_MODEL_NODE_EXPR = "'model:' || model_id"
_DATASET_NODE_EXPR = "'dataset:' || dataset_id"
_NODE_TYPE_AND_ID_EXPRS = (
    "substring_index(node, ':', 1) AS node_type",
    "substr(node, instr(node, ':') + 1) AS node_id",
)


def lineage_components(registry: Registry) -> DataFrame:
    """Assign each model and dataset to a connected component, labeled by its minimum node ID.

    Components share no data, so each can be migrated, audited or retired independently. Runs of
    any status are included; edges to missing models or datasets are ignored.
    """
    datasets = registry.dataset_version.select("dataset_id").distinct()
    edges = (
        registry.dataset_used.join(registry.training_run, "run_id")
        .select("model_id", "dataset_id")
        .distinct()
        .join(registry.model, "model_id", "left_semi")
        .transform(lookup, datasets, ["dataset_id"], "left_semi")
    )
    components = connected_components(
        edges.selectExpr(_MODEL_NODE_EXPR, _DATASET_NODE_EXPR)
    )
    model_nodes = registry.model.selectExpr(f"{_MODEL_NODE_EXPR} AS node")
    nodes = model_nodes.union(datasets.selectExpr(_DATASET_NODE_EXPR))
    members = nodes.join(components, "node", "left").selectExpr(
        *_NODE_TYPE_AND_ID_EXPRS, "ifnull(component, node) AS component"
    )
    component_sizes = members.groupBy("component").agg(
        F.count_if(F.col("node_type") == "model").alias("component_models"),
        F.count_if(F.col("node_type") == "dataset").alias("component_datasets"),
    )
    return lookup(members, component_sizes, ["component"]).select(
        "node_type", "node_id", *component_sizes.columns
    )


def lineage_influence(registry: Registry, iterations: int = 20) -> DataFrame:
    """Compute PageRank for linked models and datasets, weighting edges by completed run count."""
    weighted_edges = (
        registry.dataset_used.join(get_completed_runs(registry), "run_id")
        .groupBy("model_id", "dataset_id")
        .agg(F.count_distinct("run_id").alias("weight"))
    )
    scores = page_rank(
        weighted_edges.selectExpr(_MODEL_NODE_EXPR, _DATASET_NODE_EXPR, "weight"),
        iterations,
    )
    return scores.selectExpr(*_NODE_TYPE_AND_ID_EXPRS, "neighbours", "score")


def lineage_components_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Group models and datasets into connected components that share no data."""
    return lineage_components(load_registry(spark, registry_dir))


def lineage_influence_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Score the centrality of each model and dataset to prioritize which to protect."""
    return lineage_influence(load_registry(spark, registry_dir))

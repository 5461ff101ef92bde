"""Hyperparameter pivots, change history, value effects and repeated experiments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.decimals import mean_score, sum_scores
from runledger.operators.joins import lookup
from runledger.operators.scan import previous, with_window_calculations
from runledger.operators.segments import SAMPLES_PER_SEGMENT, get_min_segment_rows
from runledger.operators.sets import compute_set_fingerprints
from runledger.plans.runs import get_completed_or_failed_runs, with_algorithm
from runledger.plans.scores import with_final_f1
from runledger.plans.settings import COMMON_HYPERPARAMETERS, with_hyperparameters
from runledger.schema import VERSION_KEY
from runledger.session import get_shuffle_partitions
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import materialize


def hyperparameters_wide(
    registry: Registry, parameter_types: Mapping[str, str] = COMMON_HYPERPARAMETERS
) -> DataFrame:
    """Pivot to one row per run, with a typed column for each requested name and type tag."""
    return with_hyperparameters(
        registry.training_run.select("run_id"), registry, parameter_types
    )


def hyperparameter_changes(registry: Registry) -> DataFrame:
    """Return the hyperparameters each run added, removed or changed since its model's previous run.

    Values and type tags are compared as exact strings, so 1e-3 to 0.001 counts as a change.

    Hyperparameters are partitioned by run, which co-locates the long run ids so they compress
    well. A copy is then shuffled to the next run's partition and compared there. Only very large
    runs are salted across multiple partitions.
    """
    lag_calculation = {"previous_run_id": previous("run_id")}
    run_pairs = materialize(
        with_window_calculations(
            registry.training_run,
            ["model_id"],
            ["start_time", "run_id"],
            lag_calculation,
        )
        .where("previous_run_id IS NOT NULL")
        .select("model_id", "run_id", "previous_run_id")
    )
    key_columns = ["run_id", "parameter_name"]
    hyperparameters = registry.hyperparameter.select(
        *key_columns, F.struct("value", "data_type").alias("setting")
    )
    skewed_runs = _estimate_skewed_run_splits(hyperparameters, run_pairs)
    # Double the partition count, since each holds both current and previous runs' hyperparameters.
    num_partitions = 2 * get_shuffle_partitions(registry.spark)

    def repartition_by_run(df: DataFrame) -> DataFrame:
        salt_expr = "coalesce(pmod(hash(parameter_name), parts), 0) AS part"
        salted_df = df.join(skewed_runs, "run_id", "left").selectExpr(
            salt_expr, *key_columns, "setting"
        )
        return salted_df.repartition(num_partitions, "run_id", "part")

    def join_run_pairs(df: DataFrame, join_key: str) -> DataFrame:
        salt_expr = "explode(sequence(0, coalesce(parts, 1) - 1)) AS part"
        pairs_with_splits = run_pairs.join(
            skewed_runs.withColumnRenamed("run_id", join_key), join_key, "left"
        )
        salted_pairs = pairs_with_splits.selectExpr(salt_expr, *run_pairs.columns)
        return lookup(
            df.withColumnRenamed("run_id", join_key), salted_pairs, [join_key, "part"]
        )

    current_params = repartition_by_run(hyperparameters.where("run_id IS NOT NULL"))
    previous_params = repartition_by_run(
        join_run_pairs(current_params, "previous_run_id")
    )
    return (
        join_run_pairs(_full_join_by_name(previous_params, current_params), "run_id")
        .withColumn("old", F.explode_outer("olds"))
        .where("new IS DISTINCT FROM old")
        .selectExpr(
            *run_pairs.columns,
            "parameter_name",
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change_type",
            "old.value AS old_value",
            "new.value AS new_value",
        )
    )


def _estimate_skewed_run_splits(
    hyperparameters: DataFrame, run_pairs: DataFrame
) -> DataFrame:
    """Estimate the number of salt buckets (`parts`) for each skewed run.

    A run is skewed if it or its previous run has too many hyperparameters for one task. It gets
    one bucket per sampled row. Sampling affects only task balance, never the results.
    """
    max_rows_per_task = get_min_segment_rows(hyperparameters.sparkSession)
    samples_per_task = min(SAMPLES_PER_SEGMENT, max_rows_per_task)
    sample = hyperparameters.select("run_id").sample(
        samples_per_task / max_rows_per_task, seed=0
    )
    large_runs = (
        sample.groupBy("run_id")
        .count()
        .where(f"run_id IS NOT NULL AND count > {samples_per_task}")
    )
    successor_runs = run_pairs.join(
        large_runs.toDF("previous_run_id", "count"), "previous_run_id"
    )
    grouped_runs = large_runs.unionByName(
        successor_runs.select(*large_runs.columns)
    ).groupBy("run_id")
    return materialize(grouped_runs.agg(F.sum("count").alias("parts")))


def _full_join_by_name(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join old and new hyperparameters by name within each run.

    Returns each `new` value with its matching old values in `olds`, plus the unmatched old values.
    Null names never match. A window over the union avoids reshuffling the co-partitioned inputs,
    whereas Spark would also shuffle them by name for a join.
    """
    combined_df = old_df.withColumn("side", F.lit(0)).unionByName(
        new_df.withColumn("side", F.lit(1))
    )
    name_window = Window.partitionBy("run_id", "part", "parameter_name").orderBy("side")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    has_new = F.max("side").over(name_window.rangeBetween(start, end)) == 1
    matched_df = combined_df.withColumns(
        {
            "is_kept": has_new & F.isnotnull("parameter_name"),
            "earlier": F.collect_list("setting").over(
                name_window.rangeBetween(start, -1)
            ),
        }
    )
    return matched_df.where("side = 1 OR NOT is_kept").selectExpr(
        "run_id",
        "part",
        "parameter_name",
        "if(side = 1, setting, NULL) AS new",
        "CASE WHEN is_kept THEN earlier WHEN side = 0 THEN array(setting) END AS olds",
    )


def hyperparameter_value_effects(registry: Registry) -> DataFrame:
    """Compute failure counts and final F1 lift per algorithm and hyperparameter value.

    The baseline for lift is the mean final F1 of the algorithm's runs that set the same parameter
    to any value.
    """
    parameter_key = ["algorithm", "parameter_name"]
    runs = with_final_f1(
        with_algorithm(get_completed_or_failed_runs(registry), registry), registry
    )
    value_stats = materialize(
        lookup(registry.hyperparameter, runs, ["run_id"])
        .groupBy(*parameter_key, "value")
        .agg(
            F.count("*").alias("runs"),
            F.count_if("failed").alias("failed_runs"),
            F.count("final_f1").alias("scored_runs"),
            sum_scores("final_f1").alias("f1_total"),
        )
    )
    baseline_f1 = mean_score(F.sum("f1_total"), F.sum("scored_runs"))
    baselines = value_stats.groupBy(*parameter_key).agg(
        baseline_f1.alias("parameter_mean_f1")
    )
    mean_f1 = mean_score("f1_total", "scored_runs")
    return lookup(value_stats, baselines, parameter_key).select(
        *parameter_key,
        "value",
        "runs",
        "failed_runs",
        "scored_runs",
        mean_f1.alias("mean_final_f1"),
        "parameter_mean_f1",
        (mean_f1 - F.col("parameter_mean_f1")).alias("f1_lift"),
    )


def repeated_experiments(registry: Registry) -> DataFrame:
    """Find experiments rerun with the same model version, hyperparameters and dataset splits.

    The range of final F1 across their completed runs shows how reproducible they are.
    """
    parameter_fingerprints = compute_set_fingerprints(
        registry.hyperparameter, "run_id", ["parameter_name", "data_type", "value"]
    )
    input_fingerprints = compute_set_fingerprints(
        registry.dataset_used, "run_id", ["dataset_id", "version_no", "split_type"]
    )
    aggregations = {
        "runs": F.count("*"),
        "scored_runs": F.count("final_f1"),
        "min_final_f1": F.min("final_f1"),
        "max_final_f1": F.max("final_f1"),
    }
    return (
        with_final_f1(registry.training_run, registry)
        .join(
            parameter_fingerprints.selectExpr("run_id", "fingerprint AS settings"),
            "run_id",
        )
        .join(
            input_fingerprints.selectExpr("run_id", "fingerprint AS inputs"),
            "run_id",
            "left",
        )
        .groupBy(*VERSION_KEY, "settings", "inputs")
        .agg(
            F.min_by("run_id", F.struct("start_time", "run_id")).alias("first_run_id"),
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        )
        .where("runs > 1")
        .select("first_run_id", *VERSION_KEY, *aggregations)
    )


def hyperparameters_wide_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Pivot the common hyperparameters into typed columns, with one row per run."""
    return hyperparameters_wide(load_registry(spark, registry_dir))


def hyperparameter_changes_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Track hyperparameters added, removed or changed between consecutive runs of a model."""
    return hyperparameter_changes(load_registry(spark, registry_dir))


def hyperparameter_value_effects_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Report failure counts and final F1 lift for each algorithm and hyperparameter value."""
    return hyperparameter_value_effects(load_registry(spark, registry_dir))


def repeated_experiments_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find experiments rerun with identical inputs and report their range of final F1."""
    return repeated_experiments(load_registry(spark, registry_dir))

"""Version regressions, the precision-recall Pareto front, and F1 record history."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.calendar import day_of
from runledger.operators.joins import lookup
from runledger.operators.scan import earlier_max, with_window_calculations
from runledger.operators.top import first_per_group
from runledger.plans.runs import get_completed_runs, with_model
from runledger.plans.scores import aggregate_version_totals, with_mean_scores
from runledger.schema import VERSION_KEY
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import materialize

NUMERIC_VERSION_PATTERN = r"\Av[0-9]{1,9}[.][0-9]{1,9}[.][0-9]{1,9}\z"

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def version_regressions(registry: Registry, tolerance: str = "0.02") -> DataFrame:
    """Compare each version's mean F1 with that of the model's best earlier version.

    Only labels like v1.10.0 are included, sorted numerically. Ties for the best earlier version
    go to the earliest. A version has regressed if its mean F1 is lower by more than `tolerance`.
    """
    numeric_versions = registry.model_version.where(
        F.col("version_no").rlike(NUMERIC_VERSION_PATTERN)
    )
    version_parts_expr = (
        "try_cast(split(substr(version_no, 2), '[.]') AS ARRAY<INT>) AS parts"
    )
    mean_scores = with_mean_scores(aggregate_version_totals(registry)).join(
        numeric_versions, list(VERSION_KEY)
    )
    versions = mean_scores.selectExpr(*VERSION_KEY, "avg_f1", version_parts_expr)
    max_rows = registry.row_count("model_version")

    def with_earlier_max(df: DataFrame, name: str, value_expr: str) -> DataFrame:
        calculation = {name: earlier_max(F.expr(value_expr))}
        return with_window_calculations(
            df, ["model_id"], ["parts", "version_no"], calculation, max_rows
        )

    versions = with_earlier_max(versions, "bar", "avg_f1")
    # Only a version that exceeds the previous maximum (`bar`) can be the first to reach its score.
    new_best_expr = "if(avg_f1 <= bar, NULL, struct(avg_f1, version_no))"
    f1_delta = F.col("avg_f1") - F.col("bar")
    return with_earlier_max(versions, "best", new_best_expr).select(
        *VERSION_KEY,
        "avg_f1",
        F.col("best.version_no").alias("best_earlier_version"),
        f1_delta.alias("f1_vs_best"),
        F.coalesce(f1_delta < -Decimal(tolerance), F.lit(False)).alias("regressed"),
    )


def precision_recall_pareto_front(registry: Registry) -> DataFrame:
    """Return the non-dominated (precision, recall) points for each model.

    Each point includes its snapshot count and lowest (run_id, snapshot_id). Only the highest
    recall per precision can be on the front, which bounds the window at 199,999 rows per model.
    """
    min_snapshot_key = F.min(F.struct("run_id", "snapshot_id")).alias("lowest")
    points = (
        _get_pareto_candidates(registry)
        .groupBy("model_id", "precision_score", "recall")
        .agg(F.count("*").alias("snapshots"), min_snapshot_key)
    )
    max_recall_points = first_per_group(
        points, ["model_id", "precision_score"], [F.desc("recall")]
    )
    precision_window = Window.partitionBy("model_id").orderBy(F.desc("precision_score"))
    return (
        max_recall_points.withColumn(
            "rival_recall",
            F.max("recall").over(precision_window.rowsBetween(*_PRECEDING_ROWS_FRAME)),
        )
        .where("rival_recall IS NULL OR recall > rival_recall")
        .select("model_id", "precision_score", "recall", "snapshots", "lowest.*")
    )


def _get_pareto_candidates(registry: Registry) -> DataFrame:
    """Return snapshots of completed runs that may be on the Pareto front.

    Prunes the many snapshots whose precision and recall are both below their model's highest
    min(precision, recall), since the point with that value dominates them.
    """
    snapshots = registry.evaluation_metric
    min_score = F.least("precision_score", "recall")
    run_thresholds = snapshots.groupBy("run_id").agg(F.max(min_score).alias("bar"))
    completed_runs = get_completed_runs(registry).select("run_id", "model_id")
    runs = materialize(completed_runs.join(run_thresholds, "run_id"))
    model_thresholds = runs.groupBy("model_id").agg(F.max("bar").alias("bar"))
    snapshots_with_threshold = lookup(
        snapshots, lookup(runs.drop("bar"), model_thresholds, ["model_id"]), ["run_id"]
    )
    return snapshots_with_threshold.where("greatest(precision_score, recall) >= bar")


def f1_record_history(registry: Registry) -> DataFrame:
    """Return every snapshot of a completed run that set a new F1 record for its problem type.

    Only the first snapshot to reach a score can set a record, and only if no higher score was
    recorded at or before that time. This bounds the windows at 199,999 rows per problem type.
    """
    order_columns = ["recorded_at", "run_id", "snapshot_id"]
    first_per_score = first_per_group(
        _get_f1_record_candidates(registry), ["f1_score", "problem_type"], order_columns
    )
    f1_window = Window.partitionBy("problem_type").orderBy(F.desc("f1_score"))
    return (
        first_per_score.withColumn(
            "beaten_at",
            F.min("recorded_at").over(f1_window.rowsBetween(*_PRECEDING_ROWS_FRAME)),
        )
        .where("beaten_at IS NULL OR recorded_at < beaten_at")
        .select(
            "problem_type",
            "recorded_at",
            "model_id",
            "run_id",
            "snapshot_id",
            "f1_score",
            F.lead("f1_score").over(f1_window).alias("previous_record"),
            "beaten_at",
        )
    )


def _get_f1_record_candidates(registry: Registry) -> DataFrame:
    """Return snapshots whose F1 exceeds the record as of the start of their day.

    Daily maximums identify the few runs and days with candidates, which avoids shuffling the
    snapshots.
    """
    snapshots = registry.evaluation_metric.withColumn("day", day_of("recorded_at"))
    run_daily_max = snapshots.groupBy("run_id", "day").agg(
        F.max("f1_score").alias("peak")
    )
    daily_max_with_model = with_model(
        run_daily_max.join(get_completed_runs(registry), "run_id"), registry
    )
    daily_max = materialize(
        daily_max_with_model.select(*run_daily_max.columns, "model_id", "problem_type")
    )
    prior_days_window = (
        Window.partitionBy("problem_type")
        .orderBy("day")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    prior_max_f1 = F.max(F.max("peak")).over(prior_days_window).alias("standing")
    prior_records = daily_max.groupBy("problem_type", "day").agg(prior_max_f1)
    daily_max_with_record = lookup(daily_max, prior_records, ["problem_type", "day"])
    candidate_run_days = materialize(
        daily_max_with_record.where("standing IS NULL OR peak > standing")
    )
    candidate_snapshots = snapshots.join(candidate_run_days, ["run_id", "day"])
    return candidate_snapshots.where("standing IS NULL OR f1_score > standing")


def version_regressions_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Flag model versions whose mean F1 regressed from the best earlier version."""
    return version_regressions(load_registry(spark, registry_dir))


def precision_recall_front_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Compute the precision-recall Pareto front for each model."""
    return precision_recall_pareto_front(load_registry(spark, registry_dir))


def f1_record_history_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """List each F1 record per problem type, with when it was set and when it was beaten."""
    return f1_record_history(load_registry(spark, registry_dir))

"""Detect metric curves that are anomalous among runs of the same algorithm."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.joins import lookup
from runledger.operators.scan import position, previous, with_window_calculations
from runledger.plans.runs import with_algorithm
from runledger.schema import EVALUATION_METRIC
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import materialize


class AnomalySignal(NamedTuple):
    """A curve statistic that indicates a likely `cause` when it is unusually high."""

    cause: str
    # SQL aggregate expression over the run's snapshots.
    measure: str
    # Lower bound on the spread among peers, since the signal is exactly zero for many runs.
    min_spread: float


ANOMALY_SIGNALS = {
    "starting_f1": AnomalySignal(
        "leak", "min_by(f1, if(f1 IS NULL, NULL, snapshot_id))", 0.03
    ),
    "late_f1_jump": AnomalySignal("leak", "max(if(place > 3, f1_step, NULL))", 0.03),
    "near_perfect_f1": AnomalySignal("leak", "-log10(1.0001 - max(f1))", 0.2),
    "loss_blow_up": AnomalySignal(
        "divergence", "max_by(log_loss, snapshot_id) - min(log_loss)", 0.2
    ),
    "f1_collapse": AnomalySignal(
        "divergence", "max(f1) - max_by(f1, snapshot_id)", 0.03
    ),
    "invalid_readings": AnomalySignal(
        "logging_fault", "sqrt(avg(int(NOT is_valid)))", 0.03
    ),
    "frozen_readings": AnomalySignal(
        "logging_fault", "count_if(f1_step = 0) / (count(*) + 2)", 0.12
    ),
    "clock_reversals": AnomalySignal(
        "logging_fault", "count_if(went_back) / (count(*) + 2)", 0.1
    ),
    "f1_mismatch": AnomalySignal("logging_fault", "avg(abs(f1 - implied_f1))", 0.02),
}

# Peer count at which per-algorithm and global statistics are weighted equally.
PRIOR_PEER_COUNT = 20
ANOMALY_THRESHOLD = 4.0
# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816


def compute_curve_signals(snapshots: DataFrame) -> DataFrame:
    """Return one row per run with snapshots, with a column for each of the `ANOMALY_SIGNALS`."""
    is_valid = " AND ".join(check.condition for check in EVALUATION_METRIC.ranges)
    metrics = snapshots.selectExpr(
        "run_id",
        "snapshot_id",
        "recorded_at",
        f"{is_valid} AS is_valid",
        "if(is_valid, double(f1_score), NULL) AS f1",
        "if(is_valid, ln(validation_loss + 0.01D), NULL) AS log_loss",
        "try_divide(2D * precision_score * recall, precision_score + recall) AS implied_f1",
    )
    window_calcs = {
        "last_f1": previous("f1"),
        "last_at": previous("recorded_at"),
        "place": position(),
    }
    deltas = with_window_calculations(
        metrics, ["run_id"], ["snapshot_id"], window_calcs
    ).selectExpr("*", "f1 - last_f1 AS f1_step", "recorded_at < last_at AS went_back")
    signal_aggs = (
        F.expr(f"double({signal.measure}) AS {name}")
        for name, signal in ANOMALY_SIGNALS.items()
    )
    return deltas.groupBy("run_id").agg(F.count("*").alias("snapshots"), *signal_aggs)


def anomalous_learning_curves(registry: Registry) -> DataFrame:
    """Score every run with snapshots by how far its curve deviates from those of its peers.

    Each signal is converted to a one-sided robust z-score against the median of the run's
    algorithm. The fewer runs an algorithm has, the more its statistics shrink towards the global
    ones. The anomaly score is the L2 norm of the z-scores. At or above `ANOMALY_THRESHOLD`, the
    strongest signal determines the suspected cause: leakage, divergence or a logging fault.
    """
    algorithms = with_algorithm(registry.training_run, registry).select(
        "run_id", "algorithm"
    )
    runs = materialize(
        compute_curve_signals(registry.evaluation_metric).join(
            algorithms, "run_id", "left"
        )
    )
    z_score_exprs = (
        f"""(greatest((`{name}` - norms.{name}[0]) / greatest(
                (norms.{name}[1] - norms.{name}[0]) / {_P90_Z_SCORE}, {signal.min_spread}
            ), 0) AS deviations, '{name}' AS signal, '{signal.cause}' AS cause)"""
        for name, signal in ANOMALY_SIGNALS.items()
    )
    return (
        _with_peer_stats(runs)
        .withColumn("found", F.expr(f"array({', '.join(z_score_exprs)})"))
        .selectExpr(
            "run_id",
            "algorithm",
            "snapshots",
            "peers",
            "sqrt(aggregate(found.deviations, 0D, (sum, one) -> sum + one * one)) AS anomaly_score",
            f"anomaly_score >= {ANOMALY_THRESHOLD} AS is_anomalous",
            "if(anomaly_score > 0, array_max(found).signal, NULL) AS strongest_signal",
            "if(is_anomalous, array_max(found).cause, NULL) AS suspected_cause",
        )
    )


def _with_peer_stats(runs: DataFrame) -> DataFrame:
    """Add `peers` (count of the algorithm's other runs) and `norms` (median and p90 per signal)."""
    quantiles = [
        F.percentile_approx(name, [0.5, 0.9], 1_000).alias(name)
        for name in ANOMALY_SIGNALS
    ]
    global_stats = runs.agg(*quantiles).first()
    algorithm_stats = runs.groupBy("algorithm").agg(
        F.count("*").alias("runs"), F.struct(*quantiles).alias("own")
    )
    peer_count = F.zeroifnull(F.col("runs") - 1)

    def shrink_quantile(name: str, quantile_index: int) -> Column:
        global_value = F.lit((global_stats[name] or (0.0, 0.0))[quantile_index])
        offset = F.zeroifnull(F.col("own")[name][quantile_index] - global_value)
        return global_value + offset * peer_count / (peer_count + PRIOR_PEER_COUNT)

    baselines = F.struct(
        *(
            F.array(shrink_quantile(name, 0), shrink_quantile(name, 1)).alias(name)
            for name in ANOMALY_SIGNALS
        )
    )
    return lookup(runs, algorithm_stats, ["algorithm"], "left").withColumns(
        {"peers": peer_count, "norms": baselines}
    )


def anomalous_learning_curves_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Score each run's curve for anomalies to detect leakage, divergence and logging faults."""
    return anomalous_learning_curves(load_registry(spark, registry_dir))

"""Learning rate and final scores for each completed run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from runledger.functions.text_forms import numeric_sort_key, parse_value
from runledger.plans.learning_rates import get_bucketed_rates, get_invalid_rates
from runledger.plans.runs import with_algorithm, with_model
from runledger.plans.scores import scored_runs
from runledger.reports.export import export_report
from runledger.schema import ValueType
from runledger.sources.location import AnyPath, Location
from runledger.sources.publish import publish_once
from runledger.sources.registry import Registry, fingerprint, load_registry
from runledger.sources.scratch import resolve_output_folder

QUARANTINE_DIR = "unusable_learning_rates"

_DISPLAY_RATE_TYPE = ValueType(DecimalType(19, 6))


def learning_rate_sensitivity(registry: Registry) -> DataFrame:
    """List the completed runs with a valid learning rate and a snapshot, lowest rate first.

    The rate is displayed to six decimal places, but bucketed and sorted on its unrounded value.
    Final scores come from the highest-numbered snapshot, regardless of its timestamp.
    """
    runs = scored_runs(registry).join(get_bucketed_rates(registry), "run_id")
    return (
        with_model(with_algorithm(runs, registry), registry)
        .withColumn("rate_order", numeric_sort_key("value"))
        .orderBy("rate_order", "run_id")
        .select(
            "model_name",
            "algorithm",
            parse_value("value", _DISPLAY_RATE_TYPE).alias("learning_rate"),
            "final_f1",
            "final_accuracy",
            "final_vloss",
            "lr_bucket",
        )
    )


def quarantine_invalid_rates(
    registry: Registry, output: Location, source_fingerprint: str
) -> None:
    """Publish the invalid learning rates excluded from the report, with their runs, as Parquet."""
    invalid_rates = get_invalid_rates(registry)
    publish_once(
        output / QUARANTINE_DIR,
        source_fingerprint,
        lambda folder: invalid_rates.write.parquet(folder.path),
    )


def learning_rate_sensitivity_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Export learning rates and final scores as CSV, and quarantine the invalid rates."""
    registry = load_registry(spark, registry_dir)
    output = resolve_output_folder(spark, output_dir)
    quarantine_invalid_rates(registry, output, fingerprint(spark, registry_dir))
    name = "learning_rate_sensitivity"
    return export_report(spark, name, learning_rate_sensitivity, registry_dir, output)

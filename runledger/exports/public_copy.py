"""Export public models and datasets as a standalone registry, without accounts or deployments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.integrity.foreign_keys import missing_parents
from runledger.operators.joins import union_all
from runledger.schema import DATASET_VERSION_KEY, TABLES, VERSION_KEY
from runledger.sources.location import AnyPath, Location
from runledger.sources.publish import publish_once
from runledger.sources.registry import (
    Registry,
    conform_to_schema,
    fingerprint,
    load_registry,
    read_table,
    write_tables,
)
from runledger.sources.scratch import resolve_output_folder
from runledger.sources.transfer import describe_tables

EXPORTED_TABLES = (
    "model",
    "dataset_version",
    "model_version",
    "training_run",
    "hyperparameter",
    "evaluation_metric",
    "dataset_used",
    "model_artifact",
)


class PrivacyViolationError(RuntimeError):
    """Raised when a public copy contains data that must not be exported."""


def write_public_copy(registry: Registry, folder: Location) -> None:
    """Write the public models and datasets and their dependent rows, with user ids set to null.

    Tables are written in dependency order, and each child table is semi-joined to its parent
    tables as already written.
    """
    public_copy = Registry(
        folder.spark, lambda name: read_table(folder, name, TABLES[name].spark_schema)
    )

    def write_anonymized(**tables: DataFrame) -> None:
        anonymized_tables = {
            name: df.withColumn("user_id", F.lit(None)) for name, df in tables.items()
        }
        write_tables(
            folder,
            {
                name: conform_to_schema(df, TABLES[name].spark_schema)
                for name, df in anonymized_tables.items()
            },
        )

    def filter_to_public_runs(df: DataFrame) -> DataFrame:
        return df.join(public_copy.training_run, "run_id", "left_semi")

    write_anonymized(
        model=registry.model.where("is_public"),
        dataset_version=registry.dataset_version.where("is_public"),
    )
    write_anonymized(
        model_version=registry.model_version.join(
            public_copy.model, "model_id", "left_semi"
        )
    )
    write_anonymized(
        training_run=registry.training_run.join(
            public_copy.model_version, [*VERSION_KEY], "left_semi"
        )
    )
    public_inputs = registry.dataset_used.join(
        public_copy.dataset_version, [*DATASET_VERSION_KEY], "left_semi"
    )
    write_anonymized(
        hyperparameter=filter_to_public_runs(registry.hyperparameter),
        evaluation_metric=filter_to_public_runs(registry.evaluation_metric),
        dataset_used=filter_to_public_runs(public_inputs),
        model_artifact=filter_to_public_runs(registry.model_artifact),
    )


def verify_public_copy(public_copy: Registry) -> None:
    """Raise PrivacyViolationError on any private model or dataset, user id or orphaned row."""
    violations = {
        "a private model": public_copy.model.where("is_public IS NOT TRUE"),
        "a private dataset": public_copy.dataset_version.where("is_public IS NOT TRUE"),
        "a run's user": public_copy.training_run.where("user_id IS NOT NULL"),
        "an artifact's user": public_copy.model_artifact.where("user_id IS NOT NULL"),
        "an orphan": missing_parents(public_copy),
    }
    violations_df = union_all(
        df.select(F.lit(name).alias("breach")) for name, df in violations.items()
    )
    if violation_names := sorted(
        row.breach for row in violations_df.distinct().collect()
    ):
        raise PrivacyViolationError(f"the copy holds {', '.join(violation_names)}")


def _read_exported_tables(folder: Location) -> dict[str, DataFrame]:
    return {
        name: read_table(folder, name, TABLES[name].spark_schema)
        for name in EXPORTED_TABLES
    }


def public_registry_export_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Publish a verified copy of the public models and datasets, and report excluded row counts."""
    registry = load_registry(spark, registry_dir)

    def write_and_verify(folder: Location) -> None:
        write_public_copy(registry, folder)
        verify_public_copy(Registry.of(spark, _read_exported_tables(folder)))

    target = resolve_output_folder(spark, output_dir) / "public_registry"
    publish_once(target, fingerprint(spark, registry_dir), write_and_verify)
    source_counts = union_all(
        registry.table(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS stored_rows"
        )
        for name in EXPORTED_TABLES
    )
    table_stats = describe_tables(_read_exported_tables(target)).join(
        source_counts, "table_name"
    )
    withheld_rows_expr = "stored_rows - row_count AS withheld_rows"
    return table_stats.selectExpr(
        "table_name", "row_count AS kept_rows", withheld_rows_expr, "null_values"
    )

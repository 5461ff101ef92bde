"""Save a full registry, and import or export tables as CSV."""

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.joins import union_all
from runledger.schema import DEPLOYMENT
from runledger.session import run_concurrently
from runledger.sources import normalized
from runledger.sources.csv_files import export_csv, import_csv
from runledger.sources.location import AnyPath, Location
from runledger.sources.publish import publish_once, read_publish_marker, publishing
from runledger.sources.registry import (
    Registry,
    fingerprint,
    load_registry,
    read_table,
    write_tables,
)
from runledger.sources.scratch import materialize, resolve_output_folder


def write_normalized_tables(
    registry: Registry, folder: Location, **extra_tables: DataFrame
) -> None:
    """Write the 15 normalized tables and any extra tables to a folder."""
    tables = {
        name: registry.normalized_table(name) for name in normalized.NORMALIZED_SCHEMAS
    }
    write_tables(folder, extra_tables | tables)


def save_registry(registry: Registry, path: AnyPath) -> None:
    """Atomically save the registry, without cleaning, as 15 normalized tables in a new folder."""
    with publishing(Location(registry.spark, path)) as staging:
        write_normalized_tables(registry, staging)


def open_saved_registry(spark: SparkSession, path: AnyPath) -> dict[str, DataFrame]:
    """Load the 15 tables of a saved registry and register each as a temp view."""
    folder = Location(spark, path)
    if read_publish_marker(folder) is None:
        raise FileNotFoundError(f"{folder} does not hold a completely saved registry")
    tables = {
        name: read_table(folder, name, schema)
        for name, schema in normalized.NORMALIZED_SCHEMAS.items()
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def export_registry(registry: Registry, csv_dir: AnyPath) -> None:
    """Atomically export each normalized table as a `<table>.csv` subfolder of a new folder."""
    with publishing(Location(registry.spark, csv_dir)) as staging:

        def export_table(name: str) -> None:
            export_csv(registry.normalized_table(name), staging / f"{name}.csv")

        run_concurrently(registry.spark, export_table, normalized.NORMALIZED_SCHEMAS)


def import_registry(spark: SparkSession, csv_dir: AnyPath, path: AnyPath) -> None:
    """Convert a database dump with one `<table>.csv` per normalized table to a Parquet registry.

    Files of tables without free text, notably the snapshots, are split across multiple tasks.
    """
    dump_dir = Location(spark, csv_dir)
    tables = {
        name: import_csv(
            spark, dump_dir / f"{name}.csv", table.spark_schema, table.has_free_text
        )
        for name, table in normalized.NORMALIZED_LAYOUT.tables.items()
    }
    with publishing(Location(spark, path)) as staging:
        write_tables(staging, tables)


def describe_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and null value count of each table."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        null_count_sql = " + ".join(
            f"count_if(`{column}` IS NULL)" for column in df.columns
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{null_count_sql} AS null_values",
        )

    return union_all(describe_table(name, df) for name, df in tables.items())


def registry_load_save_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Validate the table schemas, save the 15 normalized tables and summarize the saved copy."""
    registry = load_registry(spark, registry_dir, verify=True)
    saved_dir = publish_once(
        resolve_output_folder(spark, output_dir) / "normalized_registry",
        fingerprint(spark, registry_dir),
        lambda folder: write_normalized_tables(registry, folder),
    )
    return describe_tables(open_saved_registry(spark, saved_dir))


def import_csv_dump_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Import a CSV dump of the 15 normalized tables as a registry that all jobs can read."""
    import_dir = resolve_output_folder(spark, output_dir) / "imported_registry"
    import_registry(spark, registry_dir, import_dir)
    return describe_tables(open_saved_registry(spark, import_dir))


def deployment_csv_round_trip_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Export the deployments to CSV and read them back with their declared schema."""
    deployments = load_registry(spark, registry_dir).deployment
    export_dir = publish_once(
        resolve_output_folder(spark, output_dir) / "deployment.csv",
        fingerprint(spark, registry_dir),
        lambda folder: export_csv(deployments, folder),
    )
    # Column pruning lets a CSV scan skip unused fields. Materialize to validate them all eagerly.
    return materialize(import_csv(spark, export_dir, DEPLOYMENT.spark_schema))

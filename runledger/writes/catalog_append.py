"""Append datasets, dataset versions, file types and roles to the catalog in atomic batches.

A batch is the set of inserts with the same batch_id and table. The output folder contains the six
catalog tables with the accepted batches appended, `verdicts.parquet` with one validation result
per insert, and `quarantine.parquet` with every row of the rejected batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import to_sql_literals
from runledger.integrity.foreign_keys import address
from runledger.operators.joins import lookup, union_all
from runledger.schema import Table
from runledger.sources.location import AnyPath, Location
from runledger.sources.normalized import CATALOG_TABLES, NORMALIZED_LAYOUT
from runledger.sources.publish import publish_once
from runledger.sources.registry import (
    Registry,
    fingerprint,
    load_registry,
    get_table_location,
    write_tables,
)
from runledger.sources.scratch import materialize, resolve_output_folder
from runledger.sources.write_feed import select_writes
from runledger.writes.screening import by_table, own_address, screen, typed_values

_BATCH_KEY_COLUMNS = ["batch_id", "table_name"]


def catalog_append(registry: Registry) -> dict[str, DataFrame]:
    """Return the catalog tables with accepted batches appended, plus `verdicts` and `quarantine`.

    A foreign key may reference an existing row or a dataset from any accepted batch, earlier or
    later. An insert is a duplicate if its primary key is already stored or was used by an earlier
    parseable insert, even a rejected one.
    """
    pending_inserts = select_writes(
        registry.catalog_write, ["insert"], CATALOG_TABLES
    ).distinct()
    inserts = materialize(screen(pending_inserts))
    existing_keys = _get_stored_catalog_keys(registry)

    first_write_ids = inserts.groupBy("address").agg(
        F.min("write_id").alias("entitled")
    )
    flagged_df = lookup(
        inserts,
        first_write_ids.join(existing_keys, "address", "left_anti"),
        ["address"],
        "left",
    )
    flagged_df = materialize(
        flagged_df.selectExpr("*", "NOT (write_id <=> entitled) AS is_duplicate")
    )

    # Datasets have no foreign keys, so they can be validated first.
    datasets = _validate_batches(
        flagged_df.where("table_name = 'dataset'").selectExpr("*", "false is_orphan")
    )
    parent_keys = existing_keys.union(datasets.where("appended").select("address"))
    references = inserts.select(
        "write_id", F.explode(F.expr(by_table(_parent_keys_sql))).alias("address")
    )
    orphans = lookup(references, parent_keys, ["address"], "left_anti")
    orphans = orphans.selectExpr("write_id", "true AS is_orphan").distinct()
    validated_df = materialize(
        _validate_batches(materialize(flagged_df.join(orphans, "write_id", "left")))
    )

    def append_accepted_rows(table: Table) -> DataFrame:
        accepted_df = validated_df.where(
            F.col("appended") & (F.col("table_name") == table.name)
        )
        return registry.normalized_table(table.name).union(
            accepted_df.select(*typed_values(table))
        )

    return {
        **{name: append_accepted_rows(table) for name, table in CATALOG_TABLES.items()},
        "verdicts": validated_df.select(
            "write_id", *_BATCH_KEY_COLUMNS, "fault", "appended"
        ),
        "quarantine": validated_df.where("NOT appended").select(
            "write_id", *_BATCH_KEY_COLUMNS, "payload", "fault"
        ),
    }


def _get_stored_catalog_keys(registry: Registry) -> DataFrame:
    foreign_keys = (
        fk for table in CATALOG_TABLES.values() for fk in table.foreign_keys
    )
    return union_all(
        registry.normalized_table(name).selectExpr(
            f"{own_address(NORMALIZED_LAYOUT.tables[name])} address"
        )
        for name in sorted({*CATALOG_TABLES, *(fk.parents[0] for fk in foreign_keys)})
    )


def _parent_keys_sql(table: Table) -> str:
    key_exprs = (
        address(
            to_sql_literals(fk.parents),
            [f"`values`['{column}']" for column in fk.columns],
        )
        for fk in table.foreign_keys
    )
    return f"array({', '.join(key_exprs)})"


def _validate_batches(inserts: DataFrame) -> DataFrame:
    key_violation_sql = "CASE WHEN is_orphan THEN 'unknown_parent' WHEN is_duplicate THEN 'duplicate_key' END"
    inserts = inserts.withColumn(
        "fault", F.coalesce("fault", F.expr(key_violation_sql))
    )
    batch_results = inserts.groupBy(*_BATCH_KEY_COLUMNS).agg(
        (F.count("fault") == 0).alias("appended")
    )
    return lookup(inserts, batch_results, _BATCH_KEY_COLUMNS)


def catalog_append_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Append each valid batch of new datasets, dataset versions, file types or roles."""

    def write_outputs(folder: Location) -> None:
        write_tables(folder, catalog_append(load_registry(spark, registry_dir)))

    target_dir = resolve_output_folder(spark, output_dir) / "catalog_append"
    publish_once(
        target_dir, fingerprint(spark, registry_dir, with_feed=True), write_outputs
    )
    return get_table_location(target_dir, "verdicts").read_parquet()

"""Cascading deletes that apply the schema's foreign key actions: CASCADE or SET NULL."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.integrity.row_checks import row_key
from runledger.operators.joins import lookup, union_all
from runledger.schema import (
    DELETABLE_ENTITIES,
    ENTITIES,
    STORED_LAYOUT,
    ForeignKey,
    RegistryLayout,
    Table,
)
from runledger.session import run_concurrently
from runledger.sources.location import AnyPath, Location, ManagedFolder
from runledger.sources.normalized import NORMALIZED_LAYOUT
from runledger.sources.publish import publish_once
from runledger.sources.registry import (
    Registry,
    fingerprint,
    load_registry,
    get_table_location,
    write_tables_by_column,
)
from runledger.sources.scratch import materialize, resolve_output_folder
from runledger.sources.write_feed import given, readable_writes

LOG = "affected_rows"


@dataclass(frozen=True)
class DeletionResult:
    """The result of a cascading delete for each table that it can affect."""

    layout: RegistryLayout
    # All original rows, with a `_deleted` flag and a `_cleared_*` flag per SET NULL foreign key.
    marked: dict[str, DataFrame]

    def remaining(self, table_name: str) -> DataFrame:
        """Return the remaining rows, with SET NULL applied to references to deleted rows."""
        df = self._outcomes(table_name).where("action = 'kept'")
        return df.select(*self.layout.tables[table_name].columns)

    def _outcomes(self, table_name: str) -> DataFrame:
        """Return each row with its `action`.

        A row affected by SET NULL appears twice: as 'unlinked' with its original values, and as
        'kept' with the foreign key set to null.
        """
        df, columns = self.marked[table_name], self.layout.tables[table_name].columns
        fk_columns = [
            column for column in columns if _set_null_flag_name(column) in df.columns
        ]
        actions_sql = f"""CASE
            WHEN _deleted THEN array('deleted')
            WHEN {" OR ".join(map(_set_null_flag_name, fk_columns)) or "false"} THEN array('unlinked', 'kept')
            ELSE array('kept') END"""
        set_null_exprs = {
            c: F.expr(f"if({_set_null_flag_name(c)} AND action = 'kept', NULL, {c})")
            for c in fk_columns
        }
        df = df.withColumn("action", F.explode(F.expr(actions_sql))).withColumns(
            set_null_exprs
        )
        return df.select(*columns, "action")

    def write(
        self,
        folder: Location,
        other_tables: Mapping[str, DataFrame],
        *detail_columns: str,
    ) -> None:
        """Write each affected table's remaining rows in one scan, and `other_tables` unchanged.

        The `LOG` table gets one entry per affected row, with its original `detail_columns` values.
        """
        staging_dir = ManagedFolder(folder, "_affected")

        def write_table(name: str) -> list[DataFrame]:
            if name not in self.marked:
                get_table_location(folder, name).write_parquet(other_tables[name])
                return []
            table = self.layout.tables[name]
            staging_locations = {
                action: staging_dir / f"{name}-{action}"
                for action in ("deleted", "unlinked")
            }
            if not any(fk.set_null for fk in table.foreign_keys):
                del staging_locations["unlinked"]
            targets = {"kept": get_table_location(folder, name), **staging_locations}
            write_tables_by_column(self._outcomes(name), "action", targets)
            log_columns = F.lit(name).alias("table_name"), row_key(table).alias(
                "row_key"
            )
            return [
                location.read_parquet(table.spark_schema).select(
                    *log_columns, F.lit(action).alias("action"), *detail_columns
                )
                for action, location in staging_locations.items()
            ]

        logs = run_concurrently(
            folder.spark, write_table, {**self.marked, **other_tables}
        )
        get_table_location(folder, LOG).write_parquet(
            union_all(chain.from_iterable(logs))
        )
        staging_dir.remove()


def _set_null_flag_name(column: str) -> str:
    return f"_cleared_{column}"


def get_delete_keys(
    feed_df: DataFrame, entities: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the keys to delete for each entity, taken from the feed's parseable deletes."""
    deletes_df = materialize(
        readable_writes(feed_df, ["delete"], entities).select("table_name", "fields")
    )
    return {
        name: deletes_df.where(F.col("table_name") == name).selectExpr(
            *map(given, ENTITIES[name].key)
        )
        for name in entities
    }


def delete_rows(
    registry: Registry,
    delete_keys: Mapping[str, DataFrame],
    layout: RegistryLayout = STORED_LAYOUT,
) -> DeletionResult:
    """Delete entities by key and cascade to all dependent rows.

    Deletes cascade only through existing rows, so unknown keys are ignored and orphans remain.
    Tables are processed once, parents first, and only the deleted keys are materialized. When
    those are few, Spark broadcasts them and the large child tables are never shuffled.
    """
    if unknown_entities := set(delete_keys) - set(layout.entities):
        raise ValueError(
            f"cannot delete {sorted(unknown_entities)}; choose from {list(layout.entities)}"
        )
    deleted_keys: dict[str, DataFrame] = {}
    result = DeletionResult(layout, {})
    for table in layout.tables.values():
        entity_keys = {
            name: e.key for name, e in layout.entities.items() if e.table == table.name
        }
        direct_keys = [
            delete_keys[name].toDF(*key).distinct()
            for name, key in entity_keys.items()
            if name in delete_keys
        ]
        keys_to_delete = [
            *direct_keys,
            *_get_deleted_parent_keys(table, deleted_keys, set_null=False).values(),
        ]
        df = _with_match_flag(
            registry.table_in(layout, table.name), keys_to_delete, "_deleted"
        )
        if keys_to_delete and layout.parents.intersection(entity_keys):
            deleted_df = materialize(df.where("_deleted").select(*table.key))
            for name, key in entity_keys.items():
                deleted_keys[name] = (
                    deleted_df
                    if key == table.key
                    else deleted_df.select(*key).distinct()
                )
        # Apply SET NULL after the deletes, as a deployment's baseline is a self-referencing key.
        set_null_keys = _get_deleted_parent_keys(table, deleted_keys, set_null=True)
        for key, parent_keys_df in set_null_keys.items():
            df = _with_match_flag(df, [parent_keys_df], _set_null_flag_name(key.name))
        if keys_to_delete or set_null_keys:
            result.marked[table.name] = df
    return result


def _get_deleted_parent_keys(
    table: Table, deleted_keys: dict[str, DataFrame], set_null: bool
) -> dict[ForeignKey, DataFrame]:
    """Return the deleted parent keys per foreign key, using the child table's column names.

    `set_null` selects either the SET NULL or the CASCADE foreign keys.
    """

    def to_child_columns(fk: ForeignKey, parent: str) -> DataFrame:
        keys_df = deleted_keys[parent].toDF(*fk.columns)
        return (
            keys_df.withColumn(fk.chosen_by, F.lit(parent)) if fk.chosen_by else keys_df
        )

    return {
        fk: union_all(
            to_child_columns(fk, parent)
            for parent in fk.parents
            if parent in deleted_keys
        )
        for fk in table.foreign_keys
        if fk.set_null == set_null and deleted_keys.keys() & fk.parents
    }


def _with_match_flag(
    df: DataFrame, key_dfs: list[DataFrame], flag_column: str
) -> DataFrame:
    """Flag the rows that match any of `key_dfs`, each of which must hold distinct keys."""
    match_columns = [f"_hit_{i}" for i in range(len(key_dfs))]
    for match_column, keys_df in zip(match_columns, key_dfs):
        df = lookup(
            df, keys_df.withColumn(match_column, F.lit(True)), keys_df.columns, "left"
        )
    return df.withColumn(flag_column, F.coalesce(*match_columns, F.lit(False))).drop(
        *match_columns
    )


def _write_all_tables(
    registry: Registry, result: DeletionResult, folder: Location
) -> None:
    layout = result.layout
    result.write(
        folder, {name: registry.table_in(layout, name) for name in layout.tables}
    )


def delete_cascade_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Apply pending deletes for all entities except users, and publish the full registry."""

    def write(folder: Location) -> None:
        registry = load_registry(spark, registry_dir)
        entities = [name for name in DELETABLE_ENTITIES if name != "users"]
        delete_keys = get_delete_keys(registry.registry_write, entities)
        _write_all_tables(
            registry, delete_rows(registry, delete_keys, registry.layout), folder
        )

    target = resolve_output_folder(spark, output_dir) / "registry_after_deletes"
    publish_once(target, fingerprint(spark, registry_dir, with_feed=True), write)
    return get_table_location(target, LOG).read_parquet()


def delete_versions_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Delete individual model and dataset versions, and publish the 15 resulting tables.

    Models, datasets and their roles are retained, even when their last version is deleted.
    """

    def write(folder: Location) -> None:
        registry = load_registry(spark, registry_dir)
        delete_keys = get_delete_keys(
            registry.catalog_write, ["model_version", "dataset_version"]
        )
        _write_all_tables(
            registry, delete_rows(registry, delete_keys, NORMALIZED_LAYOUT), folder
        )

    target = resolve_output_folder(spark, output_dir) / "registry_after_withdrawals"
    publish_once(target, fingerprint(spark, registry_dir, with_feed=True), write)
    return get_table_location(target, LOG).read_parquet()


def delete_users_set_null_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Delete users and their roles, null other references to them, and publish changed tables."""

    def write(folder: Location) -> None:
        registry = load_registry(spark, registry_dir)
        delete_keys = get_delete_keys(registry.registry_write, ["users"])
        delete_rows(registry, delete_keys).write(folder, {}, "user_id")

    target = resolve_output_folder(spark, output_dir) / "tables_after_erasure"
    publish_once(target, fingerprint(spark, registry_dir, with_feed=True), write)
    return get_table_location(target, LOG).read_parquet()

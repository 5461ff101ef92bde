"""The normalized 15-table relational layout, and conversions to and from the stored layout.

The stored layout is denormalized into 11 tables. It repeats dataset columns on every dataset
version, stores an artifact's file types in an array, and combines the three user role tables.
It cannot represent a dataset without versions, or a file type whose artifact is missing.
"""

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import union_all
from runledger.operators.top import first_per_group
from runledger.schema import (
    DATASET_VERSION,
    FILE_TYPES,
    LINK_ROLES,
    MODEL_ARTIFACT,
    STORED_TABLES,
    TABLES,
    UUID,
    ColumnDefault,
    Entity,
    Field,
    ForeignKey,
    RegistryLayout,
    Table,
    varchar,
)


class BridgeTable(NamedTuple):
    """A many-to-many table that records users' roles on one object type."""

    object_type: str
    key: tuple[str, str]
    role_column: str
    role_length: int

    @property
    def id_column(self) -> str:
        return f"{self.object_type}_id"


BRIDGE_TABLES = {
    "model_created": BridgeTable("model", ("user_id", "model_id"), "access_level", 30),
    "registers": BridgeTable(
        "dataset", ("user_id", "dataset_id"), "contribution_type", 50
    ),
    "deploys": BridgeTable(
        "deployment", ("deployment_id", "user_id"), "deployment_role", 30
    ),
}

# Dataset-level columns: name in the stored `dataset_version` table -> name in `dataset`.
DATASET_COLUMNS = {
    "dataset_name": "dataset_name",
    "description": "description",
    "status": "status",
    "source": "source",
    "dataset_created_at": "created_at",
    "is_public": "is_public",
}


def _build_dataset_tables() -> tuple[Table, Table]:
    defaults = {"created_at": ColumnDefault.NOW, "is_public": ColumnDefault.FALSE}
    dataset_fields = [Field("dataset_id", UUID, default=ColumnDefault.NEW_ID)]
    version_fields = []
    for field in DATASET_VERSION.fields:
        name = DATASET_COLUMNS.get(field.name, field.name)
        target_fields = (
            dataset_fields if field.name in DATASET_COLUMNS else version_fields
        )
        target_fields.append(replace(field, name=name, default=defaults.get(name)))
    dataset_fk = ForeignKey(("dataset_id",), ("dataset",))
    return (
        Table("dataset", ("dataset_id",), tuple(dataset_fields)),
        replace(
            DATASET_VERSION, fields=tuple(version_fields), foreign_keys=(dataset_fk,)
        ),
    )


def _build_artifact_tables() -> tuple[Table, Table]:
    files_table = Table(
        "files",
        key=("artifact_id", "file_type"),
        fields=(
            Field("artifact_id", UUID),
            Field("file_type", varchar(50), allowed=FILE_TYPES),
        ),
        foreign_keys=(ForeignKey(("artifact_id",), ("model_artifact",)),),
    )
    return (
        replace(MODEL_ARTIFACT, fields=tuple(MODEL_ARTIFACT.writable_fields)),
        files_table,
    )


def _build_bridge_table(name: str) -> Table:
    bridge = BRIDGE_TABLES[name]
    roles = LINK_ROLES[bridge.object_type]
    role_field = Field(bridge.role_column, varchar(bridge.role_length), allowed=roles)
    return Table(
        name,
        key=bridge.key,
        fields=(*(Field(column, UUID) for column in bridge.key), role_field),
        foreign_keys=(
            ForeignKey(("user_id",), ("users",)),
            ForeignKey((bridge.id_column,), (bridge.object_type,)),
        ),
    )


# The normalized tables derived from each stored table, with parents before their children.
NORMALIZED_TABLES_BY_STORED = {table.name: (table,) for table in STORED_TABLES} | {
    "dataset_version": _build_dataset_tables(),
    "model_artifact": _build_artifact_tables(),
    "user_link": tuple(map(_build_bridge_table, BRIDGE_TABLES)),
}
STORED_NAME_BY_NORMALIZED = {
    table.name: stored_name
    for stored_name, tables in NORMALIZED_TABLES_BY_STORED.items()
    for table in tables
}

_NORMALIZED_TABLES = {
    table.name: table
    for tables in NORMALIZED_TABLES_BY_STORED.values()
    for table in tables
}
NORMALIZED_LAYOUT = RegistryLayout(
    _NORMALIZED_TABLES,
    {name: Entity(name, table.key) for name, table in _NORMALIZED_TABLES.items()},
)
NORMALIZED_SCHEMAS = {
    name: table.spark_schema for name, table in _NORMALIZED_TABLES.items()
}
CATALOG_TABLES = {
    name: _NORMALIZED_TABLES[name]
    for name in ("dataset", "dataset_version", "files", *BRIDGE_TABLES)
}


def unfold(name: str, stored: Callable[[str], DataFrame]) -> DataFrame:
    """Derive one normalized table from the stored tables.

    A dataset's attributes are taken from its lowest version.
    """
    if name == "dataset":
        first_versions_df = first_per_group(
            stored("dataset_version"), ["dataset_id"], ["version_no"]
        )
        df = first_versions_df.drop("created_at").withColumnsRenamed(DATASET_COLUMNS)
    elif name == "files":
        file_types = F.array_distinct(F.array_compact("file_types"))
        df = stored("model_artifact").withColumn("file_type", F.explode(file_types))
    elif name in BRIDGE_TABLES:
        bridge = BRIDGE_TABLES[name]
        links_df = stored("user_link").where(F.col("object_type") == bridge.object_type)
        df = links_df.withColumnsRenamed(
            {"object_id": bridge.id_column, "role": bridge.role_column}
        )
    else:
        df = stored(name)
    return df.select(*NORMALIZED_SCHEMAS[name].names)


def normalize_changed_table(
    name: str, stored: Callable[[str], DataFrame], original: Callable[[str], DataFrame]
) -> DataFrame:
    """Like `unfold`, for stored tables that were denormalized from `original` and then modified.

    Restores rows lost in denormalization and does not create datasets for orphaned versions.
    """
    df = unfold(name, stored)
    if name == "dataset":
        versionless_df = original(name).join(
            original("dataset_version"), "dataset_id", "left_anti"
        )
        return df.dropna("all", subset=list(DATASET_COLUMNS.values())).unionByName(
            versionless_df
        )
    if name == "files":
        orphans_df = original(name).join(
            original("model_artifact"), "artifact_id", "left_anti"
        )
        return df.unionByName(orphans_df.join(df, df.columns, "left_anti"))
    return df


def denormalize_table(name: str, normalized: Callable[[str], DataFrame]) -> DataFrame:
    """Derive one stored table from the normalized tables."""
    if name == "dataset_version":
        stored_names = {new: old for old, new in DATASET_COLUMNS.items()}
        datasets_df = normalized("dataset").withColumnsRenamed(stored_names)
        df = normalized(name).join(datasets_df, "dataset_id", "left")
    elif name == "model_artifact":
        grouped_files = normalized("files").groupBy("artifact_id")
        file_types_df = grouped_files.agg(
            F.sort_array(F.collect_set("file_type")).alias("file_types")
        )
        df = normalized(name).join(file_types_df, "artifact_id", "left")
        df = df.withColumn("file_types", F.coalesce("file_types", F.array()))
    elif name == "user_link":
        df = union_all(
            normalized(table_name)
            .withColumnsRenamed(
                {bridge.id_column: "object_id", bridge.role_column: "role"}
            )
            .withColumn("object_type", F.lit(bridge.object_type))
            for table_name, bridge in BRIDGE_TABLES.items()
        )
    else:
        df = normalized(name)
    return df.select(*TABLES[name].columns)

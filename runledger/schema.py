"""Declarative table schemas and constraints for the registry.

Loading, integrity checks, write validation and cascading deletes are all driven by these
definitions, so a new column or constraint only needs to be declared here.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Allowed values for enumerated columns (case-sensitive).
USER_ROLES = ("Data Scientist", "ML Engineer", "Data Administrator", "Surfer")
MODEL_CATEGORIES = (
    "Supervised Learning",
    "Unsupervised Learning",
    "Semi-Supervised Learning",
    "Reinforcement Learning",
    "Deep Learning",
    "Other",
)
PROBLEM_TYPES = (
    "Classification",
    "Regression",
    "Clustering",
    "Object Detection",
    "NLP",
    "Computer Vision",
    "Generative",
    "Other",
)
LICENSE_TYPES = ("MIT", "Apache-2.0", "GPL-3.0", "CC-BY-4.0", "Proprietary", "Other")
DATASET_STATUSES = ("Active", "Deprecated", "Draft")
VERSION_STAGES = ("Staging", "Production", "Archived", "Deprecated")
RUN_STATUSES = ("Pending", "Running", "Completed", "Failed", "Cancelled")
TERMINAL_STATUSES = ("Completed", "Failed", "Cancelled")
HYPERPARAMETER_TYPES = ("int", "float", "string", "bool")
FILE_TYPES = (
    "weights",
    "config",
    "script",
    "tokenizer",
    "onnx",
    "checkpoint",
    "log",
    "other",
)
DEPLOYMENT_STATUSES = ("Staging", "Production", "Failed", "Retired", "Rolled Back")
ENVIRONMENTS = ("Development", "Staging", "Production")
LINK_ROLES = {
    "model": ("Owner", "Editor", "Viewer"),
    "dataset": ("Creator", "Curator", "Annotator", "Reviewer"),
    "deployment": ("Owner", "Operator", "Observer"),
}
SPLIT_TYPES = ("Train", "Validation", "Test", "Full")

VERSION_KEY = ("model_id", "version_no")
DATASET_VERSION_KEY = ("dataset_id", "version_no")
SNAPSHOT_KEY = ("run_id", "snapshot_id")
SCORE_COLUMNS = ("recall", "accuracy", "precision_score", "f1_score")


@dataclass(frozen=True)
class ValueType:
    """A Spark data type with additional constraints that Spark does not enforce."""

    spark_type: DataType
    max_length: int | None = None
    is_uuid: bool = False


UUID = ValueType(StringType(), is_uuid=True)
TEXT = ValueType(StringType())
TEXT_LIST = ValueType(ArrayType(StringType()))
BOOLEAN = ValueType(BooleanType())
INT = ValueType(IntegerType())
BIGINT = ValueType(LongType())
SCORE = ValueType(DecimalType(5, 4))
LOSS = ValueType(DecimalType(10, 4))
TIMESTAMP = ValueType(TimestampNTZType())


def varchar(max_length: int) -> ValueType:
    """Return a string type limited to `max_length` Unicode code points."""
    return ValueType(StringType(), max_length=max_length)


class ColumnDefault(Enum):
    """The default value applied when an insert omits a column."""

    NEW_ID = "a random UUID"
    NOW = "the time at which the write was received"
    FALSE = "false"


@dataclass(frozen=True)
class Field:
    """A column definition.

    If `allowed_by` names another column, `allowed` maps each of that column's values to the
    values allowed in this one.
    """

    name: str
    type: ValueType
    nullable: bool = False
    default: ColumnDefault | None = None
    unique: bool = False
    allowed: tuple[str, ...] | Mapping[str, tuple[str, ...]] = ()
    allowed_by: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A reference to a parent entity; `chosen_by` is the discriminator column if it is polymorphic.

    Deletes cascade from the parent, unless `set_null` selects ON DELETE SET NULL behavior.
    """

    columns: tuple[str, ...]
    parents: tuple[str, ...]
    set_null: bool = False
    chosen_by: str | None = None

    @property
    def name(self) -> str:
        return ",".join(self.columns)


@dataclass(frozen=True)
class CheckConstraint:
    """A row-level SQL predicate. Violations are reported under `column`; a NULL result passes."""

    column: str
    condition: str


@dataclass(frozen=True)
class Table:
    """A table definition: columns, primary key and constraints."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    ranges: tuple[CheckConstraint, ...] = ()
    row_rules: tuple[CheckConstraint, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def writable_fields(self) -> list[Field]:
        """The fields a write request can set. Payload values are strings, never arrays."""
        return [field for field in self.fields if field.type != TEXT_LIST]

    @property
    def has_free_text(self) -> bool:
        """Whether any column holds free-form text, which may contain line breaks."""
        string_fields = (
            field for field in self.fields if field.type.spark_type == StringType()
        )
        return any(not (field.type.is_uuid or field.allowed) for field in string_fields)

    @property
    def spark_schema(self) -> StructType:
        return StructType([StructField(f.name, f.type.spark_type) for f in self.fields])


@dataclass(frozen=True)
class Entity:
    """The target of a foreign key or delete request, identified by its table and key columns."""

    table: str
    key: tuple[str, ...]


@dataclass(frozen=True)
class RegistryLayout:
    """A registry's storage layout: its tables in dependency order, and their entities."""

    tables: Mapping[str, Table]
    entities: Mapping[str, Entity]

    @property
    def parents(self) -> set[str]:
        """The names of the entities referenced by at least one foreign key."""
        foreign_keys = (
            fk for table in self.tables.values() for fk in table.foreign_keys
        )
        return {name for fk in foreign_keys for name in fk.parents}


USERS = Table(
    "users",
    key=("user_id",),
    fields=(
        Field("user_id", UUID, default=ColumnDefault.NEW_ID),
        Field("password_hash", varchar(255)),
        Field("role", varchar(25), allowed=USER_ROLES),
        Field("created_at", TIMESTAMP, default=ColumnDefault.NOW),
        Field("email", varchar(255), unique=True),
        Field("first_name", varchar(50)),
        Field("middle_name", varchar(50), nullable=True),
        Field("last_name", varchar(50), nullable=True),
    ),
)

MODEL = Table(
    "model",
    key=("model_id",),
    fields=(
        Field("model_id", UUID, default=ColumnDefault.NEW_ID),
        Field("model_name", varchar(100)),
        Field("description", TEXT),
        Field("problem_type", varchar(50), allowed=PROBLEM_TYPES),
        Field("license_type", varchar(50), allowed=LICENSE_TYPES),
        Field("is_public", BOOLEAN, default=ColumnDefault.FALSE),
        Field("created_at", TIMESTAMP, default=ColumnDefault.NOW),
        Field("category", varchar(50), allowed=MODEL_CATEGORIES),
    ),
)

MODEL_VERSION = Table(
    "model_version",
    key=VERSION_KEY,
    fields=(
        Field("model_id", UUID),
        Field("version_no", varchar(20)),
        Field("algorithm", varchar(100)),
        Field("status", varchar(50), allowed=VERSION_STAGES),
        Field("created_at", TIMESTAMP, default=ColumnDefault.NOW),
        Field("description", TEXT),
    ),
    foreign_keys=(ForeignKey(("model_id",), ("model",)),),
)

DATASET_VERSION = Table(
    "dataset_version",
    key=DATASET_VERSION_KEY,
    fields=(
        Field("dataset_id", UUID),
        Field("version_no", varchar(20)),
        Field("changelog", TEXT),
        Field("num_rows", BIGINT),
        Field("num_features", INT),
        Field("created_at", TIMESTAMP),
        Field("dataset_name", varchar(100)),
        Field("description", TEXT),
        Field("status", varchar(20), allowed=DATASET_STATUSES),
        Field("source", varchar(255)),
        Field("dataset_created_at", TIMESTAMP),
        Field("is_public", BOOLEAN),
    ),
)

TRAINING_RUN = Table(
    "training_run",
    key=("run_id",),
    fields=(
        Field("run_id", UUID, default=ColumnDefault.NEW_ID),
        Field("status", varchar(50), allowed=RUN_STATUSES),
        Field("created_at", TIMESTAMP, default=ColumnDefault.NOW),
        Field("start_time", TIMESTAMP),
        Field("end_time", TIMESTAMP, nullable=True),
        Field("user_id", UUID, nullable=True),
        Field("model_id", UUID),
        Field("version_no", varchar(20)),
    ),
    foreign_keys=(
        ForeignKey(("user_id",), ("users",), set_null=True),
        ForeignKey(VERSION_KEY, ("model_version",)),
    ),
    row_rules=(CheckConstraint("end_time", "end_time >= start_time"),),
)

HYPERPARAMETER = Table(
    "hyperparameter",
    key=("run_id", "parameter_name"),
    fields=(
        Field("run_id", UUID),
        Field("parameter_name", varchar(100)),
        Field("data_type", varchar(20), allowed=HYPERPARAMETER_TYPES),
        Field("value", varchar(255)),
    ),
    foreign_keys=(ForeignKey(("run_id",), ("training_run",)),),
)

EVALUATION_METRIC = Table(
    "evaluation_metric",
    key=SNAPSHOT_KEY,
    fields=(
        Field("run_id", UUID),
        Field("snapshot_id", BIGINT),
        Field("recall", SCORE),
        Field("accuracy", SCORE),
        Field("recorded_at", TIMESTAMP, default=ColumnDefault.NOW),
        Field("validation_loss", LOSS),
        Field("precision_score", SCORE),
        Field("f1_score", SCORE),
    ),
    foreign_keys=(ForeignKey(("run_id",), ("training_run",)),),
    ranges=(
        *(
            CheckConstraint(score, f"{score} BETWEEN 0 AND 1")
            for score in SCORE_COLUMNS
        ),
        CheckConstraint("validation_loss", "validation_loss >= 0"),
    ),
)

DATASET_USED = Table(
    "dataset_used",
    key=("run_id", *DATASET_VERSION_KEY),
    fields=(
        Field("run_id", UUID),
        Field("dataset_id", UUID),
        Field("version_no", varchar(20)),
        Field("split_type", varchar(20), allowed=SPLIT_TYPES),
    ),
    foreign_keys=(
        ForeignKey(("run_id",), ("training_run",)),
        ForeignKey(DATASET_VERSION_KEY, ("dataset_version",)),
    ),
)

MODEL_ARTIFACT = Table(
    "model_artifact",
    key=("artifact_id",),
    fields=(
        Field("artifact_id", UUID, default=ColumnDefault.NEW_ID),
        Field("user_id", UUID, nullable=True),
        Field("run_id", UUID, nullable=True),
        Field("file_size", BIGINT),
        Field("file_path", TEXT, unique=True),
        Field("uploaded_at", TIMESTAMP, default=ColumnDefault.NOW),
        Field("file_types", TEXT_LIST, allowed=FILE_TYPES),
    ),
    foreign_keys=(
        ForeignKey(("user_id",), ("users",), set_null=True),
        ForeignKey(("run_id",), ("training_run",)),
    ),
    ranges=(CheckConstraint("file_size", "file_size > 0"),),
)

DEPLOYMENT = Table(
    "deployment",
    key=("deployment_id",),
    fields=(
        Field("deployment_id", UUID, default=ColumnDefault.NEW_ID),
        Field("deployed_at", TIMESTAMP, default=ColumnDefault.NOW),
        Field("status", varchar(50), allowed=DEPLOYMENT_STATUSES),
        Field("retired_at", TIMESTAMP, nullable=True),
        Field("server_info", TEXT),
        Field("environment", varchar(50), allowed=ENVIRONMENTS),
        Field("model_id", UUID),
        Field("version_number", varchar(20)),
        Field("compared_with", UUID, nullable=True),
    ),
    foreign_keys=(
        ForeignKey(("model_id", "version_number"), ("model_version",)),
        ForeignKey(("compared_with",), ("deployment",), set_null=True),
    ),
    row_rules=(
        CheckConstraint("retired_at", "retired_at >= deployed_at"),
        CheckConstraint("compared_with", "compared_with <> deployment_id"),
    ),
)

USER_LINK = Table(
    "user_link",
    key=("user_id", "object_type", "object_id"),
    fields=(
        Field("user_id", UUID),
        Field("object_type", TEXT),
        Field("object_id", UUID),
        Field("role", varchar(50), allowed=LINK_ROLES, allowed_by="object_type"),
    ),
    foreign_keys=(
        ForeignKey(("user_id",), ("users",)),
        ForeignKey(("object_id",), tuple(LINK_ROLES), chosen_by="object_type"),
    ),
)

# Raw write requests. Delivery is at-least-once and unordered; the payload is a JSON object.
REGISTRY_WRITE = Table(
    "registry_write",
    key=(),
    fields=(
        Field("write_id", BIGINT),
        Field("batch_id", BIGINT),
        Field("table_name", TEXT),
        Field("write_kind", TEXT),
        Field("sent_at", TIMESTAMP),
        Field("received_at", TIMESTAMP),
        Field("payload", TEXT, nullable=True),
    ),
)

# Maintenance requests for the normalized tables, applied after all `REGISTRY_WRITE` requests.
CATALOG_WRITE = replace(REGISTRY_WRITE, name="catalog_write")
CHANGE_FEEDS = (REGISTRY_WRITE.name, CATALOG_WRITE.name)

# Listed in dependency order: parent tables before their children.
STORED_TABLES = (
    USERS,
    MODEL,
    MODEL_VERSION,
    DATASET_VERSION,
    TRAINING_RUN,
    HYPERPARAMETER,
    EVALUATION_METRIC,
    DATASET_USED,
    MODEL_ARTIFACT,
    DEPLOYMENT,
    USER_LINK,
)
TABLES = {
    table.name: table for table in (*STORED_TABLES, REGISTRY_WRITE, CATALOG_WRITE)
}

# Tables that accept inserts and updates from the write feed.
TARGET_TABLES = {
    table.name: table
    for table in STORED_TABLES
    if table not in (DATASET_VERSION, USER_LINK)
}

# A dataset has no table of its own: it exists as long as one of its versions does.
ENTITIES = {
    **{table.name: Entity(table.name, table.key) for table in STORED_TABLES},
    "dataset": Entity("dataset_version", ("dataset_id",)),
}

STORED_LAYOUT = RegistryLayout({table.name: table for table in STORED_TABLES}, ENTITIES)

# Entities that can be deleted through the write feed.
DELETABLE_ENTITIES = (
    "users",
    "model",
    "dataset",
    "training_run",
    "model_artifact",
    "deployment",
)

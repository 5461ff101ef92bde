"""Row-by-row reference implementation of the rules for pending writes, in plain Python."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from runledger import schema
from runledger.schema import ColumnDefault, Table, ValueType
from runledger.sources.normalized import BRIDGE_TABLES, NORMALIZED_LAYOUT

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def parse(text: str | None, value_type: ValueType):
    """Parse a string as the given type, returning None if it is null or invalid."""
    if text is None:
        return None
    trimmed = text.strip(" ")
    if value_type == schema.UUID:
        is_hex = set(text) <= set("0123456789abcdef-")
        return (
            text
            if is_hex and list(map(len, text.split("-"))) == [8, 4, 4, 4, 12]
            else None
        )
    if value_type in (schema.BIGINT, schema.INT):
        is_integer = re.fullmatch(r"[+-]?\d+", trimmed, re.ASCII)
        limit = 2**63 if value_type == schema.BIGINT else 2**31
        return int(trimmed) if is_integer and -limit <= int(trimmed) < limit else None
    if value_type in (schema.SCORE, schema.LOSS):
        limit = 10 ** (value_type.spark_type.precision - 4)
        if not NUMBER_PATTERN.fullmatch(trimmed) or Decimal(trimmed).copy_abs() > limit:
            return None
        rounded = Decimal(trimmed).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return rounded if abs(rounded) < limit else None
    if value_type == schema.BOOLEAN:
        return {"true": True, "false": False}.get(text.lower())
    if value_type == schema.TIMESTAMP:
        return _parse_timestamp(text)
    return text if len(text) <= (value_type.max_length or len(text)) else None


def _parse_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def parse_ordered_writes(feed: list[dict]) -> list[dict]:
    """Deduplicate and sort by write_id, parsing each payload into `fields` (None if malformed)."""

    def parse_payload(payload: str | None) -> dict | None:
        try:
            fields = json.loads(payload or "")
        except ValueError:
            return None
        return fields if isinstance(fields, dict) else None

    writes_by_id = {write["write_id"]: write for write in feed}
    return [
        {**write, "fields": parse_payload(write["payload"])}
        for _, write in sorted(writes_by_id.items())
    ]


def find_malformed_columns(table: Table, fields: dict) -> list[str]:
    provided = (
        field for field in table.writable_fields if fields.get(field.name) is not None
    )
    return [
        field.name
        for field in provided
        if parse(fields[field.name], field.type) is None
    ]


def build_inserted_row(table: Table, write: dict) -> dict:
    """Build the typed row for a parsed insert, with defaults. New ids are ('new', write_id)."""
    defaults = {
        ColumnDefault.NEW_ID: ("new", write["write_id"]),
        ColumnDefault.NOW: write["received_at"],
        ColumnDefault.FALSE: False,
    }
    fields = write["fields"]
    return {
        f.name: (
            parse(fields[f.name], f.type)
            if f.name in fields
            else defaults.get(f.default)
        )
        for f in table.writable_fields
    }


def violates_not_null(table: Table, row: dict) -> bool:
    return any(
        row[field.name] is None for field in table.writable_fields if not field.nullable
    )


def find_invalid_enum_values(table: Table, row: dict) -> set[tuple[str, str]]:
    invalid_values = set()
    for field in table.fields:
        value = row.get(field.name)
        allowed = field.allowed
        if field.allowed_by:
            allowed = field.allowed.get(row[field.allowed_by], ())
        for element in value if isinstance(value, list) else [value]:
            if field.allowed and element is not None and element not in allowed:
                invalid_values.add((field.name, element))
    return invalid_values


def is_out_of_range(row: dict) -> bool:
    scores_in_range = all(0 <= row.get(score, 0) <= 1 for score in schema.SCORE_COLUMNS)
    return (
        not scores_in_range
        or row.get("validation_loss", 0) < 0
        or row.get("file_size", 1) <= 0
    )


def violates_row_constraint(row: dict) -> bool:
    intervals = [("start_time", "end_time"), ("deployed_at", "retired_at")]
    is_own_baseline = (
        "compared_with" in row and row["compared_with"] == row["deployment_id"]
    )
    return is_own_baseline or any(
        row.get(end) and row[end] < row[start] for start, end in intervals
    )


def get_key(row: dict, columns) -> tuple:
    return tuple(row[column] for column in columns)


def normalize_tables(stored: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Convert the stored tables to the 15 normalized tables."""
    versions = sorted(
        stored["dataset_version"], key=lambda row: row["version_no"], reverse=True
    )
    datasets = {
        row["dataset_id"]: row | {"created_at": row["dataset_created_at"]}
        for row in versions
    }
    files = [
        row | {"file_type": file_type}
        for row in stored["model_artifact"]
        for file_type in dict.fromkeys(row["file_types"])
        if file_type is not None
    ]
    tables = stored | {"dataset": datasets.values(), "files": files}
    for name, bridge in BRIDGE_TABLES.items():
        tables[name] = [
            link
            | {bridge.id_column: link["object_id"], bridge.role_column: link["role"]}
            for link in stored["user_link"]
            if link["object_type"] == bridge.object_type
        ]
    return {
        name: [
            {column: row[column] for column in table.columns} for row in tables[name]
        ]
        for name, table in NORMALIZED_LAYOUT.tables.items()
    }

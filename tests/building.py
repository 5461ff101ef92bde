"""Build small test registries from rows that specify only the columns under test."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from runledger.schema import TABLES, Field

START_TIME = datetime(2025, 1, 1)

_PLACEHOLDER_VALUES = {
    StringType: "x",
    BooleanType: False,
    IntegerType: 1,
    LongType: 1,
    DecimalType: "0.5",
    TimestampNTZType: START_TIME,
    ArrayType: [],
}


def _get_field_value(field: Field, row: dict):
    placeholder = (
        None if field.nullable else _PLACEHOLDER_VALUES[type(field.type.spark_type)]
    )
    value = row.get(field.name, placeholder)
    return (
        Decimal(str(value)) if isinstance(field.type.spark_type, DecimalType) else value
    )


def fill_missing_columns(table: str, rows: list[dict]) -> list[dict]:
    """Fill missing columns with placeholders. Required strings all get 'x', so join keys match."""
    fields = TABLES[table].fields
    assert all(set(row) <= set(TABLES[table].columns) for row in rows)
    return [
        {field.name: _get_field_value(field, row) for field in fields} for row in rows
    ]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(TABLES[table].spark_schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(fill_missing_columns(table, rows), schema), path
    )


def write_registry(registry_dir: Path, **tables: list[dict]) -> Path:
    for name in TABLES:
        write_table(registry_dir / f"{name}.parquet", name, tables.get(name, []))
    return registry_dir


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so that no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_experiment_tables(
    *runs: tuple, **extra_tables: list[dict]
) -> dict[str, list[dict]]:
    """Tables for runs given as (run_id, model_id, version_no, F1 scores[, status])."""
    versions = dict.fromkeys((run[1], run[2]) for run in runs)
    return {
        "model": [
            {"model_id": m, "model_name": m}
            for m in dict.fromkeys(m for m, _ in versions)
        ],
        "model_version": [{"model_id": m, "version_no": v} for m, v in versions],
        "training_run": [
            {
                "run_id": run_id,
                "model_id": m,
                "version_no": v,
                "status": (*status, "Completed")[0],
            }
            for run_id, m, v, _, *status in runs
        ],
        "evaluation_metric": [
            {"run_id": run[0], "snapshot_id": snapshot_id, "f1_score": score}
            for run in runs
            for snapshot_id, score in enumerate(run[3], 1)
        ],
        **extra_tables,
    }


def setting(run_id: str, name: str, value: str, data_type: str = "float") -> dict:
    return {
        "run_id": run_id,
        "parameter_name": name,
        "data_type": data_type,
        "value": value,
    }


def make_uuid(prefix: int, index: int) -> str:
    return f"{prefix:08x}-0000-4000-8000-{index:012x}"

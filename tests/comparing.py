"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from runledger.schema import TABLES


def _get_spark_schema(relation: duckdb.DuckDBPyRelation) -> StructType:
    return from_arrow_schema(
        pa.table(relation.limit(0)).schema, prefer_timestamp_ntz=True
    )


def create_duckdb_connection(registry_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a view for each registry table, plus documents if present."""
    connection = duckdb.connect()
    corpus_tables = (
        ["documents"] if (Path(registry_dir) / "documents.parquet").exists() else []
    )
    for name in [*TABLES, *corpus_tables]:
        path = Path(registry_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, preserving Spark's row order."""
    return [
        tuple(row[name] for name in columns) or tuple(row) for row in result.collect()
    ]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value.normalize() + 0 if isinstance(value, Decimal) else value
        for value in row
        if not isinstance(value, float)
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(result: DataFrame, sql: str, registry_dir: Path | str) -> int:
    """Assert that column names, types and rows match the SQL query, and return the row count."""
    with create_duckdb_connection(registry_dir) as connection:
        expected = connection.sql(sql)
        types = [field.dataType.simpleString() for field in _get_spark_schema(expected)]
        assert result.dtypes == list(zip(expected.columns, types)), (
            result.dtypes,
            types,
        )
        expected_rows = expected.fetchall()
    assert_same_rows(
        [tuple(row.asDict(True).values()) for row in result.collect()], expected_rows
    )
    return len(expected_rows)

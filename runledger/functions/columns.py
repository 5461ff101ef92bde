"""Helpers for building column expressions and SQL literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def pushdown_barrier(value: ColumnOrName) -> Column:
    """Wrap an expression so that the optimizer does not inline it into downstream filters and joins.

    Predicate pushdown substitutes a column's expression into the predicate regardless of its cost,
    but never does so for the output of a generator. Use at most one per `select`.
    """
    return F.explode(F.array(value))


def sql_string(value: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated Spark SQL literals for `IN (...)` or `array(...)`."""
    return ", ".join(map(sql_string, values))

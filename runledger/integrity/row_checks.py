"""Row-level checks: enum values, ranges and cross-column constraints.

None of these checks requires a shuffle.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import sql_string, to_sql_literals
from runledger.operators.joins import union_all
from runledger.schema import STORED_TABLES, TEXT_LIST, CheckConstraint, Field, Table
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry


def row_key(table: Table) -> Column:
    """Concatenate the primary key values with '|' to identify a row of any table in reports."""
    return F.expr(f"concat_ws('|', {', '.join(table.key)})")


def violations(table: Table, df: DataFrame, *detail_cols: str) -> DataFrame:
    """Project table rows that have a `rule` column to the common violation report schema."""
    name_col = F.lit(table.name).alias("table_name")
    key_col = row_key(table).alias("row_key")
    return df.select(name_col, "rule", key_col, *detail_cols)


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true for the row."""
    name_exprs = ", ".join(
        f"if({condition}, {sql_string(name)}, '')"
        for name, condition in conditions.items()
    )
    return F.expr(
        f"array_remove(array({name_exprs}), '')"
        if conditions
        else "array_repeat('', 0)"
    )


def failures(checks: Iterable[CheckConstraint]) -> dict[str, str]:
    """Map each check's column to the SQL condition under which a row fails the check."""
    return {check.column: f"NOT ({check.condition})" for check in checks}


def _invalid_enum_values_sql(field: Field) -> str:
    """Build SQL for a field's distinct non-null values that are not among its allowed values."""
    if field.allowed_by:
        allowed_lists = field.allowed.items()
        cases = (
            f"WHEN {sql_string(key)} THEN array({to_sql_literals(values)})"
            for key, values in allowed_lists
        )
        allowed = f"CASE {field.allowed_by} {' '.join(cases)} ELSE array() END"
    else:
        allowed = f"array({to_sql_literals(field.allowed)})"
    values = field.name if field.type == TEXT_LIST else f"array({field.name})"
    return f"array_except({values}, concat({allowed}, array(NULL)))"


def build_enum_checks(fields: Iterable[Field]) -> list[CheckConstraint]:
    """Build a check constraint for each field that defines allowed values."""

    def build_condition(field: Field) -> str:
        if field.allowed_by or field.type == TEXT_LIST:
            return f"size({_invalid_enum_values_sql(field)}) <= 0"
        return f"{field.name} IN ({to_sql_literals(field.allowed)})"

    return [
        CheckConstraint(field.name, build_condition(field))
        for field in fields
        if field.allowed
    ]


def _find_failing_rows(df: DataFrame, checks: Iterable[CheckConstraint]) -> DataFrame:
    """Return each row once per check that it fails, with the check's name in `rule`."""
    conditions = failures(checks)
    # This plain filter is pushed down to the Parquet scan, which skips row groups with no violations.
    failing_df = df.where(" OR ".join(conditions.values()))
    return failing_df.withColumn(
        "rule", F.explode(matching_condition_names(conditions))
    )


def _check_all_tables(
    registry: Registry, get_checks: Callable[[Table], tuple[CheckConstraint, ...]]
) -> DataFrame:
    return union_all(
        violations(
            table, _find_failing_rows(registry.table(table.name), get_checks(table))
        )
        for table in STORED_TABLES
        if get_checks(table)
    )


def check_ranges(registry: Registry) -> DataFrame:
    """Return one violation per stored row and out-of-range column."""
    return _check_all_tables(registry, lambda table: table.ranges)


def check_row_rules(registry: Registry) -> DataFrame:
    """Return one violation per stored row and failed cross-column constraint. Nulls pass."""
    return _check_all_tables(registry, lambda table: table.row_rules)


def check_enums(registry: Registry) -> DataFrame:
    """Return one violation per stored row, column and distinct invalid enum value."""

    def check_table(table: Table) -> DataFrame:
        enum_fields = [field for field in table.fields if field.allowed]
        cases = " ".join(
            f"WHEN '{field.name}' THEN {_invalid_enum_values_sql(field)}"
            for field in enum_fields
        )
        failing_df = _find_failing_rows(
            registry.table_in(registry.layout, table.name),
            build_enum_checks(enum_fields),
        )
        invalid_values_df = failing_df.withColumn(
            "bad_value", F.explode(F.expr(f"CASE rule {cases} END"))
        )
        return violations(table, invalid_values_df, "bad_value")

    tables = registry.layout.tables.values()
    return union_all(
        check_table(table) for table in tables if build_enum_checks(table.fields)
    )


def check_ranges_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find out-of-range scores, losses and file sizes."""
    return check_ranges(load_registry(spark, registry_dir))


def check_row_rules_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find runs and deployments that end before they start, and deployments that are their own baseline."""
    return check_row_rules(load_registry(spark, registry_dir))


def check_enums_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find stored values that are not among their column's allowed values."""
    return check_enums(load_registry(spark, registry_dir))

"""Run all checks on the stored tables in one job and quarantine the invalid rows.

The audit folder contains:

    summary.parquet       one row of counts per table
    violations.parquet    table_name, rule, row_key and the kind of check, for every violation
    passing/              a registry of the rows that pass all checks
    quarantined/          a registry of the invalid rows, each with its `broken_rules`
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.integrity.foreign_keys import missing_parents, parent_address
from runledger.integrity.row_checks import (
    failures,
    build_enum_checks,
    matching_condition_names,
    row_key,
)
from runledger.integrity.unique_values import find_duplicate_values
from runledger.operators.joins import lookup, union_all
from runledger.schema import STORED_TABLES, Table
from runledger.session import run_concurrently
from runledger.sources.location import AnyPath, Location
from runledger.sources.publish import publish_once
from runledger.sources.registry import (
    Registry,
    fingerprint,
    load_registry,
    get_table_location,
    write_tables,
)
from runledger.sources.scratch import resolve_output_folder

CHECK_KINDS = ("unique", "orphan", "enum", "range", "row_rule")


def bad_rows(table: Table, df: DataFrame, missing_parents_df: DataFrame) -> DataFrame:
    """Return the invalid rows, with each violation listed in `broken_rules` as 'kind:rule'."""
    duplicate_conditions, orphan_conditions = {}, {}
    for index, column in enumerate(table.unique_columns):
        duplicate_conditions[column] = f"_repeated_{index}"
        duplicates_df = find_duplicate_values(df, column).selectExpr(
            column, f"true AS {duplicate_conditions[column]}"
        )
        df = lookup(df, duplicates_df, [column], "left")
    for index, key in enumerate(table.foreign_keys):
        missing_col = f"_missing_{index}"
        orphan_conditions[key.name] = f"{missing_col} IS NOT NULL"
        df = df.join(
            missing_parents_df.toDF(missing_col),
            F.col(missing_col) == F.expr(parent_address(key)),
            "left",
        )
    row_conditions = map(
        failures, (build_enum_checks(table.fields), table.ranges, table.row_rules)
    )
    conditions = {
        f"{kind}:{rule}": condition
        for kind, rules in zip(
            CHECK_KINDS, (duplicate_conditions, orphan_conditions, *row_conditions)
        )
        for rule, condition in rules.items()
    }
    invalid_df = df.where(" OR ".join(conditions.values()))
    return invalid_df.select(
        *table.columns, matching_condition_names(conditions).alias("broken_rules")
    )


def write_audit(registry: Registry, folder: Location) -> None:
    """Write a new audit folder, evaluating the rules once and deriving the rest from the invalid rows.

    All checks run against the tables as stored, so quarantining a parent does not cascade to its
    children.
    """
    missing_parents_df = missing_parents(registry)

    def audit_table(table: Table) -> DataFrame:
        df = registry.table(table.name)
        quarantine_location = get_table_location(folder / "quarantined", table.name)
        invalid_df = quarantine_location.write_parquet(
            bad_rows(table, df, missing_parents_df)
        )
        valid_df = df.join(invalid_df, list(table.key), "left_anti").select(
            *table.columns
        )
        valid_df.write.parquet(get_table_location(folder / "passing", table.name).path)
        name_col = F.lit(table.name).alias("table_name")
        key_col = row_key(table).alias("row_key")
        return invalid_df.select(name_col, key_col, "broken_rules")

    all_invalid_df = union_all(
        run_concurrently(registry.spark, audit_table, STORED_TABLES)
    )
    violations_df = all_invalid_df.withColumn(
        "broken", F.explode("broken_rules")
    ).selectExpr(
        "table_name",
        "split_part(broken, ':', 2) AS rule",
        "row_key",
        "split_part(broken, ':', 1) AS kind",
    )
    write_tables(
        folder,
        {
            "summary": _build_audit_summary(registry, all_invalid_df),
            "violations": violations_df,
        },
    )


def _build_audit_summary(registry: Registry, all_invalid_df: DataFrame) -> DataFrame:
    row_counts_df = union_all(
        registry.table(table.name).selectExpr(
            f"'{table.name}' AS table_name", "count(*) row_count"
        )
        for table in STORED_TABLES
    )
    counts_by_kind = (
        F.expr(
            f"count_if(exists(broken_rules, rule -> rule LIKE '{kind}:%')) AS {kind}_rows"
        )
        for kind in CHECK_KINDS
    )
    invalid_counts_df = all_invalid_df.groupBy("table_name").agg(
        *counts_by_kind, F.count("*").alias("bad_rows")
    )
    return row_counts_df.join(invalid_counts_df, "table_name", "left").fillna(0)


def registry_audit_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Audit all stored tables, split them into passing and quarantined rows, and return the summary."""
    audit_folder = publish_once(
        resolve_output_folder(spark, output_dir) / "registry_audit",
        fingerprint(spark, registry_dir),
        lambda folder: write_audit(load_registry(spark, registry_dir), folder),
    )
    return get_table_location(audit_folder, "summary").read_parquet()

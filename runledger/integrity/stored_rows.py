"""Check the constraints that a database enforces but Parquet does not: types, NOT NULL and primary keys.

The other jobs assume that required values are present and keys are unique, so run this check first
on an exported or imported registry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.text_forms import parse_value_sql
from runledger.integrity.row_checks import matching_condition_names, violations
from runledger.operators.joins import union_all
from runledger.schema import Table
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry


def check_stored_rows(registry: Registry) -> DataFrame:
    """Return the type, NOT NULL and primary key violations in the stored tables.

    The rule is 'type:<column>' for malformed IDs and overlong strings, 'not_null:<column>' for
    missing values, and 'key' for each duplicate key.
    """

    def check_table(table: Table) -> DataFrame:
        df = registry.table_in(registry.layout, table.name)
        conditions = {}
        for field in table.fields:
            if field.type.is_uuid or field.type.max_length:
                parsed = parse_value_sql(field.name, field.type)
                conditions[f"type:{field.name}"] = (
                    f"{field.name} IS NOT NULL AND {parsed} IS NULL"
                )
            if not field.nullable:
                conditions[f"not_null:{field.name}"] = f"{field.name} IS NULL"
        invalid_values_df = df.withColumn(
            "rule", F.explode(matching_condition_names(conditions))
        )
        duplicate_keys_df = (
            df.groupBy(*table.key)
            .count()
            .where("count > 1")
            .selectExpr("*", "'key' rule")
        )
        return violations(table, invalid_values_df).union(
            violations(table, duplicate_keys_df)
        )

    return union_all(map(check_table, registry.layout.tables.values()))


def check_stored_rows_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find malformed IDs, overlong strings, missing values and duplicate keys in stored tables."""
    return check_stored_rows(load_registry(spark, registry_dir))

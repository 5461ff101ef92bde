"""Check unique constraints on the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.integrity.row_checks import violations
from runledger.operators.joins import lookup, union_all
from runledger.schema import STORED_TABLES, Table
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values that occur more than once in the column, with their row count in `holders`."""
    return df.groupBy(column).agg(F.count("*").alias("holders")).where("holders > 1")


def check_unique(registry: Registry) -> DataFrame:
    """Report every row with a duplicate in a unique column, including the first. Values compare exactly."""

    def check_column(table: Table, column: str) -> DataFrame:
        df = registry.table(table.name)
        duplicates_df = lookup(df, find_duplicate_values(df, column), [column])
        return violations(
            table, duplicates_df.withColumn("rule", F.lit(column)), "holders"
        )

    return union_all(
        check_column(table, column)
        for table in STORED_TABLES
        for column in table.unique_columns
    )


def check_unique_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find users that share an email and artifacts that share a file path."""
    return check_unique(load_registry(spark, registry_dir))

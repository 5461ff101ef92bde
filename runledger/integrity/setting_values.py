"""Profile the key-value hyperparameter table, which stores each value as a string with a type tag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.text_forms import is_numeric, parse_value
from runledger.operators.joins import lookup
from runledger.operators.top import first_per_group
from runledger.schema import BIGINT, BOOLEAN
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry

_NAME_AND_TYPE_COLUMNS = ["parameter_name", "data_type"]


def check_hyperparameter_values(registry: Registry) -> DataFrame:
    """Count settings, distinct values and invalid values per parameter name and data type.

    All values of an unknown type are invalid. `is_usual_type` marks each name's most frequent type.
    """
    data_type = F.col("data_type")
    is_valid = (
        F.when(data_type == "int", parse_value("value", BIGINT).isNotNull())
        .when(data_type == "float", is_numeric("value"))
        .when(data_type == "bool", parse_value("value", BOOLEAN).isNotNull())
        .otherwise(data_type == "string")
    )
    # Aggregate first so that each distinct value is validated once, however many runs use it.
    value_counts_df = registry.hyperparameter.groupBy(
        *_NAME_AND_TYPE_COLUMNS, "value"
    ).count()
    profile_df = (
        value_counts_df.withColumn("bad_value", F.when(~is_valid, F.col("value")))
        .groupBy(*_NAME_AND_TYPE_COLUMNS)
        .agg(
            F.sum("count").alias("settings"),
            F.count("*").alias("distinct_values"),
            F.sum(F.expr("if(bad_value IS NULL, 0, count)")).alias("bad_values"),
            F.min("bad_value").alias("first_bad_value"),
        )
    )
    most_frequent_df = first_per_group(
        profile_df, ["parameter_name"], [F.desc("settings"), "data_type"]
    )
    usual_types_df = most_frequent_df.selectExpr(
        "parameter_name", "data_type AS usual_type"
    )
    return lookup(profile_df, usual_types_df, ["parameter_name"]).selectExpr(
        *profile_df.columns, "data_type = usual_type AS is_usual_type"
    )


def check_hyperparameter_values_job(
    spark: SparkSession, registry_dir: AnyPath
) -> DataFrame:
    """Report the data types used for each hyperparameter and the values that do not match their type."""
    return check_hyperparameter_values(load_registry(spark, registry_dir))

"""Pivot hyperparameters into typed columns on each run."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from runledger.functions.text_forms import parse_value
from runledger.schema import BIGINT, BOOLEAN, TEXT, ValueType
from runledger.sources.registry import Registry

VALUE_TYPE_BY_TAG = {
    "int": BIGINT,
    "float": ValueType(DoubleType()),
    "string": TEXT,
    "bool": BOOLEAN,
}

# The hyperparameters that most runs have, mapped to their expected type tags.
COMMON_HYPERPARAMETERS = {
    "learning_rate": "float",
    "dropout": "float",
    "batch_size": "int",
    "epochs": "int",
    "optimizer": "string",
    "shuffle": "bool",
}


def with_hyperparameters(
    runs: DataFrame,
    registry: Registry,
    param_types: Mapping[str, str] = COMMON_HYPERPARAMETERS,
) -> DataFrame:
    """Add a column per hyperparameter, null if it is missing, malformed or has another type tag."""

    def matches_param(name: str) -> Column:
        return (F.col("parameter_name") == name) & (
            F.col("data_type") == param_types[name]
        )

    def parse_param(name: str) -> Column:
        return F.when(
            matches_param(name),
            parse_value("value", VALUE_TYPE_BY_TAG[param_types[name]]),
        )

    # Join string parameters directly, as they would force a sort-based aggregation below.
    string_params = [name for name in param_types if param_types[name] == "string"]
    non_string_params = [name for name in param_types if name not in string_params]
    hyperparameters = registry.hyperparameter
    pivoted = runs
    for name in string_params:
        string_values = hyperparameters.where(matches_param(name)).select(
            "run_id", F.col("value").alias(name)
        )
        pivoted = pivoted.join(string_values, "run_id", "left")
    if non_string_params:
        per_run = hyperparameters.where(
            F.col("parameter_name").isin(non_string_params)
        ).groupBy("run_id")
        parsed_values = per_run.agg(
            *(F.max(parse_param(name)).alias(name) for name in non_string_params)
        )
        pivoted = pivoted.join(parsed_values, "run_id", "left")
    return pivoted.select(*runs.columns, *(f"`{name}`" for name in param_types))

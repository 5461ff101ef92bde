"""Strict JSON parsing for string columns that may contain malformed input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import pushdown_barrier

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_json_object(
    df: DataFrame, input_col: str, output_col: str, schema: str, sentinel_field: str
) -> DataFrame:
    # Spark's parser stops after the first value and ignores trailing content. To detect that, parse
    # the input inside an array, followed by a sentinel that it cannot contain: its own hash.
    sentinel = F.xxhash64(input_col).cast("string")
    wrapped = F.concat(
        F.lit("["), input_col, F.lit(f',{{"{sentinel_field}":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    is_valid = (F.size(output_col) == 2) & (
        F.get(output_col, 1)[sentinel_field].cast("string") == sentinel
    )
    df = df.withColumn(output_col, pushdown_barrier(parsed))
    return df.withColumn(output_col, F.when(is_valid, F.get(output_col, 0)))


def with_json_map(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a map<string,string> column that is null unless `input_col` is one complete JSON object."""
    return _with_json_object(df, input_col, output_col, "map<string,string>", "end")


def with_json_struct(
    df: DataFrame, input_col: str, output_col: str, field_names: list[str]
) -> DataFrame:
    """Add a struct of variants that is null unless `input_col` is one complete JSON object."""
    fields_ddl = ", ".join(f"{name}: variant" for name in field_names)
    return _with_json_object(
        df, input_col, output_col, f"struct<{fields_ddl}>", field_names[0]
    )


def json_string(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_int(variant: Column) -> Column:
    """Return the variant's value if it is a JSON integer that fits in 32 bits, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("int"))

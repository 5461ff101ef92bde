"""The registry's CSV dialect: UTF-8, a header row, unquoted NULL for nulls, and doubled quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger.sources.location import AnyPath

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "NULL",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def export_csv(df: DataFrame, path: AnyPath) -> None:
    """Write `df` to a new CSV folder. Reading the part files in name order preserves its sort."""
    df.write.options(**_CSV_OPTIONS).csv(str(path))


def import_csv(
    spark: SparkSession,
    path: AnyPath,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files, failing fast on a header or record that does not match `schema`.

    Without a schema, column names come from the header and all columns are strings. The literal
    string NULL is indistinguishable from null and is read as null. `multiline` allows line breaks
    in values but makes files unsplittable, so each is read by a single task.
    """
    options = {**_CSV_OPTIONS, "multiLine": multiline, "mode": "FAILFAST"}
    return spark.read.options(**options).csv(
        str(path), schema=schema, enforceSchema=False
    )

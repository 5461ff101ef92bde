"""Parse strings from write payloads and hyperparameter settings into typed values.

Spark's casts are more lenient than the registry: they accept '1e-3f' as a number, 'yes' as a
boolean and a bare date as a timestamp. The parsers here validate the format first and return null
for invalid input, so malformed text never fails a job. `text` is a column name or a SQL expression.
"""

from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from runledger.schema import ValueType

# Accepted formats. Only numbers may have leading or trailing spaces.
UUID_PATTERN = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
INTEGER_PATTERN = " *+[+-]?[0-9]++ *+"
NUMERIC_PATTERN = " *+[+-]?([0-9]++[.]?+[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]++)? *+"
BOOLEAN_PATTERN = "(?i:true|false)"
TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"
)


def _when_matches_sql(text: str, pattern: str, value: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN {value} END"


def _parse_double_sql(text: str) -> str:
    return _when_matches_sql(text, NUMERIC_PATTERN, f"try_cast({text} AS DOUBLE)")


def _parse_decimal_sql(text: str, target_type: str) -> str:
    # Check the magnitude as a double first, so that extreme exponents such as 0e99 or 1e-999999999
    # never reach the decimal parser.
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    bounded_text = f"CASE WHEN {magnitude} < 1e-40 THEN '0' WHEN {magnitude} < 1e40 THEN {text} END"
    return _when_matches_sql(
        text, NUMERIC_PATTERN, f"try_cast({bounded_text} AS {target_type})"
    )


def parse_value(text: str, value_type: ValueType) -> Column:
    """Parse the text as `value_type`, returning null if it is invalid. Decimals are rounded half-up."""
    return F.expr(parse_value_sql(text, value_type))


def parse_value_sql(text: str, value_type: ValueType) -> str:
    """Return the SQL for `parse_value`, for use inside a larger expression."""
    target_type = value_type.spark_type.simpleString()
    match value_type.spark_type:
        case StringType() if value_type.is_uuid:
            value = _when_matches_sql(text, UUID_PATTERN, text)
        case StringType() if value_type.max_length is not None:
            value = (
                f"CASE WHEN length({text}) <= {value_type.max_length} THEN {text} END"
            )
        case StringType():
            value = text
        case IntegerType() | LongType():
            value = _when_matches_sql(
                text, INTEGER_PATTERN, f"try_cast({text} AS {target_type})"
            )
        case DecimalType():
            value = _parse_decimal_sql(text, target_type)
        case DoubleType():
            value = f"CASE WHEN abs({_parse_double_sql(text)}) < double('Infinity') THEN double({text}) END"
        case BooleanType():
            value = _when_matches_sql(
                text, BOOLEAN_PATTERN, f"left({text}, 1) IN ('t', 'T')"
            )
        case TimestampNTZType():
            value = _when_matches_sql(
                text, TIMESTAMP_PATTERN, f"try_cast({text} AS {target_type})"
            )
        case _:
            raise ValueError(f"{target_type} has no text form")
    return value


def normalize_text(text: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    # Avoid Spark's `lower`, which spends seconds initializing Unicode tables on each executor.
    return F.expr(f"translate(trim({text}), '{ascii_uppercase}', '{ascii_lowercase}')")


def is_numeric(text: str) -> Column:
    """Check whether the text is a decimal number of any magnitude, with or without an exponent."""
    return F.expr(f"{_parse_double_sql(text)} IS NOT NULL")


def _significant_digits(text: str) -> Column:
    """Strip the sign, decimal point, exponent and leading and trailing zeros from a numeric string."""
    return F.expr(f"trim(BOTH '0' FROM regexp_replace({text}, '[eE].*|[^0-9]', ''))")


def compare_magnitude(text: str, bound: str) -> Column:
    """Return -1, 0 or 1 if the text's absolute value is less than, equal to or greater than `bound`.

    `bound` must be a positive number with few digits. The comparison is exact for text of any
    length. Values are compared as doubles first; on a tie they are so close that the text is larger
    only if its significant digits extend the bound's. Non-numeric text returns null.
    """
    magnitude = F.expr(f"abs({_parse_double_sql(text)})")
    bound_value = float(bound)
    digits = _significant_digits(text)
    bound_digits = "".join(map(str, Decimal(bound).normalize().as_tuple().digits))
    tiebreaker = (
        F.when(digits == bound_digits, 0)
        .when(digits.startswith(bound_digits), 1)
        .otherwise(-1)
    )
    return (
        F.when(magnitude < bound_value, -1)
        .when(magnitude > bound_value, 1)
        .when(magnitude == bound_value, tiebreaker)
    )


def numeric_sort_key(text: str) -> Column:
    """Build a sort key for numeric strings below 10^12: the double, then a 26-place decimal tiebreaker."""
    return F.expr(
        f"struct({_parse_double_sql(text)}, {_parse_decimal_sql(text, 'decimal(38,26)')})"
    )

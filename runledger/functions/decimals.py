"""Decimal arithmetic that rounds exactly once, half-up.

Spark's `avg` rounds a decimal to eight places before `round` is applied, and this double rounding
changes some results. Means are therefore computed from a sum and a count, which also lets them be
merged across runs, versions and loads.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName, as_column
from runledger.schema import LOSS, SCORE

SCORE_UNITS = 10_000
BYTES_PER_GIB = 2**30

_COUNT_TYPE = "decimal(14,0)"
_WIDE_INTEGER_TYPE = "decimal(38,0)"
# Enough digits for the product of a size, four bigint factors and 5^30.
_MAX_PRODUCT_DIGITS = 38 + 4 * 19 + 21


def sum_scores(score: ColumnOrName) -> Column:
    """Sum a score column, with enough precision for 10^13 rows."""
    return F.sum(as_column(score).cast("decimal(8,4)"))


def loss_total(loss: ColumnOrName) -> Column:
    """Sum a loss column, with enough precision for 10^14 rows."""
    return F.sum(as_column(loss).cast("decimal(14,4)"))


def sum_large_integers(column: ColumnOrName) -> Column:
    """Sum an integer column, such as file sizes, whose total may exceed 64 bits."""
    return F.sum(as_column(column).cast(_WIDE_INTEGER_TYPE))


def _rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    # These precisions give the quotient a scale of 18, enough to distinguish a rounding midpoint
    # from the nearest possible mean for any count below 10^14.
    quotient = F.try_divide(
        as_column(total).cast("decimal(24,4)"), as_column(count).cast(_COUNT_TYPE)
    )
    return F.round(quotient, 4)


def mean_score(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean score to four decimal places, or null if the count is zero."""
    return _rounded_mean(total, count).cast(SCORE.spark_type.simpleString())


def mean_loss(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean loss to four decimal places, or null if the count is zero."""
    return _rounded_mean(total, count).cast(LOSS.spark_type.simpleString())


def precise_mean_score(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean score to 24 decimal places, to rank means of up to 10^10 rows without false ties."""
    return F.try_divide(
        as_column(total).cast("decimal(38,24)"), as_column(count).cast(_COUNT_TYPE)
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return 100 * part / total to one decimal place, or null if the total is zero."""
    percent = F.try_divide(
        as_column(part).cast(_COUNT_TYPE) * 100, as_column(total).cast(_COUNT_TYPE)
    )
    return F.round(percent, 1).cast("decimal(4,1)")


def to_score_units(score: ColumnOrName) -> Column:
    """Convert a score to an integer number of ten-thousandths."""
    return (as_column(score) * SCORE_UNITS).cast("bigint")


def from_score_units(units: ColumnOrName) -> Column:
    """Convert ten-thousandths, possibly fractional, to a decimal rounded to four places."""
    return F.round(as_column(units)).cast("decimal(14,0)") / SCORE_UNITS


def sample_variance(
    count: ColumnOrName, total: ColumnOrName, sum_squares: ColumnOrName
) -> Column:
    """Compute the sample variance of integers from their count, sum and sum of squares.

    The subtraction uses exact integer arithmetic, so constant values give exactly zero.
    The result is null for fewer than two values.
    """
    n, total, sum_squares = (
        as_column(column).cast(_WIDE_INTEGER_TYPE)
        for column in (count, total, sum_squares)
    )
    return F.try_divide(
        (n * sum_squares - total * total).cast("double"), (n * (n - 1)).cast("double")
    )


def to_gibibytes(size: ColumnOrName, factor: ColumnOrName) -> Column:
    """Convert `size` * `factor` bytes to GiB as a decimal(38,3), or null on overflow.

    Both operands are first split into a quotient and remainder by 2^30, because their product can
    overflow even when the result fits.
    """
    size = as_column(size).cast(_WIDE_INTEGER_TYPE)
    factor = as_column(factor).cast(_WIDE_INTEGER_TYPE)
    size_remainder = size % BYTES_PER_GIB
    factor_remainder = factor % BYTES_PER_GIB
    size_quotient = ((size - size_remainder) / BYTES_PER_GIB).cast(_WIDE_INTEGER_TYPE)
    factor_quotient = ((factor - factor_remainder) / BYTES_PER_GIB).cast(
        _WIDE_INTEGER_TYPE
    )
    whole_gib = F.try_add(
        F.try_multiply(size_quotient, factor), size_remainder * factor_quotient
    )
    remainder_gib = F.round(size_remainder * factor_remainder / BYTES_PER_GIB, 3)
    return F.try_add(whole_gib, remainder_gib).try_cast("decimal(38,3)")


def format_gibibytes(size: str, factors: Sequence[str]) -> Column:
    """Like `to_gibibytes`, but take up to four positive bigint factors and return a string of any length.

    Uses long multiplication, least significant digit first. Dividing by 2^30 is equivalent to
    multiplying by 5^30 and shifting the decimal point by 30 places, so no long division is needed.
    """

    def multiply_digits_sql(digits: str, factor: str, initial_carry: int = 0) -> str:
        total = f"CAST(digit * CAST({factor} AS {_WIDE_INTEGER_TYPE}) + so_far.carry AS {_WIDE_INTEGER_TYPE})"
        return f"""aggregate(
            {digits},
            (array_repeat(0, 0) AS digits, CAST({initial_carry} AS {_WIDE_INTEGER_TYPE}) AS carry),
            (so_far, digit) -> (
                array_append(so_far.digits, int({total} % 10)) AS digits,
                CAST(floor({total} / 10) AS {_WIDE_INTEGER_TYPE}) AS carry
            )
        ).digits"""

    unsigned = f"lpad(replace(string({size}), '-'), {_MAX_PRODUCT_DIGITS}, '0')"
    digits = f"transform(split(reverse({unsigned}), ''), digit -> int(digit))"
    for factor in factors:
        digits = multiply_digits_sql(digits, factor)
    rounded = f"reverse(substring(array_join({multiply_digits_sql(digits, str(5**30), 5 * 10**26)}, ''), 28))"
    formatted = rf"regexp_replace({rounded}, r'^0*(\d+)(\d{{3}})$', '$1.$2')"
    return F.expr(f"if({size} < 0, '-', '') || {formatted}")

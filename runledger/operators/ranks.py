"""Exact ranks and medians, computed from value counts instead of by sorting all rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.operators.joins import lookup
from runledger.operators.scan import group_sum, running_sum, with_window_calculations


def with_score_rank(
    df: DataFrame, score_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the descending rank of `score_col`, per group or globally. Ties share the same rank.

    The rank is 1 plus the number of rows with a higher score. A decimal(5,4) score has at most
    199,999 distinct values, so a group's value counts always fit in one task and the global counts
    can be broadcast. `df` is read twice.
    """
    if dict(df.dtypes)[score_col] != "decimal(5,4)":
        raise TypeError(
            f"{score_col} must be a decimal(5,4) for its distinct values to be bounded"
        )
    counts = df.groupBy(*by, score_col).count()
    window = Window.partitionBy(*by).orderBy(F.desc(score_col))
    rank = F.sum("count").over(window) - F.col("count") + 1
    ranks = counts.select(*by, score_col, rank.alias(output_col))
    ranked = (
        lookup(df, ranks, [*by, score_col])
        if by
        else df.join(F.broadcast(ranks), score_col)
    )
    return ranked.select(*df.columns, output_col)


def _compute_value_positions(
    df: DataFrame, by: Sequence[str], value_col: str, max_rows: int | None
) -> DataFrame:
    """Return each distinct value's `_first` and `_last` sort position and its group's `_size`."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*by, value_col).count()
    calculations = {"_last": running_sum("count"), "_size": group_sum("count")}
    return with_window_calculations(
        counts, by, [value_col], calculations, max_rows
    ).withColumn("_first", F.col("_last") - F.col("count") + 1)


def with_average_rank(
    df: DataFrame,
    by: Sequence[str],
    output_cols: Mapping[str, str],
    max_rows: int | None = None,
) -> DataFrame:
    """Add ascending ranks within each group. `output_cols` maps value columns to rank columns.

    Ties get the mean of their ranks. `df` is read one extra time per ranked column.
    """
    rank = (F.col("_first") + F.col("_last")) / 2
    ranked = df
    for value_col, output_col in output_cols.items():
        ranks = _compute_value_positions(df, by, value_col, max_rows).select(
            *by, value_col, rank.alias(output_col)
        )
        ranked = lookup(ranked, ranks, [*by, value_col], "left")
    return ranked.select(*df.columns, *output_cols.values())


def exact_median(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Return the exact median of each group that has non-null values.

    For an even number of values, this is the mean of the middle two.
    """
    middle_values = _compute_value_positions(df, by, value_col, max_rows).where(
        "_last >= (_size + 1) DIV 2 AND _first <= _size DIV 2 + 1"
    )
    return middle_values.groupBy(*by).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias(output_col)
    )

"""Top-N row selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName
from runledger.operators.joins import lookup
from runledger.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `position_col`.

    For `n` below 1,000, Spark applies the limit in every map task before the shuffle, so even a
    skewed group shuffles only the top rows of each partition.
    """
    window = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(position_col, F.row_number().over(window)).where(
        F.col(position_col) <= n
    )


def first_per_group(
    df: DataFrame, by: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. `order_by` should break all ties."""
    return top_n_per_group(df, by, order_by, 1, "_position").drop("_position")


def top_with_ties(df: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    """Return every row that has the highest score in its group.

    Tied rows may make up most of the table, so this joins back to each group's maximum. Spark can
    split a skewed join, whereas a rank window would send all the ties to one task.
    """
    df = materialize(df)
    max_scores = df.groupBy(*by).agg(F.max(score_col).alias(score_col))
    return lookup(df, max_scores, [*by, score_col], "left_semi").select(*df.columns)

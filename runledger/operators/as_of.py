"""As-of aggregation: point-in-time running totals over a series of events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.scan import WindowCalculation, with_window_calculations


def with_as_of_totals(
    queries_df: DataFrame,
    query_time_col: str,
    events_df: DataFrame,
    event_time_col: str,
    calculations_by_keys: Mapping[tuple[str, ...], Mapping[str, WindowCalculation]],
    max_rows: int,
) -> DataFrame:
    """Add running totals to each query row, over the events at or before its timestamp.

    `calculations_by_keys` maps each tuple of key columns present in both DataFrames to the
    calculations to run per key. These must read columns that exist only in `events_df`.
    `max_rows` is an upper bound on the combined row count of both DataFrames.

    Queries and events are unioned into one timeline and scanned, so the cost grows with the sum of
    their row counts. A range join on `event_time_col <= query_time_col` would grow with the product.
    """
    timeline_df = (
        events_df.withColumns(
            {"_time": F.col(event_time_col), "_is_moment": F.lit(False)}
        ).unionByName(
            queries_df.withColumns(
                {"_time": F.col(query_time_col), "_is_moment": F.lit(True)}
            ),
            allowMissingColumns=True,
        )
        # An arbitrary tiebreaker lets the rows of a hot timestamp be split across tasks.
        .withColumn("_tie", F.monotonically_increasing_id())
    )
    for key_cols, calculations in calculations_by_keys.items():
        timeline_df = with_window_calculations(
            timeline_df,
            key_cols,
            ["_time", "_is_moment", "_tie"],
            calculations,
            max_rows,
        )
    added_cols = [
        name for calculations in calculations_by_keys.values() for name in calculations
    ]
    return timeline_df.where("_is_moment").select(*queries_df.columns, *added_cols)

"""Skew-tolerant window calculations over ordered groups of any size.

A window function sends each group to one task, which fails when one run or model holds a third
of a table. `with_window_calculations` splits such groups into segments and works in three steps:
it applies the window within each segment, aggregates each segment to one summary row, and uses
those summaries to compute the carry that each segment needs from the others. Groups of ordinary
size need only the first step.

    with_window_calculations(
        metrics, ["run_id"], ["snapshot_id"], {"best": running_max("f1_score")}
    )
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName, as_column
from runledger.operators.segments import (
    GROUP,
    IS_SPLIT,
    PLACE,
    SEGMENT,
    build_group_key,
    get_min_segment_rows,
    split_large_groups,
)
from runledger.operators.top import top_n_per_group
from runledger.sources.scratch import materialize

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowCalculation:
    """A window function and the logic to merge its results across consecutive segments."""

    # Applies the function over a row window.
    within: Callable[[WindowSpec], Column]
    # Aggregates one segment. If `tail` is set, only the segment's last `tail` rows are needed.
    summary: Callable[[], Column]
    # Computes a segment's carry from the summaries and a window over the group's segments.
    carry: Callable[[Column, WindowSpec], Column]
    # Computes the final result from the segment-local value, the carry and the row window.
    merge: Callable[[Column, Column, WindowSpec], Column]
    tail: int = 0


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _build_running_calculation(
    aggregate: Callable, combine: Callable, value: ColumnOrName, frame_end: int
) -> WindowCalculation:
    return WindowCalculation(
        within=lambda window: aggregate(value).over(
            window.rowsBetween(_START, frame_end)
        ),
        summary=lambda: aggregate(value),
        carry=lambda summary, segment_window: aggregate(summary).over(
            segment_window.rowsBetween(_START, -1)
        ),
        merge=lambda local, carried, window: combine(local, carried),
    )


def running_sum(value: ColumnOrName) -> WindowCalculation:
    """The cumulative sum up to and including the current row."""
    return _build_running_calculation(F.sum, _null_safe_add, value, 0)


def position() -> WindowCalculation:
    """The 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(value: ColumnOrName) -> WindowCalculation:
    """The maximum up to and including the current row."""
    return _build_running_calculation(F.max, F.greatest, value, 0)


def running_min(value: ColumnOrName) -> WindowCalculation:
    """The minimum up to and including the current row."""
    return _build_running_calculation(F.min, F.least, value, 0)


def earlier_max(value: ColumnOrName) -> WindowCalculation:
    """The maximum over all preceding rows, or null for the first row."""
    return _build_running_calculation(F.max, F.greatest, value, -1)


def group_sum(value: ColumnOrName) -> WindowCalculation:
    """The sum over the whole group."""
    return WindowCalculation(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summary=lambda: F.sum(value),
        carry=lambda summary, segment_window: F.sum(summary).over(
            segment_window.rowsBetween(_START, _END)
        ),
        merge=lambda local, carried, window: F.coalesce(carried, local),
    )


def _build_lookback_calculation(
    value: ColumnOrName, lookback: int, within: Callable, merge: Callable
) -> WindowCalculation:
    """Build a calculation that carries the `lookback` values before each segment, latest first."""

    def carry(summary: Column, segment_window: WindowSpec) -> Column:
        preceding = F.flatten(
            F.collect_list(summary).over(segment_window.rowsBetween(-lookback, -1))
        )
        return F.slice(F.sort_array(preceding, asc=False), 1, lookback)["value"]

    def summary() -> Column:
        return F.collect_list(F.struct(PLACE, as_column(value).alias("value")))

    return WindowCalculation(within, summary, carry, merge, tail=lookback)


def previous(value: ColumnOrName, offset: int = 1) -> WindowCalculation:
    """The value `offset` rows earlier (lag), or null if the group has no such row."""

    def merge(local: Column, carried: Column, window: WindowSpec) -> Column:
        return F.coalesce(local, F.get(carried, offset - F.row_number().over(window)))

    return _build_lookback_calculation(
        value, offset, lambda window: F.lag(value, offset).over(window), merge
    )


def moving_sum(value: ColumnOrName, window_size: int) -> WindowCalculation:
    """The sum over the current and `window_size` - 1 preceding rows. Values must not be null."""

    def within(window: WindowSpec) -> Column:
        return F.sum(value).over(window.rowsBetween(1 - window_size, 0))

    def merge(total: Column, carried: Column, window: WindowSpec) -> Column:
        missing_rows = window_size - F.row_number().over(window)
        for i in range(window_size - 1):
            total = total + F.coalesce(
                F.when(missing_rows > i, F.get(carried, i)), F.lit(0)
            )
        return total

    return _build_lookback_calculation(value, window_size, within, merge)


def following(value: ColumnOrName) -> WindowCalculation:
    """The value in the next row (lead), or null for the last row. Values must not be null."""
    return WindowCalculation(
        within=lambda window: F.lead(value).over(window),
        summary=lambda: F.min_by(value, PLACE),
        carry=lambda summary, segment_window: F.lead(summary).over(segment_window),
        merge=lambda local, carried, window: F.coalesce(local, carried),
    )


def previous_non_null(column: str) -> WindowCalculation:
    """The column's last non-null value before the current row."""

    def last_non_null(value: ColumnOrName, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(window.rowsBetween(_START, -1))

    return WindowCalculation(
        within=lambda window: last_non_null(column, window),
        summary=lambda: F.max_by(
            column, F.when(F.col(column).isNotNull(), F.col(PLACE))
        ),
        carry=last_non_null,
        merge=lambda local, carried, window: F.coalesce(local, carried),
    )


def next_non_null(column: str) -> WindowCalculation:
    """The column's first non-null value after the current row."""
    return WindowCalculation(
        # Use lead, because an unbounded-following frame would be re-evaluated for every row.
        within=lambda window: F.expr(f"lead({column}) IGNORE NULLS").over(window),
        summary=lambda: F.min_by(
            column, F.when(F.col(column).isNotNull(), F.col(PLACE))
        ),
        carry=lambda summary, segment_window: F.first(summary, True).over(
            segment_window.rowsBetween(1, _END)
        ),
        merge=lambda local, carried, window: F.coalesce(local, carried),
    )


def with_window_calculations(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    calculations: Mapping[str, WindowCalculation],
    max_rows: int | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Add a column per calculation, partitioned by `by` and sorted by `order_by` ascending.

    Rows that tie on `order_by` stay in one segment, so it should end with a unique tiebreaker.

    Detecting large groups reads `df` more than once, which is cheap for a stored table. If `df` is
    expensive to compute, pass an upper bound on its row count as `max_rows`. It is then computed
    only once, and materialized first if it could contain a large group.

    If `only`, a DataFrame of group keys, is given, all other groups and those with a null key are
    dropped before the window. The semi join uses the window's partition keys, so the rows are
    still shuffled only once.
    """
    segmented = None
    if max_rows is None or max_rows > get_min_segment_rows(df.sparkSession):
        df = df if max_rows is None else materialize(df)
        segmented = split_large_groups(df, by, order_by)
    if segmented is not None:
        windowed = _apply_segmented_windows(segmented, by, order_by, calculations, only)
        return windowed.select(*df.columns, *calculations)
    if only is not None:
        df = df.join(only, list(by), "left_semi").select(*df.columns)
    window = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumns({name: c.within(window) for name, c in calculations.items()})


def _apply_segmented_windows(
    segmented: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    calculations: Mapping[str, WindowCalculation],
    only: DataFrame | None,
) -> DataFrame:
    # Safe to broadcast: one row per segment, and the shuffle partition count bounds the segments.
    carries = _compute_segment_carries(segmented, calculations)
    if only is not None:
        carries = materialize(carries)
        split_segments = carries.select(
            *(F.col(GROUP)[key].alias(key) for key in by), SEGMENT
        )
        selected_segments = (
            only.select(*by)
            .join(F.broadcast(split_segments), list(by), "left")
            .fillna({SEGMENT: 0})
        )
        segmented = segmented.join(selected_segments, [*by, SEGMENT], "left_semi")
    window = Window.partitionBy(*by, SEGMENT).orderBy(*order_by)
    local_results = segmented.withColumns(
        {name: c.within(window) for name, c in calculations.items()}
    )
    dtypes = dict(local_results.dtypes)
    carried = F.col("_carried")

    def merge_carry(name: str) -> Column:
        merged = (
            calculations[name]
            .merge(F.col(name), carried[name], window)
            .cast(dtypes[name])
        )
        return F.when(carried.isNull(), F.col(name)).otherwise(merged)

    # Rebuild the group key so that its struct does not have to pass through the shuffle.
    keyed = local_results.withColumn(
        GROUP, F.when(F.col(IS_SPLIT), build_group_key(by))
    )
    joined = keyed.join(F.broadcast(carries), [GROUP, SEGMENT], "left")
    return joined.withColumns({name: merge_carry(name) for name in calculations})


def _compute_segment_carries(
    segmented: DataFrame, calculations: Mapping[str, WindowCalculation]
) -> DataFrame:
    """Return one row per segment of a split group, with a struct of every calculation's carry."""
    segment_key = [GROUP, SEGMENT]
    split_rows = segmented.where(IS_SPLIT)
    max_tail = max(c.tail for c in calculations.values())
    tail_rows = top_n_per_group(
        split_rows, segment_key, [F.desc(PLACE)], max_tail, "_from_end"
    )
    full_aggs = [
        c.summary().alias(name) for name, c in calculations.items() if not c.tail
    ]
    tail_aggs = [c.summary().alias(name) for name, c in calculations.items() if c.tail]
    summary_dfs = [
        df.groupBy(*segment_key).agg(*aggs)
        for df, aggs in ((split_rows, full_aggs), (tail_rows, tail_aggs))
        if aggs
    ]
    segment_window = Window.partitionBy(GROUP).orderBy(SEGMENT)
    carry_cols = [
        c.carry(F.col(name), segment_window).alias(name)
        for name, c in calculations.items()
    ]
    summaries = reduce(lambda left, right: left.join(right, segment_key), summary_dfs)
    return summaries.select(*segment_key, F.struct(*carry_cols).alias("_carried"))

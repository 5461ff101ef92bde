"""Sessionization: consecutive events share a session if they are at most a given gap apart.

Events are first pre-aggregated to one span per key and gap-sized time bucket, since events in
one bucket always share a session. The window that then merges adjacent spans sees at most one
row per time bucket, regardless of how many events a key has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.calendar import interval_literal, timestamp_literal


def aggregate_event_spans(
    events: DataFrame,
    by: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate events into spans from `first_at` to `last_at`, each within a single session."""
    since_origin = F.col(time_col) - timestamp_literal("0001-01-01")
    time_bucket = F.call_function("div", since_origin, interval_literal(gap)).alias(
        "_slot"
    )
    bounds = [F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at")]
    return events.groupBy(*by, time_bucket).agg(*bounds, *aggs).drop("_slot")


def merge_spans(
    spans: DataFrame, by: Sequence[str], gap: timedelta, aggs: Sequence[Column]
) -> DataFrame:
    """Merge spans that overlap or are at most `gap` apart into sessions, which are also spans."""
    window = Window.partitionBy(*by).orderBy("first_at", "last_at")
    max_prev_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("first_at") - max_prev_end > interval_literal(gap), F.lit(True)
    )
    bounds = [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*by, "_session")
        .agg(*bounds, *aggs)
        .drop("_session")
    )

"""Range partitioning of skewed groups into consecutive segments that each fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.columns import pushdown_barrier
from runledger.session import get_shuffle_partitions
from runledger.sources.scratch import materialize

GROUP = "_group"
PLACE = "_place"
SEGMENT = "_segment"
IS_SPLIT = "_is_split"

MIN_SEGMENT_ROWS_CONF = "spark.runledger.minSegmentRows"
DEFAULT_MIN_SEGMENT_ROWS = 250_000
SEGMENTS_PER_PARTITION = 4
SAMPLES_PER_SEGMENT = 20


def get_min_segment_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not worth splitting."""
    return int(spark.conf.get(MIN_SEGMENT_ROWS_CONF, str(DEFAULT_MIN_SEGMENT_ROWS)))


def build_group_key(by: Sequence[str]) -> Column:
    """Combine the grouping columns into a null-safe struct key. `by` may be empty."""
    return F.struct(F.lit(0), *by)


def split_large_groups(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Split large groups into segments numbered in `SEGMENT`, or return None if there are none.

    `IS_SPLIT` flags the rows of those groups. `GROUP` and `PLACE` hold `by` and `order_by` as
    structs. Sampling only picks the boundaries, so it affects task balance but never results.
    """
    spark, row_count = df.sparkSession, df.count()
    if row_count <= get_min_segment_rows(spark):
        return None
    max_segments = SEGMENTS_PER_PARTITION * get_shuffle_partitions(spark)
    segment_rows = max(get_min_segment_rows(spark), row_count // max_segments)
    keyed = df.withColumns({GROUP: build_group_key(by), PLACE: F.struct(*order_by)})

    boundaries = _compute_segment_boundaries(keyed, segment_rows)
    max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0]
    if max_boundaries is None:
        return None

    # Safe to broadcast: there are at most about `max_segments` boundaries for any table size.
    keyed = keyed.join(F.broadcast(boundaries), GROUP, "left")
    keyed = keyed.withColumns({IS_SPLIT: F.col("_cuts").isNotNull(), SEGMENT: F.lit(0)})
    # Binary search for the number of boundaries that precede the row.
    segment = F.col(SEGMENT)
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = segment + (1 << bit)
        is_past_boundary = F.try_element_at("_cuts", candidate) < F.col(PLACE)
        keyed = keyed.withColumn(
            SEGMENT, F.when(is_past_boundary, candidate).otherwise(segment)
        )
    return keyed.drop("_cuts").withColumn(SEGMENT, pushdown_barrier(segment))


def _compute_segment_boundaries(keyed: DataFrame, segment_rows: int) -> DataFrame:
    """Return each group's sorted segment boundaries, about `segment_rows` rows apart.

    The result is materialized so that every consumer sees the same sampled boundaries.
    """
    stride = min(SAMPLES_PER_SEGMENT, segment_rows)
    sample = keyed.select(GROUP, PLACE).sample(stride / segment_rows, seed=0)
    row_number = F.row_number().over(Window.partitionBy(GROUP).orderBy(PLACE))
    boundaries = sample.withColumn("_number", row_number).where(
        F.col("_number") % stride == 0
    )
    return materialize(
        boundaries.groupBy(GROUP).agg(F.sort_array(F.collect_set(PLACE)).alias("_cuts"))
    )

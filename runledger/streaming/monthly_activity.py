"""Incrementally update the monthly activity report as runs arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import month_label
from runledger.functions.decimals import percentage
from runledger.schema import TRAINING_RUN
from runledger.sources.location import AnyPath
from runledger.sources.scratch import resolve_output_folder
from runledger.streaming.runner import read_stream
from runledger.streaming.sinks import DerivedView, upsert_streaming_aggregate

_COUNT_KEY_COLUMNS = ["year_month", "column", "value"]


def count_monthly_runs(runs: DataFrame) -> DataFrame:
    """Count each month's runs separately by status, by user and by model.

    Streaming queries do not support distinct aggregations. One row per value keeps distinct counts
    exact and distributes a month's state across the cluster instead of holding it in a single set.
    """
    runs_with_month = runs.withColumn("year_month", month_label("start_time"))
    unpivoted_df = runs_with_month.unpivot(
        "year_month", ["status", "user_id", "model_id"], "column", "value"
    )
    return unpivoted_df.where("value IS NOT NULL").groupBy(*_COUNT_KEY_COLUMNS).count()


def report_from_tallies(tallies: DataFrame) -> DataFrame:
    """Build the monthly activity report from the per-value run counts."""
    dimension = F.col("column")

    def count_runs(condition: Column) -> Column:
        return F.sum(
            F.when((dimension == "status") & condition, F.col("count")).otherwise(0)
        )

    total = count_runs(F.lit(True))
    completed = count_runs(F.col("value") == "Completed")
    return tallies.groupBy("year_month").agg(
        total.alias("total_runs"),
        completed.alias("completed"),
        count_runs(F.col("value") == "Failed").alias("failed"),
        count_runs(F.col("value") == "Cancelled").alias("cancelled"),
        percentage(completed, total).alias("success_rate_pct"),
        F.count_if(dimension == "user_id").alias("active_users"),
        F.count_if(dimension == "model_id").alias("models_trained"),
    )


def stream_monthly_activity_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Maintain the monthly activity report; late-arriving runs count toward their start month."""
    run_counts = count_monthly_runs(read_stream(spark, registry_dir, TRAINING_RUN))
    output = resolve_output_folder(spark, output_dir) / "stream_monthly_activity"
    return upsert_streaming_aggregate(
        run_counts,
        _COUNT_KEY_COLUMNS,
        output,
        DerivedView(["year_month"], report_from_tallies),
    )

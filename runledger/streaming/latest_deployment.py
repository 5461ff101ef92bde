"""Track the latest deployment of each model in each environment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.calendar import timestamp_literal
from runledger.schema import DEPLOYMENT
from runledger.sources.location import AnyPath
from runledger.sources.scratch import resolve_output_folder
from runledger.streaming.runner import read_stream
from runledger.streaming.sinks import upsert_streaming_aggregate

_KEY_COLUMNS = ["model_id", "environment"]


def get_latest_per_environment(deployments: DataFrame) -> DataFrame:
    """Return the latest deployment and the deployment count per model and environment.

    Ties are broken by the lowest deployment ID.
    """
    sort_key = F.struct(
        timestamp_literal("1970-01-01") - F.col("deployed_at"), "deployment_id"
    )
    details = F.struct("deployment_id", "version_number", "status", "deployed_at")
    return (
        deployments.groupBy(*_KEY_COLUMNS)
        .agg(
            F.min_by(details, sort_key).alias("latest"), F.count("*").alias("rollouts")
        )
        .select(*_KEY_COLUMNS, "latest.*", "rollouts")
    )


def stream_latest_deployment_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Maintain the latest deployment per model and environment, regardless of arrival order."""
    latest_df = get_latest_per_environment(read_stream(spark, registry_dir, DEPLOYMENT))
    output = resolve_output_folder(spark, output_dir) / "stream_latest_deployment"
    return upsert_streaming_aggregate(latest_df, _KEY_COLUMNS, output)

"""Build the SCD Type 2 history of each model version's lifecycle stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.scan import (
    following,
    position,
    previous,
    with_window_calculations,
)
from runledger.schema import VERSION_KEY, VERSION_STAGES
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import resolve_output_folder
from runledger.sources.versioned import replace_table
from runledger.sources.write_feed import given, readable_writes


def version_stage_history(registry: Registry) -> DataFrame:
    """Return one row per version and stage period; the current period has a null `valid_to`.

    The stored stage starts the first period, and each update to a different valid stage starts
    the next. Updates are applied in write_id order, so a period may have zero or negative length.
    """
    versions_df = registry.model_version
    initial_stages_df = versions_df.selectExpr(
        *VERSION_KEY, "status", "created_at AS valid_from"
    )
    payload_exprs = (
        f"{given(column)} AS {column}" for column in (*VERSION_KEY, "status")
    )
    updates_df = (
        readable_writes(registry.registry_write, ["update"], ["model_version"])
        .selectExpr(*payload_exprs, "sent_at AS valid_from", "write_id")
        .where(F.col("status").isin(*VERSION_STAGES))
        .distinct()
        .join(versions_df, list(VERSION_KEY), "left_semi")
    )
    # The initial stage has a null write_id, which sorts first.
    events_df = initial_stages_df.unionByName(updates_df, allowMissingColumns=True)
    max_rows = registry.row_count("model_version", "registry_write")
    events_df = with_window_calculations(
        events_df, VERSION_KEY, ["write_id"], {"before": previous("status")}, max_rows
    )
    changes_df = events_df.where("status IS DISTINCT FROM before")
    period_columns = {"period_no": position(), "valid_to": following("valid_from")}
    periods_df = with_window_calculations(
        changes_df, VERSION_KEY, ["write_id"], period_columns, max_rows
    )
    return periods_df.select(
        *VERSION_KEY, "period_no", "status", "valid_from", "valid_to"
    )


def version_stage_history_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Publish the stage history of every model version, overwriting any previous output."""
    history_df = version_stage_history(load_registry(spark, registry_dir))
    return replace_table(
        resolve_output_folder(spark, output_dir) / "version_stage_history", history_df
    )

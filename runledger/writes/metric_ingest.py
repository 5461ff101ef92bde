"""Ingest raw metric inserts as typed snapshots, quarantining invalid rows individually."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.integrity.row_checks import failures
from runledger.operators.joins import lookup
from runledger.schema import EVALUATION_METRIC, SNAPSHOT_KEY
from runledger.sources.location import AnyPath, Location
from runledger.sources.publish import publish_once
from runledger.sources.registry import (
    Registry,
    fingerprint,
    load_registry,
    get_table_location,
    write_tables,
)
from runledger.sources.scratch import materialize, resolve_output_folder
from runledger.sources.write_feed import (
    given,
    is_malformed,
    readable_writes,
    select_writes,
    typed_columns,
    with_fields,
)
from runledger.writes.defaults import with_defaults

_METRIC_COLUMNS = EVALUATION_METRIC.columns


def _prevalidate_metric_inserts(feed_df: DataFrame) -> DataFrame:
    """Deduplicate and cast metric inserts, recording the first row-level error in `fault`."""
    inserts_df = with_fields(
        select_writes(feed_df, ["insert"], [EVALUATION_METRIC.name]).distinct()
    )
    error_sql = f"""CASE
        WHEN fields IS NULL THEN 'unreadable'
        WHEN {" OR ".join(map(is_malformed, _METRIC_COLUMNS))} THEN 'bad_type'
        WHEN {" OR ".join(f"{column} IS NULL" for column in _METRIC_COLUMNS)} THEN 'missing_value'
        WHEN {" OR ".join(failures(EVALUATION_METRIC.ranges).values())} THEN 'out_of_range'
    END AS fault"""
    typed_df = with_defaults(inserts_df).withColumns(typed_columns(EVALUATION_METRIC))
    return typed_df.selectExpr("write_id", "payload", *_METRIC_COLUMNS, error_sql)


def validate_metric_inserts(registry: Registry) -> DataFrame:
    """Return each metric insert with its `outcome`, `payload` and, if accepted, typed values.

    A run is known if it already exists or appears in any parseable run insert. When several valid
    inserts share a key, the one with the lowest write_id is accepted.
    """
    feed_df = registry.registry_write
    key_columns = list(SNAPSHOT_KEY)
    prevalidated_df = materialize(_prevalidate_metric_inserts(feed_df))
    valid_df = prevalidated_df.where("fault IS NULL")

    # Filter the large existing tables by the inserts, so they are scanned but not shuffled
    # as long as the inserts are few.
    new_runs_df = readable_writes(feed_df, ["insert"], ["training_run"]).selectExpr(
        given("run_id")
    )
    all_runs_df = registry.training_run.select("run_id").union(new_runs_df)
    known_runs_df = lookup(
        all_runs_df, valid_df.select("run_id").distinct(), ["run_id"]
    ).distinct()
    first_writes_df = materialize(
        valid_df.groupBy(*key_columns).agg(F.min("write_id").alias("first_write"))
    )
    existing_keys_df = registry.evaluation_metric.select(*key_columns).join(
        first_writes_df, key_columns, "left_semi"
    )

    inserts_df = lookup(
        prevalidated_df,
        known_runs_df.withColumn("is_known", F.lit(True)),
        ["run_id"],
        "left",
    )
    key_status_df = first_writes_df.join(
        existing_keys_df.withColumn("is_stored", F.lit(True)), key_columns, "left"
    )
    outcome_sql = """coalesce(fault, CASE
        WHEN is_known IS NULL THEN 'unknown_run'
        WHEN is_stored OR write_id > first_write THEN 'duplicate_key'
        ELSE 'accepted' END)"""
    value_exprs = (
        f"if(outcome = 'accepted', {column}, NULL) AS {column}"
        for column in _METRIC_COLUMNS
    )
    outcomes_df = lookup(inserts_df, key_status_df, key_columns, "left").withColumn(
        "outcome", F.expr(outcome_sql)
    )
    return outcomes_df.selectExpr("write_id", "outcome", *value_exprs, "payload")


def write_metric_ingest(registry: Registry, folder: Location) -> None:
    """Write `outcomes`, `quarantine`, and `evaluation_metric` with the accepted rows appended."""
    outcomes_df = get_table_location(folder, "outcomes").write_parquet(
        validate_metric_inserts(registry)
    )
    accepted_df = outcomes_df.where("outcome = 'accepted'").select(*_METRIC_COLUMNS)
    rejected_df = outcomes_df.where("outcome <> 'accepted'").select(
        "write_id", "outcome", "payload"
    )
    snapshots_df = registry.evaluation_metric.unionByName(accepted_df)
    write_tables(
        folder, {EVALUATION_METRIC.name: snapshots_df, "quarantine": rejected_df}
    )


def metric_ingest_quarantine_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Append valid metric inserts to a copy of the snapshot table, and quarantine the rest."""
    published_dir = publish_once(
        resolve_output_folder(spark, output_dir) / "metric_ingest",
        fingerprint(spark, registry_dir, with_feed=True),
        lambda folder: write_metric_ingest(load_registry(spark, registry_dir), folder),
    )
    return get_table_location(published_dir, "outcomes").read_parquet().drop("payload")

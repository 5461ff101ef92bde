"""Merge inserts, partial updates and deletes into the run table.

Writes take effect in write_id order, but they need not be replayed. Whether a run exists depends
only on its last insert or delete, and each column only on the last update after that. Both are
max aggregates, so they support partial aggregation and are unaffected by duplicate or
out-of-order delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.integrity.row_checks import failures, build_enum_checks
from runledger.schema import TRAINING_RUN
from runledger.sources.location import AnyPath
from runledger.sources.registry import load_registry
from runledger.sources.scratch import ScratchScope, materialize, resolve_output_folder
from runledger.sources.versioned import replace_table
from runledger.sources.write_feed import (
    given,
    is_malformed,
    is_named,
    typed_columns,
    with_fields,
)

_VALUE_COLUMNS = [column for column in TRAINING_RUN.columns if column != "run_id"]


def validate_run_writes(feed_df: DataFrame) -> DataFrame:
    """Cast, validate and materialize the writes to training_run.

    `named` lists the columns present in each payload. Invalid writes get a `skip_reason`, and
    only they retain their payload.
    """
    fields = TRAINING_RUN.fields
    required_fields = [field for field in fields if not field.nullable]
    null_conditions = (
        f"({is_named(f.name)} AND {given(f.name)} IS NULL)" for f in required_fields
    )
    missing_condition = " OR ".join(
        f"NOT {is_named(f.name)}" for f in required_fields if f.default is None
    )
    skip_conditions = {
        "unknown_kind": "write_kind NOT IN ('insert', 'update', 'delete')",
        "unreadable": "fields IS NULL",
        "no_run_id": f"{given('run_id')} IS NULL",
        "bad_type": " OR ".join(is_malformed(field.name) for field in fields),
        "unlisted_value": " OR ".join(failures(build_enum_checks(fields)).values()),
        "null_value": " OR ".join(null_conditions),
        "omitted_value": f"write_kind = 'insert' AND ({missing_condition})",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in skip_conditions.items()
    )
    writes_df = with_fields(feed_df.where(F.col("table_name") == TRAINING_RUN.name))
    typed_df = writes_df.withColumns(typed_columns(TRAINING_RUN))
    skip_reason = F.expr(f"CASE {when_clauses} END")
    validated_df = typed_df.withColumns(
        {"named": F.map_keys("fields"), "skip_reason": skip_reason}
    )
    skipped_payload = F.expr("if(skip_reason IS NULL, NULL, payload)")
    return materialize(
        validated_df.drop("fields").withColumn("payload", skipped_payload)
    )


def _compute_net_changes(writes_df: DataFrame) -> DataFrame:
    """Return each run's latest insert or delete as `reset`, and its latest update per column."""
    valid_df = writes_df.where("skip_reason IS NULL")
    with_defaults_df = valid_df.withColumn(
        "created_at", F.coalesce("created_at", "received_at")
    )
    reset_struct = f"struct(write_id, write_kind, {', '.join(_VALUE_COLUMNS)})"
    latest_update_exprs = (
        f"max(struct(write_id, {column} AS value))"
        f" FILTER (WHERE write_kind = 'update' AND array_contains(named, '{column}'))"
        f" AS new_{column}"
        for column in _VALUE_COLUMNS
    )
    aggregates = [
        f"max({reset_struct}) FILTER (WHERE write_kind <> 'update') AS reset",
        *latest_update_exprs,
    ]
    return with_defaults_df.groupBy("run_id").agg(*map(F.expr, aggregates))


def merge_runs(runs_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Merge validated writes into the runs, without foreign key checks or cascading deletes.

    An insert upserts a run, an update sets the specified columns if the run exists at that
    point, and a delete removes it. The merge is idempotent.
    """
    changes_df = _compute_net_changes(writes_df)
    retained_df = runs_df.join(changes_df, "run_id", "left").where("reset IS NULL")
    inserted_df = changes_df.where("reset.write_kind = 'insert'").select(
        "*", *(f"reset.{column}" for column in _VALUE_COLUMNS)
    )
    update_exprs = (
        f"if(new_{c} IS NULL OR new_{c}.write_id < reset.write_id, {c}, new_{c}.value) AS {c}"
        for c in _VALUE_COLUMNS
    )
    return retained_df.unionByName(inserted_df).selectExpr("run_id", *update_exprs)


def training_run_merge_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Publish the run table with its pending writes merged in, and quarantine skipped writes."""
    registry = load_registry(spark, registry_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    with ScratchScope():
        writes_df = validate_run_writes(registry.registry_write)
        skipped_df = writes_df.where("skip_reason IS NOT NULL")
        quarantine_df = skipped_df.select(
            *registry.registry_write.columns, "skip_reason"
        ).distinct()
        replace_table(output_folder / "skipped_run_writes", quarantine_df)
        return replace_table(
            output_folder / "training_run", merge_runs(registry.training_run, writes_df)
        )

"""Append batches of inserts, accepting a batch only if all of its rows pass validation.

A batch is the set of inserts that share a batch_id and a table. The output folder contains the
nine target tables with the accepted batches appended, `batches.parquet` with each batch's result,
and `quarantine.parquet` with every row of the rejected batches and the rules that it violates.
"""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.integrity.foreign_keys import address, parent_address, stored_addresses
from runledger.integrity.row_checks import (
    failures,
    build_enum_checks,
    matching_condition_names,
)
from runledger.operators.joins import lookup, union_all
from runledger.schema import TARGET_TABLES, TEXT_LIST, Table
from runledger.sources.location import AnyPath, Location
from runledger.sources.normalized import CATALOG_TABLES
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
    as_inserts,
    given,
    is_malformed,
    select_writes,
    typed_columns,
    with_fields,
)
from runledger.writes.catalog_append import catalog_append
from runledger.writes.defaults import with_defaults

_BATCH_KEY_COLUMNS = ["batch_id", "table_name"]
_WRITE_KEY_COLUMNS = ["write_id", *_BATCH_KEY_COLUMNS]
_VIOLATION_COLUMNS = [*_WRITE_KEY_COLUMNS, "rule"]


def get_pending_inserts(feed_df: DataFrame) -> DataFrame:
    """Deduplicate the inserts to the target tables, apply defaults and materialize the result."""
    inserts_df = with_fields(
        select_writes(feed_df, ["insert"], TARGET_TABLES).distinct()
    )
    return materialize(
        with_defaults(inserts_df).select(*_WRITE_KEY_COLUMNS, "payload", "fields"),
        "table_name",
    )


def _cast_inserts(inserts_df: DataFrame, table: Table) -> DataFrame:
    return inserts_df.where(F.col("table_name") == table.name).withColumns(
        typed_columns(table)
    )


def _check_row_constraints(table: Table) -> Column:
    """Return an array column of the row-level rules that a typed insert violates."""
    fields = table.writable_fields
    checks_by_kind = {
        "type": {field.name: is_malformed(field.name) for field in fields},
        "not_null": {
            f.name: f"{given(f.name)} IS NULL" for f in fields if not f.nullable
        },
        "enum": failures(build_enum_checks(fields)),
        "range": failures(table.ranges),
        "row_rule": failures(table.row_rules),
    }
    rules = {
        f"{kind}:{name}": condition
        for kind in checks_by_kind
        for name, condition in checks_by_kind[kind].items()
    }
    return F.when(F.col("fields").isNull(), F.lit(["payload"])).otherwise(
        matching_condition_names(rules)
    )


def _unique_key_sql(table: Table, column: str) -> str:
    return address(f"'{table.name}.{column}'", [column])


def _build_constraint_checks(inserts_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per insert and `rule` that is either violated or needs a key lookup.

    `needs` is 'free' if the encoded key in `address` must be unused (primary key or unique
    constraint), 'held' if it must exist (foreign key), and null for a row-level violation.
    """
    key_constraints = [
        ("key", "free", address(f"'{table.name}'", table.key)),
        *(
            (f"unique:{c}", "free", _unique_key_sql(table, c))
            for c in table.unique_columns
        ),
        *(
            (f"orphan:{fk.name}", "held", parent_address(fk))
            for fk in table.foreign_keys
        ),
    ]
    key_checks_sql = ", ".join(
        f"('{rule}', '{requirement}', {key_sql})"
        for rule, requirement, key_sql in key_constraints
    )
    violations_sql = (
        "transform(faults, fault -> (fault AS col1, NULL AS col2, NULL AS col3))"
    )
    return (
        _cast_inserts(inserts_df, table)
        .withColumn("faults", _check_row_constraints(table))
        .selectExpr(
            *_WRITE_KEY_COLUMNS,
            f"inline(array({key_checks_sql}) || {violations_sql}) AS (rule, needs, address)",
        )
        .where("needs IS NULL OR address IS NOT NULL")
    )


def _get_existing_keys(registry: Registry) -> DataFrame:
    tables = TARGET_TABLES.values()
    parents = {
        name for table in tables for fk in table.foreign_keys for name in fk.parents
    }
    unique_key_dfs = (
        registry.table(table.name).selectExpr(
            f"{_unique_key_sql(table, column)} AS address"
        )
        for table in tables
        for column in table.unique_columns
    )
    return union_all(
        [stored_addresses(registry, parents | set(TARGET_TABLES)), *unique_key_dfs]
    )


def _resolve_constraint_checks(checks_df: DataFrame, registry: Registry) -> DataFrame:
    """Return the checks that fail, or that will fail if their `parent_batch` is rejected.

    Only the first insert with a given key can be accepted, so a foreign key that the existing
    tables do not satisfy depends on exactly one other batch.
    """
    lookup_keys_df = materialize(checks_df.select("address").distinct())
    existing_keys_df = _get_existing_keys(registry).join(lookup_keys_df, "address")
    inserted_keys_df = checks_df.where("needs = 'free'").select(
        "address", "write_id", "batch_id"
    )
    key_status_df = (
        inserted_keys_df.unionByName(existing_keys_df, allowMissingColumns=True)
        .groupBy("address")
        .agg(
            F.bool_or(F.col("write_id").isNull()).alias("is_stored"),
            F.min("write_id").alias("first_write"),
            F.min_by("batch_id", "write_id").alias("first_batch"),
        )
    )
    is_satisfied = """CASE needs
        WHEN 'free' THEN NOT is_stored AND write_id = first_write
        WHEN 'held' THEN is_stored END"""
    parent_table_sql = "substring_index(address, '|', -1)"
    # A foreign key may not reference a pending row in the same table.
    is_deferrable = f"needs = 'held' AND {parent_table_sql} <> table_name"
    return (
        lookup(checks_df, key_status_df, ["address"], "left")
        .where(f"({is_satisfied}) IS NOT TRUE")
        .selectExpr(
            *_VIOLATION_COLUMNS,
            f"{parent_table_sql} AS parent_table",
            f"if({is_deferrable}, first_batch, NULL) AS parent_batch",
        )
    )


@cache
def _get_dependency_depth(name: str) -> int:
    """Return the length of the longest foreign key chain from a table to other target tables."""
    parents = {
        parent for fk in TARGET_TABLES[name].foreign_keys for parent in fk.parents
    }
    return max(
        (1 + _get_dependency_depth(p) for p in (parents & set(TARGET_TABLES)) - {name}),
        default=0,
    )


def find_violations(inserts_df: DataFrame, registry: Registry) -> DataFrame:
    """Return a materialized DataFrame with one row per pending insert and violated rule."""
    checks_df = materialize(
        union_all(
            _build_constraint_checks(inserts_df, t) for t in TARGET_TABLES.values()
        )
    )
    unsatisfied_df = materialize(_resolve_constraint_checks(checks_df, registry))
    direct_violations_df = unsatisfied_df.where("parent_batch IS NULL").select(
        *_VIOLATION_COLUMNS
    )
    violations_df = direct_violations_df
    # Cascade batch rejections to child tables, one dependency level per iteration.
    for _ in range(max(map(_get_dependency_depth, TARGET_TABLES))):
        rejected_batches_df = violations_df.selectExpr(
            "table_name AS parent_table", "batch_id AS parent_batch"
        )
        orphaned_df = lookup(
            unsatisfied_df,
            rejected_batches_df.distinct(),
            rejected_batches_df.columns,
            "left_semi",
        )
        violations_df = direct_violations_df.unionByName(
            orphaned_df.select(*_VIOLATION_COLUMNS)
        )
    return materialize(violations_df)


def validated_append(registry: Registry) -> dict[str, DataFrame]:
    """Return the target tables with accepted batches appended, plus `batches` and `quarantine`.

    Existing rows are not revalidated. A foreign key may reference an existing row or a row in an
    accepted batch of another table, regardless of batch order.
    """
    inserts_df = get_pending_inserts(registry.registry_write)
    violations_df = find_violations(inserts_df, registry)
    violated_rules_df = violations_df.groupBy("write_id").agg(
        F.sort_array(F.collect_set("rule")).alias("rules")
    )
    validated_df = inserts_df.join(violated_rules_df, "write_id", "left")
    rejected_batches_df = materialize(
        violations_df.select(*_BATCH_KEY_COLUMNS).distinct()
    )
    accepted_df = inserts_df.join(rejected_batches_df, _BATCH_KEY_COLUMNS, "left_anti")

    def append_accepted_rows(table: Table) -> DataFrame:
        empty_arrays = {
            field.name: F.array() for field in table.fields if field.type == TEXT_LIST
        }
        new_rows_df = (
            _cast_inserts(accepted_df, table)
            .withColumns(empty_arrays)
            .select(*table.columns)
        )
        return registry.table(table.name).unionByName(new_rows_df)

    return {
        **{name: append_accepted_rows(table) for name, table in TARGET_TABLES.items()},
        "batches": validated_df.groupBy(*_BATCH_KEY_COLUMNS).agg(
            F.count("*").alias("row_count"),
            F.count("rules").alias("bad_rows"),
            (F.count("rules") == 0).alias("accepted"),
        ),
        "quarantine": validated_df.join(
            rejected_batches_df, _BATCH_KEY_COLUMNS, "left_semi"
        ).select(
            *_WRITE_KEY_COLUMNS,
            "payload",
            F.coalesce("rules", F.array()).alias("broken_rules"),
        ),
    }


def append_batch(
    registry: Registry, table_name: str, df: DataFrame, now: datetime
) -> tuple[Registry, DataFrame]:
    """Append a DataFrame to any of the 15 tables if all of its rows pass validation.

    Columns missing from `df` take their defaults, with `now` as the current time. Returns the
    updated registry and the rejected rows.
    """
    if table_name in CATALOG_TABLES:
        staged_registry = registry.replacing(
            {"catalog_write": as_inserts(df, table_name, now)}
        )
        results = catalog_append(staged_registry)
        return (
            registry.replacing_normalized({table_name: results[table_name]}),
            results["quarantine"],
        )
    if table_name not in TARGET_TABLES:
        raise ValueError(
            f"a registry has no table named {table_name!r} that takes inserts"
        )
    results = validated_append(
        registry.replacing({"registry_write": as_inserts(df, table_name, now)})
    )
    return registry.replacing({table_name: results[table_name]}), results["quarantine"]


def validated_append_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Append each batch of inserts whose rows all pass validation, and quarantine the rest."""

    def write(folder: Location) -> None:
        write_tables(folder, validated_append(load_registry(spark, registry_dir)))

    target = resolve_output_folder(spark, output_dir) / "validated_append"
    publish_once(target, fingerprint(spark, registry_dir, with_feed=True), write)
    return get_table_location(target, "batches").read_parquet()

"""Validate write requests that have not been applied yet.

Redelivered writes are deduplicated in the results rather than in the feed, so only the few
violations are shuffled and never the payloads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import pushdown_barrier
from runledger.functions.text_forms import parse_value_sql
from runledger.integrity.foreign_keys import address, stored_addresses
from runledger.operators.joins import split_by_bloom_filter, union_all
from runledger.schema import BIGINT, TARGET_TABLES, Table
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import materialize
from runledger.sources.write_feed import given, readable_writes, with_fields

_INSERT_UPDATE_OPS = ("insert", "update")

# The Bloom filter uses 16 bits per pending key, for a false positive rate of about 1%.
# Its size is capped at 8 MB, the limit that Spark applies to its own runtime filters.
_KEYS_PER_WORD = 4
_MOST_WORDS = 1 << 20


def _build_type_check() -> tuple[Column, Column]:
    """Build expressions for the type index (`form`) of field `name` and whether `text` fails to parse.

    Columns of the same type share one check, so the plan has only one branch per distinct type.
    """
    column_types = {
        f"{table.name}.{field.name}": field.type
        for table in TARGET_TABLES.values()
        for field in table.writable_fields
    }
    distinct_types = list(dict.fromkeys(column_types.values()))
    map_entries = ", ".join(
        f"'{column}', {distinct_types.index(column_types[column])}"
        for column in column_types
    )
    cases = (
        f"WHEN {i} THEN {parse_value_sql('text', value_type)} IS NULL"
        for i, value_type in enumerate(distinct_types)
    )
    return (
        F.expr(f"map({map_entries})[table_name || '.' || name]"),
        F.expr(f"text IS NOT NULL AND CASE form {' '.join(cases)} END"),
    )


def check_types(feed_df: DataFrame) -> DataFrame:
    """Return one row per insert or update and column whose value does not parse as the column's type.

    A write to an unknown table reports only the rule 'table_name', and an unparseable write only
    'payload'. Nulls and unknown column names pass.
    """
    type_index, is_malformed = _build_type_check()
    write_error = F.when(~F.col("table_name").isin(*TARGET_TABLES), "table_name").when(
        F.col("fields").isNull(), "payload"
    )
    rule = F.coalesce("write_fault", F.when(is_malformed, F.col("name")))
    return (
        with_fields(feed_df.where(F.col("write_kind").isin(*_INSERT_UPDATE_OPS)))
        .withColumn("write_fault", write_error)
        .select("*", F.explode_outer("fields").alias("name", "text"))
        .withColumn("form", pushdown_barrier(type_index))
        .select("table_name", pushdown_barrier(rule).alias("rule"), "write_id")
        .where("rule IS NOT NULL")
        .distinct()
    )


def check_not_null(feed_df: DataFrame) -> DataFrame:
    """Return one row per parseable insert or update and required column that has no value.

    The reason is 'null' for an explicit null, which is never replaced by a default. It is 'omitted'
    if an insert omits a column without a default, or an update omits part of the key.
    """

    def build_required_columns_case(table: Table) -> str:
        entries = (
            f"('{field.name}', {field.default is None}, {field.name in table.key})"
            for field in table.writable_fields
            if not field.nullable
        )
        return f"WHEN '{table.name}' THEN array({', '.join(entries)})"

    cases = " ".join(map(build_required_columns_case, TARGET_TABLES.values()))
    required_columns_df = readable_writes(
        feed_df, _INSERT_UPDATE_OPS, TARGET_TABLES
    ).selectExpr(
        "*",
        f"inline(CASE table_name {cases} END) AS (rule, insert_needs, update_needs)",
    )
    is_present = "map_contains_key(fields, rule)"
    is_required = "if(write_kind = 'insert', insert_needs, update_needs)"
    reason = f"if({is_present}, 'null', 'omitted') AS reason"
    return (
        required_columns_df.where(
            f"fields[rule] IS NULL AND ({is_present} OR {is_required})"
        )
        .selectExpr("table_name", "rule", "write_id", reason)
        .distinct()
    )


def check_primary_keys(registry: Registry) -> DataFrame:
    """Return one row per inserted primary key that is used by several inserts or is already stored.

    String keys are compared exactly, even if malformed. Numeric keys are compared by value.
    """

    def build_key_case(table: Table) -> str:
        column_types = {field.name: field.type for field in table.fields}
        key_parts = [
            (
                parse_value_sql(given(name), BIGINT)
                if column_types[name] == BIGINT
                else given(name)
            )
            for name in table.key
        ]
        row_key = f"concat_ws('|', {', '.join(key_parts)}) AS row_key"
        return f"WHEN '{table.name}' THEN ({row_key}, {address('table_name', key_parts)} AS address)"

    cases = " ".join(map(build_key_case, TARGET_TABLES.values()))
    insert_keys_df = materialize(
        readable_writes(registry.registry_write, ["insert"], TARGET_TABLES)
        .selectExpr(
            "table_name", "write_id", f"inline(array(CASE table_name {cases} END))"
        )
        .where("address IS NOT NULL")
    )
    insert_keys_df, stored_keys_df = _filter_key_conflict_candidates(
        insert_keys_df, stored_addresses(registry, TARGET_TABLES)
    )
    return (
        insert_keys_df.groupBy("table_name", "row_key", "address")
        .agg(
            F.count_distinct("write_id").alias("inserts"),
            F.min("write_id").alias("first_write_id"),
        )
        .join(stored_keys_df.withColumn("stored", F.lit(True)), "address", "left")
        .where("stored OR inserts > 1")
        .fillna(False, ["stored"])
        .select("table_name", "row_key", "stored", "inserts", "first_write_id")
    )


def _filter_key_conflict_candidates(
    insert_keys_df: DataFrame, stored_keys_df: DataFrame
) -> list[DataFrame]:
    """Prefilter both DataFrames, dropping most rows whose `address` cannot be part of a key conflict.

    Only hashes are shuffled. False positives are possible, so the remaining rows must still be
    compared exactly.
    """
    num_words = min(insert_keys_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    stored_candidates_df, _ = split_by_bloom_filter(
        stored_keys_df, insert_keys_df.select("address"), "address", words=num_words
    )
    dfs = [insert_keys_df, materialize(stored_candidates_df)]
    hashes_df = union_all(df.select(F.xxhash64("address").alias("hash")) for df in dfs)
    duplicate_hashes_df = (
        hashes_df.groupBy("hash").count().where("count > 1").select("hash")
    )
    return [
        split_by_bloom_filter(
            df, duplicate_hashes_df, "xxhash64(address)", words=num_words
        )[0]
        for df in dfs
    ]


def check_types_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find malformed IDs, numbers, booleans and timestamps, and overlong strings, in pending writes."""
    return check_types(load_registry(spark, registry_dir).registry_write)


def check_not_null_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find pending writes that would leave a required or key column without a value."""
    return check_not_null(load_registry(spark, registry_dir).registry_write)


def check_primary_keys_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Find primary keys in pending inserts that conflict with other inserts or with stored rows."""
    return check_primary_keys(load_registry(spark, registry_dir))

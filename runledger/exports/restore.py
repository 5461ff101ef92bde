"""Restore the 15 tables from a dump with no enforced constraints and check referential integrity."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import sql_string, to_sql_literals
from runledger.integrity.foreign_keys import TARGET, pointers
from runledger.operators.joins import selective_lookup
from runledger.schema import ForeignKey, Table
from runledger.sources.location import AnyPath, Location
from runledger.sources.normalized import NORMALIZED_LAYOUT, NORMALIZED_SCHEMAS
from runledger.sources.publish import publish_once
from runledger.sources.registry import (
    Registry,
    fingerprint,
    load_registry,
    read_table,
    get_table_location,
    write_tables,
)
from runledger.sources.scratch import materialize, resolve_output_folder
from runledger.sources.transfer import write_normalized_tables

# Tables read from `dump_<name>`, because the stored layout cannot represent all of their rows.
DUMPED_TABLES = ("dataset", "dataset_version", "files")

_FOREIGN_KEYS = [
    (table.name, key.name, *key.parents)
    for table in NORMALIZED_LAYOUT.tables.values()
    for key in table.foreign_keys
]
_FOREIGN_KEY_ID_COLUMNS = ["table_name", "rule", "parent"]
_FOREIGN_KEYS_BY_PARENT = {
    parent: [child_fk for *child_fk, fk_parent in _FOREIGN_KEYS if fk_parent == parent]
    for parent in sorted(NORMALIZED_LAYOUT.parents)
}
_KEY_COLUMNS = ["first_part", "second_part"]
_IS_NULL_KEY = "(first_part IS NULL OR second_part IS NULL)"
_IS_ORPHAN = f"(parents = 0 AND NOT {_IS_NULL_KEY})"


def check_referential_integrity(registry: Registry) -> dict[str, DataFrame]:
    """Return `references`, with row counts for each of the 19 foreign keys, and their `orphans`.

    Duplicate rows are all counted, but duplicate parents never inflate the child counts. Each
    orphan includes the violated foreign key and the full row as JSON. Each table's keys are scanned
    once, and only tables with orphans are scanned again to fetch those rows.
    """
    count_exprs = {
        "child_rows": "children",
        "parent_rows": "parents",
        "null_rows": f"if({_IS_NULL_KEY}, children, 0)",
        "orphan_rows": f"if({_IS_ORPHAN}, children, 0)",
        "childless_rows": f"if({_IS_NULL_KEY} OR children = 0, parents, 0)",
    }
    # Keep one row per missing parent key, and aggregate all other keys into one row per foreign key.
    missing_key_cols = [
        F.expr(f"if({_IS_ORPHAN}, {column}, NULL) AS {column}")
        for column in _KEY_COLUMNS
    ]
    observation = Observation()
    counts_df = materialize(
        _count_rows_per_key(registry)
        .groupBy(*_FOREIGN_KEY_ID_COLUMNS, *missing_key_cols)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()))
        .observe(
            observation,
            F.expr("collect_set(if(orphan_rows > 0, table_name, NULL)) AS broken"),
        )
    )
    # Include every declared foreign key, so that one between two empty tables still gets a row.
    values_sql = ", ".join(
        f"({to_sql_literals(foreign_key)})" for foreign_key in _FOREIGN_KEYS
    )
    foreign_keys_df = registry.spark.sql(f"VALUES {values_sql}").toDF(
        *_FOREIGN_KEY_ID_COLUMNS
    )
    totals_df = (
        counts_df.unionByName(foreign_keys_df, allowMissingColumns=True)
        .groupBy(*_FOREIGN_KEY_ID_COLUMNS)
        .agg(*(F.expr(f"zeroifnull(sum({name})) AS {name}") for name in count_exprs))
    )
    missing_keys_df = counts_df.where("orphan_rows > 0").select(
        *_FOREIGN_KEY_ID_COLUMNS, *_KEY_COLUMNS
    )
    children_df = pointers(registry, NORMALIZED_LAYOUT, with_content=True)
    candidates_df = children_df.where(
        F.col("table_name").isin(observation.get["broken"])
    )
    orphans_df = selective_lookup(
        candidates_df, missing_keys_df, missing_keys_df.columns
    )
    renames = dict(
        zip(_FOREIGN_KEY_ID_COLUMNS, ("child_table", "reference", "parent_table"))
    )
    return {
        "references": totals_df.withColumnsRenamed(renames),
        "orphans": orphans_df.select(
            *_FOREIGN_KEY_ID_COLUMNS, "row_key", "content"
        ).withColumnsRenamed(renames),
    }


def _count_rows_per_key(registry: Registry) -> DataFrame:
    """Count child rows (`children`) and parent rows (`parents`) per foreign key and `TARGET` key.

    Each parent table is shuffled once for all foreign keys that reference it. Their child counts
    are aggregated into one array and then unpivoted.
    """

    def build_unpivot_case(parent: str) -> str:
        entries = (
            f"({to_sql_literals(child_fk)}, named[{index}])"
            for index, child_fk in enumerate(_FOREIGN_KEYS_BY_PARENT[parent])
        )
        return f"WHEN {sql_string(parent)} THEN array({', '.join(entries)})"

    index_cases = " ".join(
        f"WHEN table_name = {sql_string(child)} AND rule = {sql_string(rule)} THEN {index}"
        for child_fks in _FOREIGN_KEYS_BY_PARENT.values()
        for index, (child, rule) in enumerate(child_fks)
    )
    child_counts = (
        F.count_if(F.col("place") == i)
        for i in range(max(map(len, _FOREIGN_KEYS_BY_PARENT.values())))
    )
    unpivot_sql = f"inline(CASE parent {' '.join(map(build_unpivot_case, _FOREIGN_KEYS_BY_PARENT))} END)"
    parent_tables = {
        name: _with_self_reference(NORMALIZED_LAYOUT.tables[name])
        for name in _FOREIGN_KEYS_BY_PARENT
    }
    return (
        pointers(
            registry,
            replace(
                NORMALIZED_LAYOUT, tables={**NORMALIZED_LAYOUT.tables, **parent_tables}
            ),
        )
        .selectExpr(*TARGET, f"CASE {index_cases} END AS place")
        .groupBy(*TARGET)
        .agg(
            F.count_if(F.isnull("place")).alias("parents"),
            F.array(*child_counts).alias("named"),
        )
        .selectExpr(
            *TARGET, "parents", f"{unpivot_sql} AS (table_name, rule, children)"
        )
    )


def _with_self_reference(table: Table) -> Table:
    """Add a self-referencing foreign key, so that one scan reads the table as both parent and child."""
    return replace(
        table, foreign_keys=(*table.foreign_keys, ForeignKey(table.key, (table.name,)))
    )


def registry_restore_job(
    spark: SparkSession, registry_dir: AnyPath, output_dir: AnyPath | None = None
) -> DataFrame:
    """Restore all 15 tables without dropping or adding rows, and check every foreign key."""

    def write_restored_registry(folder: Location) -> None:
        source = Location(spark, registry_dir)
        dump_dfs = {
            name: read_table(source, f"dump_{name}", NORMALIZED_SCHEMAS[name])
            for name in DUMPED_TABLES
        }
        write_normalized_tables(
            load_registry(spark, source).replacing_normalized(dump_dfs), folder
        )
        write_tables(folder, check_referential_integrity(load_registry(spark, folder)))

    restore_folder = resolve_output_folder(spark, output_dir) / "restored_registry"
    dump_names = [f"dump_{name}" for name in DUMPED_TABLES]
    publish_once(
        restore_folder,
        fingerprint(spark, registry_dir, also=dump_names),
        write_restored_registry,
    )
    return get_table_location(restore_folder, "references").read_parquet()

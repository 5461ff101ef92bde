"""Load, access and write registry tables as DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger.operators.joins import union_all
from runledger.schema import (
    CHANGE_FEEDS,
    STORED_LAYOUT,
    STORED_TABLES,
    TABLES,
    RegistryLayout,
)
from runledger.session import PLAN_SETTINGS, run_concurrently, set_default_configs
from runledger.sources import normalized
from runledger.sources.location import AnyPath, Location, ManagedFolder


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table's files or has a different type."""


class Registry:
    """Access to the tables in `runledger.schema`, as `registry.model` or `registry.table("model")`.

    Tables are loaded lazily, so a job requires only the tables it reads. A registry loaded in the
    normalized `layout` keeps those 15 tables unchanged and denormalizes them to derive its stored
    tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        open_normalized: Callable[[str], DataFrame] | None = None,
    ):
        set_default_configs(spark, PLAN_SETTINGS)
        self.spark = spark
        # Cache of results derived from this instance's tables; `replacing` does not carry it over.
        self.derived: dict[str, DataFrame] = {}
        self.layout = normalized.NORMALIZED_LAYOUT if open_normalized else STORED_LAYOUT
        self._open_table = open_table
        self._open_normalized = cache(
            open_normalized or partial(normalized.unfold, stored=self.table)
        )
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> "Registry":
        """Create a registry from the given DataFrames, with all other tables empty."""
        empty_registry = cls(
            spark, lambda name: empty_table(spark, TABLES[name].spark_schema)
        )
        return empty_registry.replacing(tables)

    def table(self, name: str) -> DataFrame:
        """Return the named table, loading it on first access."""
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def normalized_table(self, name: str) -> DataFrame:
        """Return the named table in the normalized layout."""
        return self._open_normalized(name)

    def table_in(self, layout: RegistryLayout, name: str) -> DataFrame:
        """Return the named table in the given layout."""
        return (
            self.table(name) if layout is STORED_LAYOUT else self.normalized_table(name)
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(f"a registry has no table named {name!r}")
        return self.table(name)

    def replacing(self, tables: Mapping[str, DataFrame]) -> "Registry":
        """Return a copy of this registry with the given stored tables or change feeds replaced."""

        def open_normalized(name: str) -> DataFrame:
            if normalized.STORED_NAME_BY_NORMALIZED[name] not in tables:
                return self.normalized_table(name)
            return normalized.normalize_changed_table(
                name, updated.table, self.normalized_table
            )

        updated = Registry(
            self.spark,
            self.table,
            None if self.layout is STORED_LAYOUT else open_normalized,
        )
        updated._opened.update(tables)
        return updated

    def replacing_normalized(self, tables: Mapping[str, DataFrame]) -> "Registry":
        """Return a copy in the normalized layout with the given normalized tables replaced."""

        def open_normalized(name: str) -> DataFrame:
            return tables[name] if name in tables else self.normalized_table(name)

        return _build_registry_from_normalized(self.spark, open_normalized, self.table)

    def row_count(self, *names: str) -> int:
        """Return the total row count of the named tables. For Parquet, this reads only footers."""
        return union_all(self.table(name).select() for name in names).count()

    def create_views(self) -> None:
        """Register each stored table as a temporary view for `spark.sql`."""
        for table in STORED_TABLES:
            self.table(table.name).createOrReplaceTempView(table.name)


def _build_registry_from_normalized(
    spark: SparkSession,
    open_normalized: Callable[[str], DataFrame],
    open_feed: Callable[[str], DataFrame],
) -> Registry:
    def open_table(name: str) -> DataFrame:
        return (
            open_feed(name)
            if name in CHANGE_FEEDS
            else normalized.denormalize_table(name, open_normalized)
        )

    return Registry(spark, open_table, open_normalized)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).where("false").selectExpr(*null_exprs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from `df` in order and cast them to their declared types."""
    cast_exprs = (
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return df.selectExpr(*cast_exprs)


def get_table_location(folder: Location, name: str) -> Location:
    """Return a table's path in a registry folder: a single Parquet file or a folder of them."""
    return folder / f"{name}.parquet"


def read_table(
    folder: Location, name: str, schema: StructType, verify: bool = False
) -> DataFrame:
    """Read a table with its declared schema; `verify` first validates the files against it."""
    location = get_table_location(folder, name)
    if verify:
        actual_types = dict(
            folder.spark.read.parquet(location.path, mergeSchema=True).dtypes
        )
        for field in schema:
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                raise SchemaMismatch(
                    f"{location}: {field.name} should be {expected}, is {actual}"
                )
    return location.read_parquet(schema)


def load_registry(
    spark: SparkSession, registry_dir: AnyPath, verify: bool = False
) -> Registry:
    """Load a registry from a folder of Parquet tables in either the stored or normalized layout.

    Spark fills missing columns with nulls. `verify` raises SchemaMismatch instead, at the cost of
    eagerly reading the footer of every file in every stored table.
    """
    folder = Location(spark, registry_dir)

    def read_normalized(name: str) -> DataFrame:
        return read_table(folder, name, normalized.NORMALIZED_SCHEMAS[name], verify)

    def read_stored(name: str) -> DataFrame:
        return read_table(folder, name, TABLES[name].spark_schema, verify)

    if get_table_location(folder, "dataset").exists():
        registry = _build_registry_from_normalized(spark, read_normalized, read_stored)
    else:
        registry = Registry(spark, read_stored)
    if verify:
        run_concurrently(spark, registry.table, [table.name for table in STORED_TABLES])
    return registry


def write_tables(folder: Location, tables: Mapping[str, DataFrame]) -> None:
    """Write new Parquet tables concurrently to the paths that `load_registry` expects."""

    def write_table(name: str) -> None:
        tables[name].write.parquet(get_table_location(folder, name).path)

    run_concurrently(folder.spark, write_table, tables)


def write_tables_by_column(
    df: DataFrame, partition_column: str, targets: Mapping[str, Location]
) -> None:
    """Split `df` by `partition_column` in a single pass, writing a new Parquet table per target."""
    staging = ManagedFolder(next(iter(targets.values())).parent, "_parts")
    try:
        df.write.partitionBy(partition_column).parquet(staging.path)
        for value, target in targets.items():
            if (partition_dir := staging / f"{partition_column}={value}").exists():
                partition_dir.move_to(target)
            else:
                target.write_parquet(
                    empty_table(df.sparkSession, df.drop(partition_column).schema)
                )
    finally:
        staging.remove()


def fingerprint(
    spark: SparkSession,
    registry_dir: AnyPath,
    with_feed: bool = False,
    also: Iterable[str] = (),
) -> str:
    """Return each table's size and modification time, to cheaply detect changed input on rerun."""
    folder = Location(spark, registry_dir)
    names = {*TABLES, *normalized.NORMALIZED_SCHEMAS, *also} - set(
        () if with_feed else CHANGE_FEEDS
    )
    existing_names = set(folder.child_names())
    locations = (get_table_location(folder, name) for name in sorted(names))
    return "".join(
        f"{loc.name} {loc.size()} {loc.modified()}\n"
        for loc in locations
        if loc.name in existing_names
    )

"""Versioned tables that stay readable during overwrites and upserts."""

import json
import re
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.operators.joins import lookup, union_all
from runledger.sources.location import Location
from runledger.sources.publish import read_publish_marker, publishing
from runledger.sources.registry import conform_to_schema, empty_table

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>\d{10})-(?P<kind>full|merged|changes)-(?P<label>[\w.-]*)"
)

CHANGES_BEFORE_REWRITE = 16
STATE_BUCKETS_CONF = "spark.runledger.stateBuckets"


def _list_versions(location: Location) -> list[re.Match]:
    return [
        match
        for match in map(_VERSION_NAME_PATTERN.fullmatch, location.child_names())
        if match
    ]


def _get_next_version_location(
    location: Location, earlier: Iterable[str], kind: str, label: str
) -> Location:
    version_number = (
        max((int(name.partition("-")[0]) for name in earlier), default=0) + 1
    )
    name = f"{version_number:010d}-{kind}-{label}"
    if not _VERSION_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a label may hold only letters, digits and '_.-', not {label!r}"
        )
    return location / name


class _Version(NamedTuple):
    folder: Location
    # This version's upsert labels, the table's bucket count, and this version's non-empty buckets.
    labels: list[str]
    buckets: int
    filled: list[int]


class VersionedTable:
    """A single-writer table stored as numbered, atomically published Parquet versions.

    An upsert writes only the rows of the changed keys, hash-partitioned into buckets by
    `bucket_by`. These columns default to the key and must be functionally dependent on it; pass an
    empty sequence if the table is only ever read in full. `read_for` scans only matching buckets.

    After `CHANGES_BEFORE_REWRITE` upserts, the delta versions are compacted into one. The full
    table is rewritten only once the deltas are at least as large as the base version.

    Versions are never deleted: `superseded` lists those that a retention job may remove.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: Sequence[str],
        bucket_by: Sequence[str] | None = None,
    ):
        self.location = location
        self.schema = schema
        self.key = list(key)
        self._bucket_by = list(key if bucket_by is None else bucket_by)
        # Active versions: the latest full version, its latest compacted delta, and any later deltas.
        folders: list[Location] = []
        for version in _list_versions(location):
            num_retained = {"full": 0, "merged": 1}.get(version["kind"], len(folders))
            folders[num_retained:] = [location / version.string]
        self._current = [
            _Version(folder, *json.loads(read_publish_marker(folder)))
            for folder in folders
        ]
        default_buckets = str(location.spark.sparkContext.defaultParallelism)
        configured_buckets = int(
            location.spark.conf.get(STATE_BUCKETS_CONF, default_buckets)
        )
        self._buckets = (
            self._current[0].buckets if self._current else configured_buckets
        )

    def labels(self) -> list[str]:
        """Return the labels of all applied upserts, oldest first, so that reruns can skip them."""
        return [label for version in self._current for label in version.labels]

    def superseded(self) -> list[Location]:
        """Return the versions that are no longer needed for either their rows or their labels."""
        active_names = {version.folder.name for version in self._current}
        names = (version.string for version in _list_versions(self.location))
        return [
            self.location / n
            for n in names
            if n not in active_names and n < max(active_names, default="")
        ]

    def read(self) -> DataFrame:
        """Return the current contents of the table; later versions do not affect the result."""
        return self._read(self._current, range(self._buckets))

    def read_for(self, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Semi-join the table to `keys_df`, which must include the `bucket_by` columns."""
        bucket_ids = {
            row[0] for row in keys_df.select(self._bucket()).distinct().collect()
        }
        df = self._read(self._current, bucket_ids)
        return lookup(df, keys_df.select(*on).distinct(), on, "left_semi")

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or replace all rows for each key in `df`. Keys must not be null."""
        self._current.append(
            self._publish(df, "changes" if self._current else "full", [label])
        )
        base, *deltas = self._current
        if len(deltas) >= CHANGES_BEFORE_REWRITE:
            deltas_are_smaller = (
                sum(version.folder.size() for version in deltas) < base.folder.size()
            )
            kind, to_compact = (
                ("merged", deltas) if deltas_are_smaller else ("full", self._current)
            )
            labels = [label for version in to_compact for label in version.labels]
            compacted = self._publish(
                self._read(to_compact, range(self._buckets)), kind, labels
            )
            self._current[-len(to_compact) :] = [compacted]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.lit(0), *self._bucket_by), F.lit(self._buckets))

    def _publish(self, df: DataFrame, kind: str, labels: list[str]) -> _Version:
        active_names = (version.folder.name for version in self._current)
        folder, written_buckets = (
            _get_next_version_location(self.location, active_names, kind, labels[-1]),
            [],
        )
        with publishing(
            folder, lambda: json.dumps([labels, self._buckets, written_buckets])
        ) as staging:
            bucketed_df = conform_to_schema(df, self.schema).withColumn(
                "_bucket", self._bucket()
            )
            bucketed_df.hint("rebalance", "_bucket").write.parquet(
                staging.path, partitionBy="_bucket"
            )
            name_parts = (name.partition("_bucket=") for name in staging.child_names())
            written_buckets += [
                int(bucket_id) for _, is_bucket, bucket_id in name_parts if is_bucket
            ]
        return _Version(folder, labels, self._buckets, written_buckets)

    def _read(self, versions: list[_Version], bucket_ids: Collection[int]) -> DataFrame:
        spark, version_dfs = self.location.spark, []
        for version in versions:
            if paths := [
                f"{version.folder}/_bucket={n}"
                for n in version.filled
                if n in bucket_ids
            ]:
                version_dfs.append(spark.read.schema(self.schema).parquet(*paths))
        if len(version_dfs) <= 1:
            return version_dfs[0] if version_dfs else empty_table(spark, self.schema)
        base_df, *delta_dfs = version_dfs
        changes_df = union_all(
            df.withColumn("_age", F.lit(-i)) for i, df in enumerate(delta_dfs)
        )
        min_age_df = changes_df.groupBy(*self.key).agg(F.min("_age").alias("_age"))
        unchanged_df = lookup(base_df, min_age_df, self.key, "left_anti")
        latest_df = lookup(
            changes_df, min_age_df, [*self.key, "_age"], "left_semi"
        ).drop("_age")
        return unchanged_df.unionByName(latest_df).select(*self.schema.names)


def replace_table(
    location: Location, df: DataFrame, file_format: str = "parquet"
) -> DataFrame:
    """Publish `df` as the next version under `location` and read it back.

    An interrupted write leaves the previous version readable. The current version is the one whose
    name sorts last.
    """
    folder = _get_next_version_location(
        location, (match.string for match in _list_versions(location)), "full", "table"
    )
    with publishing(folder) as staging:
        df.write.save(staging.path, file_format, ignoreNullFields=False)
    return location.spark.read.load(
        folder.path, file_format, df.schema, mode="FAILFAST"
    )

"""Path utilities for any Hadoop-compatible file system."""

from functools import cached_property
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

AnyPath = str | PathLike[str]


class Location:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: AnyPath):
        self.spark = spark
        self.path = str(path).rstrip("/")
        # Derived paths reuse the origin's FileSystem handle because the lookup is slow.
        self._origin = path._origin if isinstance(path, Location) else self

    def __truediv__(self, name: str) -> "Location":
        return self._related(f"{self.path}/{name}")

    def _related(self, path: str) -> "Location":
        location = Location(self.spark, path)
        location._origin = self._origin
        return location

    def __str__(self) -> str:
        return self.path

    def __fspath__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._origin is not self:
            return self._origin._file_system
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path.getFileSystem(hadoop_conf)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        qualified_path = self._file_system.makeQualified(self._hadoop_path)
        return self._related(qualified_path.getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, as expected by tools outside Spark."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def child_names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        children = self._file_system.listStatus(self._hadoop_path)
        return sorted(child.getPath().getName() for child in children)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified(self) -> int:
        """Return the modification time of this file or folder listing, in epoch milliseconds."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to this file, which must not already exist."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to this file, which must not already exist."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_parquet(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table at this path. Passing `schema` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def write_parquet(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write `df` as a new Parquet table at this path and return a DataFrame that reads it."""
        df.write.parquet(self.path, partitionBy=list(partition_by) or None)
        return self.read_parquet(df.schema)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._file_system.mkdirs(target.parent._hadoop_path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")


class ManagedFolder(Location):
    """A folder with a unique generated name. This is the only location type that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the folder if it exists."""
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits. It must already exist."""
        self._file_system.deleteOnExit(self._hadoop_path)

"""Distribute this package to the executors for jobs that run Python code on them."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import runledger
from runledger.sources.location import ManagedFolder
from runledger.sources.scratch import get_shared_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package into the shared folder and add it with `addPyFile`, once per application."""
    package_dir = Path(runledger.__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    folder = ManagedFolder(get_shared_folder(spark) / "runledger", "code")
    zip_file = folder / f"{folder.name}.zip"
    zip_file.write_bytes(buffer.getvalue())
    folder.remove_on_exit()
    spark.sparkContext.addPyFile(zip_file.uri)
    _shipped_contexts.add(spark.sparkContext)

"""Discovery of the jobs that can be run by name.

A job is a function `<name>_job(spark, registry_dir)` that returns a DataFrame. Jobs that write
files also take an `output_dir`. Any job defined in `JOB_PACKAGES` is discovered automatically.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analytics",
    "exports",
    "integrity",
    "learning",
    "questions",
    "reports",
    "sources",
    "streaming",
    "writes",
)

_JOB_SUFFIX = "_job"


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module discovery order."""
    jobs = {}
    for module in _iter_job_modules():
        for name, member in vars(module).items():
            if name.endswith(_JOB_SUFFIX) and inspect.getmodule(member) is module:
                jobs[name.removesuffix(_JOB_SUFFIX)] = member
    return jobs


def writes_files(job: Job) -> bool:
    """Return whether the job writes its own output files in addition to returning a DataFrame."""
    return "output_dir" in inspect.signature(job).parameters


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]

"""Shared test fixtures."""

import os
import re
from pathlib import Path

import pytest
from hypothesis import Phase, settings

from runledger import build_session, load_registry
from tests.awkward import generate_edge_case_tables
from tests.building import write_registry

# Each example runs a Spark job, so property tests use a few large examples and skip shrinking.
settings.register_profile(
    "spark", max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample registries sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    """Return the rows of a small registry with ties, orphaned records and edge-case strings."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> Path:
    return write_registry(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def registry_of(spark, tmp_path_factory):
    """Build a registry from lists of rows. Omitted tables are empty."""

    def build_registry(**tables):
        return load_registry(
            spark, write_registry(tmp_path_factory.mktemp("registry"), **tables)
        )

    return build_registry


@pytest.fixture
def with_task_counts(spark, tmp_path_factory):
    """Call a function and return its result with a metric's per-task values from the event log."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    spark_conf = context.getConf().set("spark.eventLog.compress", "false")
    spark_conf.set("spark.eventLog.rolling.enabled", "false")

    def measure(metric_name, func, *args):
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            spark_conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty(60_000)
        context.addSparkListener(listener)
        try:
            result = func(*args)
            context.listenerBus().waitUntilEmpty(60_000)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        counts = re.findall(
            rf'"{metric_name}":(\d+)'.encode(), (log_dir / "log").read_bytes()
        )
        return result, list(map(int, counts))

    return measure


@pytest.fixture
def with_shuffled_rows(with_task_counts):
    """Call a function and return its result with the total number of shuffle records written."""

    def measure(func, *args):
        result, counts = with_task_counts("Shuffle Records Written", func, *args)
        return result, sum(counts)

    return measure


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

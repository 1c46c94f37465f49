import json
import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from rentledger import build_session
from tests.support import write_erp
from tests.unruly import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a non-UTC time zone to catch naive timestamps being treated as instants.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so tests can inject a task failure.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def unruly(tmp_path_factory):
    return write_erp(tmp_path_factory.mktemp("unruly"), **generate_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a source directory in which only the chart of accounts is populated."""
    return write_erp(tmp_path_factory.mktemp("empty"), pessoa=[], imovel=[])


@pytest.fixture
def erp(tmp_path):
    """Return a factory that writes the given rows to a new source directory."""
    return lambda **tables: write_erp(tmp_path / f"source-{uuid.uuid4().hex}", **tables)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def rows_moved(spark, tmp_path_factory):
    """Return a function that runs an action and collects task metrics from its event log.

    The metrics are total input rows, total shuffle write rows, and the per-task maximums of shuffle
    read rows and peak execution memory in bytes.
    """

    def collect_metrics(action):
        log_dir = tmp_path_factory.mktemp("events")
        jvm = spark._jvm
        sc = spark._jsc.sc()
        uncompressed_conf = sc.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            uncompressed_conf.set("spark.eventLog.rolling.enabled", "false"),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_bytes().splitlines())
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        return SimpleNamespace(
            read=sum(task["Input Metrics"]["Records Read"] for task in tasks),
            shuffled=sum(
                t["Shuffle Write Metrics"]["Shuffle Records Written"] for t in tasks
            ),
            most_received=max(
                t["Shuffle Read Metrics"]["Total Records Read"] for t in tasks
            ),
            most_memory=max(task["Peak Execution Memory"] for task in tasks),
        )

    return collect_metrics

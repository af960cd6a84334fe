import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from staycast.session import build_session
from staycast.settings import HOT_KEY_ROWS
from tests.awkward import generate_edge_case_tables
from tests.support import new_session_with_conf, write_input


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to catch calculations that do not use wall-clock time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark) -> SparkSession:
    """Return a session that forces large-scale behavior: no broadcast joins, hot-key handling and window spills."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        HOT_KEY_ROWS.setting: 60,
        "spark.sql.windowExec.buffer.in.memory.threshold": 20,
    }
    return new_session_with_conf(spark, conf)


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    return write_input(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input(tmp_path_factory.mktemp("empty"), {})

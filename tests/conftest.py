from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from funnelworks.session import build_session, session_settings
from funnelworks.sizing import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from tests.parallel import run_in_workers

# Approximate number of tests needed to offset the startup cost of another Spark session.
TESTS_PER_WORKER = 10


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--workers",
        type=int,
        default=min(os.cpu_count() // 2, 4),
        help="processes that share the tests",
    )


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    num_workers = min(
        session.config.getoption("workers", 1), len(session.items) // TESTS_PER_WORKER
    )
    if (
        num_workers < 2
        or session.testsfailed
        or session.config.option.collectonly
        or session.config.option.usepdb
    ):
        return None
    run_in_workers(session, num_workers)
    return True


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Plan compilation and file creation dominate the runtime on small inputs. These settings speed up both.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as "sf0.01" to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs by lowering the hot-key threshold and disabling broadcast joins."""
    with session_settings(
        spark,
        {
            BROADCAST_BYTES_CONF: 0,
            ROWS_PER_TASK_CONF: 5,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield

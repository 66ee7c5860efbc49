import os
import uuid
from pathlib import Path

import pytest

from curbwatch.operators.skew import HOT_GROUP_ROWS_SETTING
from curbwatch.session import build_session, session_options
from curbwatch.sinks.databases import JdbcDatabase
from tests.builders import TopicHarness


def pytest_addoption(parser):
    parser.addoption(
        "--awkward-seed",
        type=int,
        help="compare all jobs with their SQL on random edge cases too",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.sql.shuffle.partitions": "8",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # The tests run many tiny jobs, which don't benefit from the optimizing JIT compiler or parallel GC.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC -Xmn256m -XX:MetaspaceSize=400m"
            f" -Dderby.system.home={temp_dir}"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    with build_session("curbwatch-tests", "local[*]", options) as session:
        session.sparkContext.setLogLevel("FATAL")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at all three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def small_groups_are_hot(spark):
    """Lower the hot-group threshold to 32 rows so that small inputs exercise the skew-handling code paths."""
    with session_options(spark, {HOT_GROUP_ROWS_SETTING: "32"}):
        yield


@pytest.fixture
def topics(spark, tmp_path) -> TopicHarness:
    return TopicHarness(spark, tmp_path)


@pytest.fixture
def database(spark) -> JdbcDatabase:
    """Create an in-memory database using the embedded Derby engine that ships with Spark. No port is opened."""
    return JdbcDatabase(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

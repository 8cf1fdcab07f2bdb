import os

import pytest

from tests import awkward
from viewcast import session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests run hundreds of tiny jobs, so tune the JVM for startup time rather than peak throughput.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS",
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    )
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    spark = (
        session.create_session_builder("viewcast-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)

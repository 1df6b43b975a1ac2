import os

import pytest

from basketloom.runtime.joins import BROADCAST_LIMIT_SETTING
from basketloom.runtime.session import build_session
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.expected import ExpectedResults


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        # Far from UTC and with daylight saving, to catch results that depend on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tests", "local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override the session config for one test and restore it afterwards."""
    original_conf = spark.conf.getAll
    yield spark.conf.set
    for key, value in spark.conf.getAll.items():
        if key not in original_conf:
            spark.conf.unset(key)
        elif value != original_conf[key]:
            spark.conf.set(key, original_conf[key])


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins to simulate lookup tables that are too large to broadcast."""
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test once with broadcast joins enabled and once with them disabled."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return ExpectedResults(
        write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(sample_tables):
    return ExpectedResults(f"{sample_tables}/sf0.001")


@pytest.fixture(scope="session")
def medium(sample_tables):
    return ExpectedResults(f"{sample_tables}/sf0.01")


@pytest.fixture(scope="session")
def large(sample_tables):
    return ExpectedResults(f"{sample_tables}/sf0.1")

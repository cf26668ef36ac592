import os

import pytest

from reelindex.runtime import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables

# Tests run many tiny queries, for which the optimizing JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="comma-separated inputs of the whole-job tests: awkward, empty, or folders in TEST_DATA_DIR",
    )
    parser.addoption(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def pytest_generate_tests(metafunc):
    if "source_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "source_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        # Use a large, fractional-hour UTC offset to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir} {FAST_STARTUP_JVM_OPTIONS}",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        **dict(setting.split("=", 1) for setting in pytestconfig.getoption("conf")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def source_dir(request, data_dir, awkward_dir, tmp_path):
    if request.param == "empty":
        return write_tables(tmp_path / "empty")
    return (
        awkward_dir
        if request.param == "awkward"
        else os.path.join(data_dir, request.param)
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_setting(key, value):
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_setting
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_blocks(set_conf):
    """Spread small inputs over multiple shuffle partitions to exercise partition boundaries."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "7")

import os

import pytest

from keyfold import KeyedTable
from keyfold.session import build_session
from tests.support import LARGE_TABLE_SETTINGS, make_df, settings
from tests.warehouses import make_edge_case_tables, write_warehouse

# The tests run thousands of tiny jobs, for which JIT optimization takes longer than execution.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks once. Its time zone has DST, which must not affect results."""
    session = build_session(
        "keyfold-tests",
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["as_small", "as_large"])
def at_either_size(request, spark):
    """Run a test once with default settings and once with the join and commit strategies for large tables."""
    with settings(spark, LARGE_TABLE_SETTINGS if request.param == "as_large" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark, tmp_path):
    """Create an empty table keyed by ``id``."""
    return KeyedTable(spark, str(tmp_path), "items", "id")


@pytest.fixture
def items(spark):
    """Return a factory that builds a batch for ``table`` from (id, name) pairs."""
    return lambda *pairs: make_df(spark, "id bigint, name string", *pairs)


@pytest.fixture
def ids(spark):
    """Return a factory that builds a DataFrame of keys for ``table``."""
    return lambda *values: make_df(spark, "id bigint", *zip(values))

import os

import pytest

from supplywarden.session import build_session
from tests.builders import CLUSTER_LIMITS, session_settings
from tests.odd_tables import write_edge_case_tables

# Test queries are too short to benefit from the optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("supplywarden-tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the test tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Directory of the test tables at the smallest scale factor."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of edge-case tables with hot keys, missing data and unusual strings."""
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def cluster_plans(spark):
    """Lower the size thresholds so that a few hundred rows trigger the large-table query plans."""
    with session_settings(spark, CLUSTER_LIMITS):
        yield

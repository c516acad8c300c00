import os

import pytest

from costloom.session import build_session
from costloom.settings import BROADCAST_LIMIT_SETTING
from tests.awkward_tables import generate_edge_case_tables
from tests.support import override_settings, write_tables

# On small inputs, code generation and zeroing large memory pages take longer than the query itself.
SMALL_DATA_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "2",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def without_broadcast(spark):
    """Disable broadcast joins to simulate a billing dataset whose lookup tables are too large to broadcast."""
    with override_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield

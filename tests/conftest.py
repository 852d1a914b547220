import os

import pytest

from shelfrank import limits
from shelfrank.session import start_session
from shelfrank.sources.store import Store
from tests import made_up_shop

SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.stage.maxConsecutiveAttempts": "16",
    "spark.ui.showConsoleProgress": "false",
}

# Low enough that a few hundred rows exercise the code paths for hot keys and very large catalogs.
TINY_LIMITS = {
    limits.HOT_KEY_ROWS: 12,
    limits.PAIR_TILE_ROWS: 6,
    limits.HEAVY_USER_PRODUCTS: 20,
    limits.SEARCH_TILE_ROWS: 24,
    limits.BROADCAST_VECTORS: 4,
    limits.SOLVER_BLOCK_BYTES: 11_000,
    limits.LIST_PAGE_ENTRIES: 3,
    limits.GRAPH_TASK_EDGES: 4,
}


@pytest.fixture(scope="session")
def spark():
    session = start_session("shelfrank-tests", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Create a session with tiny size limits, no auto-broadcast or coalescing, and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    for limit, value in TINY_LIMITS.items():
        session.conf.set(limit.setting, value)
    return session


@pytest.fixture(params=["spark", "strained"])
def either(request):
    """Parametrize a test over the ``spark`` and ``strained`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up_shop.write_tables(
        tmp_path_factory.mktemp("odd"), made_up_shop.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up_shop.write_tables(tmp_path_factory.mktemp("empty"), {})

import pytest

from tests.odd_tables import edge_case_tables
from tests.support import (
    get_sample_data_dir,
    session_settings,
    create_test_session,
    write_inputs,
)


@pytest.fixture(scope="session")
def spark():
    return create_test_session()


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs still span multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def untrained_dir(tmp_path_factory):
    """Write the edge-case tables with no valid development ratings."""
    tables = edge_case_tables() | {"dev_ratings": [(1, None, 1, 3.0), (2, 1, 1, 9.0)]}
    return write_inputs(tmp_path_factory.mktemp("untrained"), **tables)

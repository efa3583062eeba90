"""Fixtures shared by all tests."""

import pytest

from gaugeboard.session import build_session, scoped_settings
from gaugeboard.sources.tables import SCHEMAS
from gaugeboard.workspace import Workspace
from tests.odd_tables import write_edge_case_tables, write_table
from tests.support import data_dir

# Disable automatic broadcast joins and partition coalescing so small inputs run like large ones.
# The time zone has a daylight saving gap that contains timestamps from the edge-case tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Performance only: these reduce the overhead of many small tasks and of checkpointing to local disk.
        "spark.buffer.pageSize": "1m",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark):
    with scoped_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(tables_dir, table_name, [])
    return str(tables_dir)


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.01")

import os

import pytest

from tests.awkward import write_edge_case_tables, write_tables
from tickloom.session import build_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose time zone dependencies."""
    session = build_local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # Stop AQE from coalescing small inputs to one partition, so tests span multiple tasks.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def at(tmp_path):
    """Return a function that builds a path under the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a query on ticks (numbered in input order) and other tables."""

    def run_query(query, *ticks: dict, **tables: list[dict]):
        tick_rows = [{"id": tick_id, **row} for tick_id, row in enumerate(ticks, 1)]
        return query(
            spark,
            write_tables(tmp_path_factory.mktemp("data"), ticks=tick_rows, **tables),
        )

    return run_query

import os
from pathlib import Path

import pytest

from tests import awkward
from tillframe.operators.slicing import MIN_SLICE_ROWS_KEY
from tillframe.session import build_session
from tillframe.sources.schemas import TABLES
from tillframe.sources.tables import create_small_table


@pytest.fixture(scope="session")
def spark():
    """Yield a session that slices even tiny groups. Its time zone's DST gap is in the test data."""
    session = build_session(
        "tests",
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Madrid",
            "spark.driver.memory": "6g",
            MIN_SLICE_ROWS_KEY: "1",
            "spark.ui.showConsoleProgress": "false",
            # Allow sessions cloned by streaming queries to share generated code.
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistically sized dataset for accuracy tests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a small data directory with ties, nulls, duplicates, boundary values and hot keys."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.make_all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory of empty tables."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a declared table name and rows."""
    return lambda name, rows: create_small_table(spark, rows, TABLES[name])

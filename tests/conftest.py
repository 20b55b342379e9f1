import logging
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from docketry.session import prepare_session
from tests import made_up

NO_DATA_REASON = "TEST_DATA_DIR doesn't name a folder of tables"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the queries on this folder of tables instead",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        external_data = pytest.param(
            "sf0.01",
            marks=pytest.mark.skipif(
                "TEST_DATA_DIR" not in os.environ, reason=NO_DATA_REASON
            ),
        )
        folders = metafunc.config.getoption("tables", None) or [
            "made_up",
            "empty",
            external_data,
        ]
        metafunc.parametrize("tables", folders, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    logging.getLogger("docketry").setLevel(logging.INFO)
    return prepare_session(session)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(NO_DATA_REASON)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def built_tables(tmp_path_factory):
    """Write the synthetic tables and empty copies of them, and return both directories by dataset name."""
    rows_by_table = made_up.tables()
    return {
        "made_up": made_up.write_tables(
            tmp_path_factory.mktemp("made_up"), rows_by_table
        ),
        "empty": made_up.write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(rows_by_table, [])
        ),
    }


@pytest.fixture(scope="session")
def tables_named(request, built_tables):
    """Return a function that resolves a dataset name to its directory in `built_tables`, or else under `data_dir`."""
    return lambda name: built_tables.get(name) or str(
        request.getfixturevalue("data_dir") / name
    )


@pytest.fixture
def tables(request, tables_named):
    return tables_named(request.param)


@pytest.fixture
def settings(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)

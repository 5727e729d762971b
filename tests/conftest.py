import os
from pathlib import Path

import pytest
from resultframe.session import build_session
from tests.support import made_up
from tests.support.tables import DataFolder, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward,empty",
        help="what to compare the queries on: folders of TEST_DATA_DIR, or the built 'awkward' and 'empty' tables",
    )


def pytest_generate_tests(metafunc):
    if "table_choice" in metafunc.fixturenames:
        metafunc.parametrize(
            "table_choice",
            metafunc.config.getoption("tables").split(","),
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            # Make the status tracker report each task as soon as it starts.
            "spark.ui.liveUpdate.period": "0",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables(0)
    )


@pytest.fixture(scope="session")
def data_folder(table_choice, tmp_path_factory):
    if table_choice == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    if table_choice.startswith("awkward"):
        seed = int(table_choice.removeprefix("awkward") or 0)
        return write_tables(
            tmp_path_factory.mktemp("awkward"),
            **made_up.generate_edge_case_tables(seed)
        )
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / table_choice)

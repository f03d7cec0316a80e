import os
from collections.abc import Callable
from pathlib import Path

import pytest

from quoteloom.session import build_session
from tests.awkward_market import make_edge_case_tables
from tests.support import write_tables


def get_fixture_dir(name: str) -> str:
    """Return the directory of a pre-generated test dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.01",
        help="data sets for whole-job tests: 'awkward', 'empty' or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the pre-generated tables at scale factor 0.01."""
    return get_fixture_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables with ties, boundary values and invalid values, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def locate(awkward_dir, empty_dir) -> Callable[[str], str]:
    """Return a function that resolves a ``--tables`` dataset name to its directory."""
    generated_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    return lambda name: generated_dirs.get(name) or get_fixture_dir(name)


@pytest.fixture
def data_dir(request, locate) -> str:
    return locate(request.param)

import os
from pathlib import Path

import pytest

from tests.support.awkward import write_edge_case_tables
from tests.support.model import Model
from tillbook.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="data sets to compare on: folders of TEST_DATA_DIR, or awkward-N for generated rows with seed N",
    )


def pytest_generate_tests(metafunc):
    """By default, run comparison tests on edge-case data, and those marked ``quick`` on the smallest sample too."""
    if "data_name" in metafunc.fixturenames:
        defaults = (
            ["awkward-1", "sf0.001"]
            if metafunc.definition.get_closest_marker("quick")
            else ["awkward-1"]
        )
        metafunc.parametrize("data_name", metafunc.config.getoption("data") or defaults)


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "quick: cheap enough to run on more than one data set"
    )


@pytest.fixture(scope="session")
def spark():
    """Create the shared Spark session in a time zone with DST, to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data_dir(data_name, samples, tmp_path_factory) -> str:
    if not data_name.startswith("awkward-"):
        return str(samples / data_name)
    dataset_dir = tmp_path_factory.getbasetemp() / data_name
    if not dataset_dir.exists():
        write_edge_case_tables(
            dataset_dir, seed=int(data_name.removeprefix("awkward-"))
        )
    return str(dataset_dir)


@pytest.fixture
def model(data_dir) -> Model:
    return Model.of(data_dir)


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "ware house")


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides the shared session's config for the duration of one test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

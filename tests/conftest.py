import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from signalyard.reports import REPORTS
from signalyard.session import build_session
from tests.support import odd_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:MetaspaceSize=1g",
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """Directory with the tables of a small fleet."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory with tables that cover edge cases."""
    return odd_data.write_all(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory with empty tables."""
    return odd_data.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["fleet", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def _get_report_and_dataset(item) -> tuple[str, str]:
    """Return a test's report and dataset names from its parameters, defaulting to the test name and ``empty``."""
    parameters = item.callspec.params
    return parameters.get(
        "name", item.originalname.removeprefix("test_")
    ), parameters.get("data_dir", "empty")


@pytest.fixture(scope="session")
def report_runs(request, spark) -> dict:
    """Futures for the reports of all selected tests, run concurrently because their small jobs mostly wait."""

    def run_report(name, input_dir):
        return REPORTS[name](spark, input_dir).toArrow()

    cases = [
        _get_report_and_dataset(item)
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (name, dataset): pool.submit(
                run_report, name, request.getfixturevalue(f"{dataset}_dir")
            )
            for name, dataset in cases
        }


@pytest.fixture
def result(request, report_runs):
    """Output of the report under test, as an Arrow table."""
    return report_runs[_get_report_and_dataset(request.node)].result()

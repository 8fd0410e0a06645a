from __future__ import annotations

import pytest

from marquee.session import create_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import get_sample_folder

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "2",
    "spark.driver.memory": "4g",
    # Skip the optimising JIT compiler, which is not worth its overhead on tiny inputs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Use a zone with a half-hour UTC offset and DST to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR to run the queries on",
    )
    parser.addoption(
        "--with-empty-tables",
        action="store_true",
        help="also run every query on empty tables",
    )


@pytest.fixture(scope="session")
def spark():
    session = create_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return get_sample_folder(request.config.getoption("--dataset"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))

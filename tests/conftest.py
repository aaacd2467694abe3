import os
from pathlib import Path

import pytest

from patentloom.session import build_session
from tests.support.messy_crawl import generate_messy_tables
from tests.support.tables import CrawlData, write_crawl


def pytest_addoption(parser):
    parser.addoption(
        "--crawl",
        action="append",
        help="check the queries on this crawl: 'messy', or a folder in TEST_DATA_DIR (default: messy and sf0.01)",
    )


def pytest_generate_tests(metafunc):
    if "crawl" in metafunc.fixturenames:
        crawl_names = metafunc.config.getoption("--crawl", None) or ["messy", "sf0.01"]
        metafunc.parametrize("crawl", crawl_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, so fast JIT compilation matters more than fully optimized code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to verify that capture timestamps are never converted through it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied(data_dir) -> CrawlData:
    return CrawlData(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> CrawlData:
    return write_crawl(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(), n_files=3
    )


@pytest.fixture(scope="session")
def crawl(request) -> CrawlData:
    if request.param == "messy":
        return request.getfixturevalue("messy")
    return CrawlData(request.getfixturevalue("data_dir") / request.param)

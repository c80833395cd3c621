"""Fixtures: a shared Spark session, temporary stores, and landing folders for end-to-end query tests."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from marketlake.queries.catalog import all_queries
from marketlake.runtime import build_session
from marketlake.store import Store
from tests import odd_market

SPARK_CONF = {
    # A time zone with daylight saving, far from the exchanges, exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # Mount the local disk under a ViewFS URI that only Hadoop file systems can resolve.
    "spark.hadoop.fs.viewfs.mounttable.test.link./disk": "file:///",
    # The remaining settings only reduce the fixed overhead of running many small queries.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to check whole queries on",
    )


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    """Order end-to-end query tests last, so that their queries can run in the background during the other tests."""
    items.sort(key=lambda test: "result" in test.fixturenames)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session("local[*,2]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.create(spark, str(tmp_path / "store"))


@pytest.fixture
def mounted(tmp_path) -> str:
    """Return a ViewFS URI for `tmp_path` that Spark can open but Arrow cannot."""
    return f"viewfs://test/disk{tmp_path}"


@pytest.fixture(scope="session")
def built_landing(tmp_path_factory) -> str:
    """Generate a small landing folder with many data quality issues."""
    folder = tmp_path_factory.mktemp("landing")
    odd_market.write_landing_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["built", "sample"])
def landing(request) -> str:
    """Parametrize tests over the generated landing folder and a sample under TEST_DATA_DIR."""
    return _get_landing_folder(request, request.param)


@pytest.fixture(scope="session", autouse=True)
def results_ahead(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the catalog queries in a background thread pool, on the landing folders that the selected tests need."""
    kinds = sorted(
        {
            test.callspec.params["landing"]
            for test in request.session.items
            if "result" in test.fixturenames
        }
    )
    runs = [
        (name, _get_landing_folder(request, kind))
        for kind in kinds
        for name in all_queries()
    ]
    pool = ThreadPoolExecutor(4)
    yield {run: pool.submit(_run_query, spark, *run) for run in runs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def result(spark, landing, results_ahead) -> Callable[[str], pa.Table]:
    """Return a function that gets the result of a named catalog query on the landing folder."""

    def get_result(name: str) -> pa.Table:
        future = results_ahead[name, landing]
        return _run_query(spark, name, landing) if future.cancel() else future.result()

    return get_result


def _get_landing_folder(request, kind: str) -> str:
    if kind == "built":
        return request.getfixturevalue("built_landing")
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample")
    )


def _run_query(spark: SparkSession, name: str, folder: str) -> pa.Table:
    return all_queries()[name](spark.newSession(), folder).toArrow()

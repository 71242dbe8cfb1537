import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.plans.session import session_builder
from tests.support.odd_sky import write_edge_case_dataset

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("starloom tests")
        # Allow one retry per task, as would happen after executor loss.
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with a half-hour UTC offset to catch assumptions about the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Fail on codegen compilation errors instead of falling back to slower execution.
        .config("spark.sql.codegen.fallback", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small synthetic edge-case dataset and return its directory."""
    dataset_dir = tmp_path_factory.mktemp("odd-sky")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Run a module's selected test queries concurrently in separate sessions, since planning is single-threaded."""

    def run_query(query, dataset_dir):
        return query(spark.newSession(), dataset_dir).toArrow().to_pylist()

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.module is request.module and (
            marker := test.get_closest_marker("runs")
        ):
            dataset_dir = request.getfixturevalue(test.callspec.params["data_dir"])
            futures[test] = pool.submit(run_query, marker.kwargs["query"], dataset_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries, data_dir):
    """Return the rows produced by the query in the test's `runs` marker for `data_dir`."""
    return started_queries[request.node].result()

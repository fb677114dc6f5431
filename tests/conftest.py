import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tripgap.plans.registry import get_all_queries
from tripgap.session import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession set up to expose bugs: it uses a time zone with DST and rejects implicit cross joins.

    Failed tasks are retried, as on a cluster.
    """
    tmp_dir = tmp_path_factory.mktemp("spark")
    cores = min(os.cpu_count(), 8)
    settings = {
        "spark.master": f"local[{cores},2]",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session(cores, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="module")
def result_of(spark, tables, request):
    """Provide a function that returns a named query's result on the module's ``tables``.

    All queries that the module's tests request through their ``name`` parameter are submitted to a thread pool up front.
    """

    def run_query(name: str) -> pa.Table:
        return get_all_queries()[name](spark, tables).toArrow()

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = [
        test.callspec.params["name"]
        for test in module_tests
        if "result_of" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from shoptrail import workspace
from shoptrail.queries import QUERIES
from shoptrail.session import create_session
from tests.support.awkward_shop import write_edge_case_shop
from tests.support.results import rows
from tests.support.shop import write_shop


@pytest.fixture(scope="session")
def session():
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
    }
    spark = create_session("shoptrail-tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    with workspace.scope(session):
        yield session


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of one test."""
    with ExitStack() as stack:

        def set_conf(key, value):
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def many_tasks(configure):
    """Simulate large inputs with multiple partitions, small Arrow batches and no automatic broadcast joins."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.fixture(scope="session")
def small_shop():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_shop():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_shop", "awkward_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def finished_queries(request, session):
    """Run the queries for a module's selected tests concurrently, since a single query leaves most cores idle."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](session, data_dir)
        return result_df.columns, rows(result_df)

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    cases = [
        (
            test.callspec.params["name"],
            request.getfixturevalue(test.callspec.params["shop"]),
        )
        for test in tests
    ]
    with workspace.scope(session), ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.fixture
def result(finished_queries, name, shop):
    """Return the column names and sorted rows from running query ``name`` on the ``shop`` dataset."""
    return finished_queries[name, shop].result()

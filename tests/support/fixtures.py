"""Pytest fixtures for the shared Spark session and the datasets that queries are tested against."""

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from stillwell.operators.slices import SLICE_ROWS_SETTING
from stillwell.session import build_session
from tests.support.awkward import write_edge_case_tables

# Force small tables through the large-data code paths: disable broadcast joins and split series into slices.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SLICE_ROWS_SETTING: "32",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "stillwell-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes any timestamp arithmetic that is not done in wall-clock time.
            "spark.sql.session.timeZone": "America/Denver",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_as_if_huge(spark):
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_folder():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="session")
def started_queries(request, spark, spark_as_if_huge, sample_folder, awkward_folder):
    """Submit the queries of all selected tests to a thread pool, since planning dominates small queries' runtime."""
    inputs = {
        "sample": (spark, sample_folder),
        "awkward": (spark_as_if_huge, awkward_folder),
    }
    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, dataset): pool.submit(
            lambda query=query, dataset=dataset: query(*inputs[dataset]).toArrow()
        )
        for query, dataset in dict.fromkeys(
            (params["query"], params["folder"]) for params in test_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, query, folder, started_queries):
    """Return the result of the test's ``query`` on its ``folder`` as an Arrow table."""
    return started_queries[query, request.node.callspec.params["folder"]].result()

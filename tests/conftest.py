import os
from pathlib import Path
from typing import NamedTuple

import pytest

from postsieve.plans.registry import run_query
from postsieve.session import build_session
from postsieve.threads import SparkThreads
from tests import samples
from tests.compare import collect_rows


class QueryResult(NamedTuple):
    rows: list[dict]
    output_dir: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession that retries failed tasks once, to mimic retries on a cluster."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A dataset with a few typical rows plus rows covering every edge case."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset with saved models and word lists, but empty mail, line and vector tables."""
    empty_tables = dict.fromkeys(
        ["mail", "train_lines", "test_lines", "feature_rows"], []
    )
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), samples.make_edge_case_tables() | empty_tables
    )


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def started(request, spark, tmp_path_factory):
    """Submit the query of each test in the module that uses :func:`outcome` to a thread pool.

    Queries on small tables spend most of their time between jobs, so several can run concurrently.
    """

    def execute_query(query: str, data_dir: str, output_dir: str) -> QueryResult:
        return QueryResult(
            collect_rows(run_query(query, spark, data_dir, output_dir)), output_dir
        )

    test_cases = [
        (item.callspec.params["query"], item.callspec.params["data_dir"])
        for item in request.session.items
        if item.module is request.module and "outcome" in item.fixturenames
    ]
    pool, futures = SparkThreads(spark, 4), {}
    for query, data_fixture in test_cases:
        key = query, request.getfixturevalue(data_fixture)
        futures[key] = pool.submit(
            execute_query, *key, str(tmp_path_factory.mktemp("output"))
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(started, query, data_dir) -> QueryResult:
    """Return the rows and output directory from running ``query`` on ``data_dir``."""
    return started[query, data_dir].result()

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from shardlog.operators.skew import MIN_SLICE_ROWS_SETTING
from shardlog.queries.catalog import QUERIES
from shardlog.session import create_session
from tests.odd_tables import build_edge_case_tables
from tests.plain import Tables
from tests.support import collect_tuples, write_parquet_atomically

BUILT, EMPTY = "built", "empty"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"run the queries over this folder of TEST_DATA_DIR, or over '{BUILT}' or '{EMPTY}' tables",
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "table_set",
            metafunc.config.getoption("tables", None) or [BUILT, "sf0.01"],
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that sets a Spark config value for the duration of one test."""
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_slices(settings):
    """Lower the minimum slice size so that groups of a few dozen rows are treated as skewed and split."""
    settings(MIN_SLICE_ROWS_SETTING, 2)


@pytest.fixture(scope="session")
def tables(table_set, spark, tmp_path_factory):
    if table_set not in (BUILT, EMPTY):
        return Tables(os.path.join(os.environ["TEST_DATA_DIR"], table_set))
    data_dir = tmp_path_factory.mktemp("tables")
    for name, rows in build_edge_case_tables().items():
        write_parquet_atomically(
            data_dir / f"{name}.parquet", name, rows if table_set == BUILT else []
        )
    return Tables(str(data_dir))


@pytest.fixture(scope="session")
def query_runs(request, table_set, spark, tables):
    """Run the selected tests' queries in a thread pool, since a single query on small tables leaves most cores idle."""
    session = spark.newSession()
    if table_set == BUILT:
        session.conf.set(MIN_SLICE_ROWS_SETTING, 2)

    def run_query(name):
        result_df = QUERIES[name](session, tables.folder)
        return result_df.columns, collect_tuples(result_df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "query" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in dict.fromkeys(params["query"] for params in selected_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(query_runs, query):
    """Return the result rows of the query that the test is parametrized with."""
    return query_runs[query].result()[1]

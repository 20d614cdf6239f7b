"""Shared fixtures. TEST_DATA_DIR must point to the directory with the sf0.001, sf0.01 and sf0.1 sample datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.odd_inputs import EdgeCaseGenerator
from tests.support import arrow_table, records, write_inputs
from tickertide.plans.warehouse import Warehouse
from tickertide.queries.catalog import all_queries
from tickertide.session import build_session
from tickertide.sources.inputs import INPUT_SCHEMAS
from tickertide.sources.tables import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Fail any test that runs an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
        # Use a zone with daylight saving, far from the market's, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Map each dataset name to its input directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    sample_dir = os.environ["TEST_DATA_DIR"]
    input_dir = tmp_path_factory.mktemp("inputs")
    return {
        "small": f"{sample_dir}/sf0.001",
        "medium": f"{sample_dir}/sf0.01",
        "large": f"{sample_dir}/sf0.1",
        "odd": write_inputs(input_dir / "odd", **EdgeCaseGenerator(seed=1).tables()),
        "empty": write_inputs(input_dir / "empty"),
    }


@pytest.fixture(scope="session")
def results(spark, datasets):
    """Yield a function that submits a query to a thread pool, once per dataset, and returns a future of its rows."""
    pool = ThreadPoolExecutor(6)

    @cache
    def submit_query(query, dataset):
        return pool.submit(
            lambda: records(all_queries()[query](spark, datasets[dataset]))
        )

    yield submit_query
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, results, query, dataset):
    """Return the rows of ``query`` on ``dataset``, prefetching results for the module's other selected tests."""
    for item in request.session.items:
        if item.path == request.path and "result" in item.fixturenames:
            results(item.callspec.params["query"], item.callspec.params["dataset"])
    return results(query, dataset).result()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples, given an input table name or a DDL schema."""
    return lambda schema, *rows: spark.createDataFrame(
        arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, tmp_path / "warehouse")


@pytest.fixture
def tables_read(monkeypatch):
    """Return a list that records the input file paths of every ``Table._scan`` call."""
    paths, original_scan = [], Table._scan

    def scan_spy(table, folders):
        df = original_scan(table, folders)
        paths.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "_scan", scan_spy)
    return paths

"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadgauge.schemas import INPUT_SCHEMAS
from roadgauge.session import build_session
from roadgauge.sources.catalog import Database
from tests import odd_rows
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "roadgauge tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Write the smallest sample dataset with synthetic edge-case rows added to every table."""
    edge_cases = odd_rows.tables()
    tables = {
        name: pq.read_table(samples / "sf0.001" / f"{name}.parquet").to_pylist()
        + edge_cases[name]
        for name in INPUT_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture(scope="module")
def start_cases(request):
    """Yield a helper that submits a function for the ``job`` of each selected test in the module.

    On tiny inputs, Spark planning and scheduling dominate, so jobs benefit from a thread pool.
    """
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = [item.callspec.params["job"] for item in module_tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield lambda run_case: {job: pool.submit(run_case, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, str(tmp_path / "database"))

"""Helpers for comparing a job's result with its reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadgauge.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "12GB", "temp_directory": ""}
    ) as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        raise AssertionError(
            _describe_differences(
                actual.select(exact_cols), expected.select(exact_cols)
            )
        )
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-12,
            err_msg=name,
        )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a Spark result matches the output of the reference query."""
    assert_same_rows(result.toArrow(), run_sql(sql, data_dir))


def _describe_differences(actual: pa.Table, expected: pa.Table) -> str:
    with duckdb.connect() as connection:
        connection.register("actual", actual)
        connection.register("expected", expected)
        unexpected = connection.sql(
            "FROM actual EXCEPT ALL FROM expected ORDER BY ALL LIMIT 5"
        )
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual ORDER BY ALL LIMIT 5"
        )
        return (
            f"{actual.num_rows} rows instead of {expected.num_rows}\n"
            f"surplus: {unexpected.fetchall()}\nmissing: {missing.fetchall()}"
        )

"""Helpers for building tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def at(iso_timestamp):
    """Parse an ISO 8601 string without an offset as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def load(data_dir, table_name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def records(df):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that DataFrames, Arrow tables or lists of tuples match in any row order, with a tolerance for floats."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changes):
    """Override Spark session config within a block, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_tuples(rows):
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return [
        tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right

"""Helpers for comparing results as multisets of rows, with each other or with DuckDB reference queries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Count the occurrences of each row, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def run_sql(location: str, query: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query over the plain Parquet tables at `location` and return the connection."""
    conn = duckdb.connect()
    for file in Path(location).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return conn.execute(query)


def assert_matches_sql(actual_df: DataFrame, location: str, query: str) -> None:
    """Assert that columns, types and rows match the query result. Generated surrogate keys only need to be unique."""
    expected = run_sql(location, query)
    rows = actual_df.collect()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower()))
        for name, dtype, *_ in expected.description
    ]
    names = [name for name, _ in expected_dtypes]
    assert [
        column
        for column in actual_df.dtypes
        if column[0] in names or column[0] != "songplay_id"
    ] == expected_dtypes
    if "songplay_id" in actual_df.columns:
        assert len({row.songplay_id for row in rows} - {None}) == len(rows)
    actual_rows = to_multiset([row[name] for name in names] for row in rows)
    expected_rows = to_multiset(expected.fetchall())
    assert (
        actual_rows == expected_rows
    ), f"surplus: {list(actual_rows - expected_rows)[:5]}, missing: {list(expected_rows - actual_rows)[:5]}"

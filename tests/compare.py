"""Helpers for comparing a DataFrame with a DuckDB query over the same data folder."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> int:
    """Assert that the columns, types and multiset of rows match the SQL result. Return the row count."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    expected_table = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    actual_rows = _rows(actual_table)
    expected_rows = _rows(expected_table)
    extra_rows = sorted((actual_rows - expected_rows).elements(), key=repr)
    missing_rows = sorted((expected_rows - actual_rows).elements(), key=repr)
    # Floating-point sums depend on order, so compare the unmatched rows with a tolerance.
    assert len(extra_rows) == len(missing_rows) and all(
        map(_close, extra_rows, missing_rows)
    ), (
        f"{len(extra_rows)} rows only in Spark, such as {extra_rows[:3]}; "
        f"{len(missing_rows)} only in SQL, such as {missing_rows[:3]}"
    )
    return actual_table.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _rows(table: pa.Table) -> Counter:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return Counter(zip(*(column.to_pylist() for column in columns)))


def _close(one: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-11)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(one, other)
    )

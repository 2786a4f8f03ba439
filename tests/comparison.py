"""Helpers for comparing Spark results with reference SQL and expected rows."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.definitions import build_standalone_sql
from panelcast.sources.tables import ALL_TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in ALL_TABLES:
        connection.read_parquet(table.path(data_dir)).create_view(table.name)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return its result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_standalone_sql(name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_list_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    assert [field.type for field in non_list_fields] == [
        expected[field.name].type for field in non_list_fields
    ]
    sort_fields = sorted(
        non_list_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            differences = [pair for pair in pairs if pair[0] != pair[1]]
            assert not differences, f"{field.name}: {differences[:5]}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

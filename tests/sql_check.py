"""Compare a DataFrame with the result of a DuckDB query over the same tables."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.schemas import TABLES

# Floating-point sums are order-dependent, so these columns are compared with a 1e-9 tolerance.
APPROX_COLUMNS = {
    "value_avg",
    "avg_value",
    "kib_per_record",
    "intercept_kib",
    "r_squared",
}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    """Assert that ``result`` matches the query's columns, types and rows, ignoring row order."""
    connection = connect(data_dir)
    actual, expected = connection.from_arrow(result.toArrow()), connection.sql(sql)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    exact_columns = [name for name in actual.columns if name not in APPROX_COLUMNS]
    order_by = ", ".join(f'"{name}"' for name in exact_columns)
    actual, expected = (
        pa.table(relation.order(order_by)) for relation in (actual, expected)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            _assert_same_values(
                name, actual[name].to_pylist(), expected[name].to_pylist()
            )


def _assert_same_values(column_name: str, actual: list, expected: list) -> None:
    for row_index, (actual_value, expected_value) in enumerate(zip(actual, expected)):
        if column_name in APPROX_COLUMNS and None not in (actual_value, expected_value):
            is_equal = math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            )
        else:
            is_equal = actual_value == expected_value or repr(actual_value) == repr(
                expected_value
            )
        assert (
            is_equal
        ), f"{column_name} in row {row_index}: {actual_value!r} instead of {expected_value!r}"

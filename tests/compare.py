"""Helpers for comparing query results against DuckDB reference queries."""

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripgap.sources.tables import SCHEMAS, TRIP_TABLES, table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in (*TRIP_TABLES, *SCHEMAS):
            path = table_path(data_dir, name)
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_rows(actual).columns, _sort_rows(expected).columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            is_coordinate = name.endswith(("_lng", "_lat"))
            tolerance = (
                {"rtol": 0, "atol": 1e-10}
                if is_coordinate
                else {"rtol": 1e-8, "atol": 1e-7 * name.endswith("_m")}
            )
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                err_msg=name,
                **tolerance,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name

"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from supplywarden.plans.statements import build_statement

TOLERANCE = 1e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def expected(data_dir: str, name: str) -> pd.DataFrame:
    """Return the DuckDB result of the library's SQL statement ``name``."""
    return run_sql(data_dir, build_statement(name)).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, in any row order, with floats to ``TOLERANCE``."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, TOLERANCE, TOLERANCE, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            )
            mismatch_index = next(
                index for index, (left, right) in pairs if left != right
            )
            mismatched_rows = [
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs: {mismatched_rows[0]} instead of {mismatched_rows[1]}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.take(
        pc.sort_indices(table, [(name, "ascending") for name in non_float_columns])
    )

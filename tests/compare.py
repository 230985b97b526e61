"""Helpers for comparing Spark results with DuckDB query results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.catalog import build_standalone_sql


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    return pa.table(connect_duckdb(data_dir).sql(statement))


def run_named_sql(data_dir: str | Path, name: str) -> pd.DataFrame:
    """Run a named SQL query and return a pandas DataFrame for brute-force checks."""
    return run_sql(data_dir, build_standalone_sql(name)).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _normalized(actual)
    expected = _normalized(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n-- instead of --\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} of {expected.num_rows} rows"
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n{row}\n-- instead of --\n{expected_row}"
            )


def _normalized(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to Arrow with nullable fields and UTC timestamps, sorting by float columns last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    table = table.cast(
        pa.schema(
            (field.name, utc_type if pa.types.is_timestamp(field.type) else field.type)
            for field in table.schema
        )
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])

"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from earshot.sources.stored import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert pc.is_null(actual_col).equals(
            pc.is_null(expected_col)
        ), f"nulls of {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), field.name
            )

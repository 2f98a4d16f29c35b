"""Helpers for comparing DataFrames with expected rows."""

import numpy as np
import pyarrow as pa
import pytest


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that a DataFrame or Arrow table matches the `expected` dicts, ignoring row order and extra dict keys.

    32-bit floats must match exactly. Doubles use a relative `tolerance`, but an expected zero must be exactly zero.
    """
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    dtypes = {field.name: str(field.type) for field in table.schema}
    exact_cols = [name for name, dtype in dtypes.items() if dtype != "double"]
    approx_cols = [name for name, dtype in dtypes.items() if dtype == "double"]

    def normalize_value(row, name):
        return (
            float(np.float32(row[name]))
            if dtypes[name] == "float" and row[name] is not None
            else row[name]
        )

    def normalize_and_sort(rows):
        rows = [
            {name: normalize_value(row, name) for name in exact_cols + approx_cols}
            for row in rows
        ]
        return sorted(
            rows, key=lambda row: [(value is None, value) for value in row.values()]
        )

    actual = normalize_and_sort(table.to_pylist())
    expected_rows = normalize_and_sort(expected)
    for row, expected_row in zip(actual, expected_rows):
        approx_values = {
            name: pytest.approx(expected_row[name], rel=tolerance, abs=0)
            for name in approx_cols
            if expected_row[name]
        }
        assert row == expected_row | approx_values
    assert len(actual) == len(expected_rows)


def collect_column(df, column, by="seq"):
    """Collect the values of `column`, sorted by the `by` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[by])]

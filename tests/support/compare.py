"""Run DuckDB SQL over a data directory and compare tables regardless of row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiercast.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_table(actual: pa.Table, expected: pa.Table, label: str = "") -> None:
    """Assert that columns, types and rows match, with a tolerance for floating-point values."""
    assert actual.column_names == expected.column_names, label
    assert len(actual) == len(expected), label
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        message = f"{label}: {name}"
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col) == pc.list_value_length(
                expected_col
            ), message
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, message
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), message
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-7, err_msg=message
            )
        else:
            assert actual_col == expected_col, message

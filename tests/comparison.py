"""Helpers for comparing Spark results with DuckDB queries over the same input folder."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.definitions import build_sql_query
from shelfcast.sources.schemas import INPUTS


def run_sql(input_dir: str, query: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``input_dir`` and any additional named Arrow tables."""
    with duckdb.connect() as connection:
        for name in INPUTS:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def run_sql_definition(input_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition and return its result."""
    return run_sql(input_dir, build_sql_query(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        _sort_rows(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])

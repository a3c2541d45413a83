"""Helpers for comparing Spark results with each other and with reference SQL."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring order, with a float tolerance of 1e-9."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            actual_row, expected_row = (
                table.slice(index, 1).to_pylist()[0] for table in (actual, expected)
            )
            raise AssertionError(
                f"{field.name} differs: {actual_row} is not {expected_row}"
            )


def _to_sorted_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    fields = sorted(
        table.schema, key=lambda field: (pa.types.is_floating(field.type), field.name)
    )
    schema = pa.schema((field.name, _normalise_type(field.type)) for field in fields)
    return (
        table.select(schema.names)
        .cast(schema)
        .sort_by([(n, "ascending") for n in schema.names])
    )


def _normalise_type(dtype: pa.DataType) -> pa.DataType:
    return (
        pa.timestamp("us", "UTC")
        if pa.types.is_timestamp(dtype) and dtype.tz
        else dtype
    )

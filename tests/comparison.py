"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from dewline.sources.archive import ARCHIVED_TABLES

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the archived tables it references."""
    with duckdb.connect() as connection:
        for name in ARCHIVED_TABLES:
            if name in sql:
                # Load the table first: Parquet statistics exclude NaN, so predicate pushdown could skip those rows.
                connection.register(
                    "incoming", pq.read_table(Path(data_dir) / f"{name}.parquet")
                )
                connection.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
                connection.unregister("incoming")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding. Null and NaN are distinct."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if (row_index := _first_difference(actual[name], expected[name])) is not None:
            rows = [
                table.slice(row_index, 1).cast(_string_schema(table)).to_pylist()[0]
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs:\n  actual   {rows[0]}\n  expected {rows[1]}"
            )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by floats quantized to a non-decimal step so rounding errors don't reorder rows."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    quantized_columns = [
        pc.floor(pc.multiply(c, math.pi * 1e4))
        for c in table.columns
        if pa.types.is_floating(c.type)
    ]
    sort_keys = pa.table(
        exact_columns + quantized_columns,
        names=[str(i) for i in range(table.num_columns)],
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _first_difference(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> int | None:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        values_match = np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=TOLERANCE,
            atol=TOLERANCE,
            equal_nan=True,
        )
    else:
        values_match = pc.equal(actual, expected).fill_null(True).to_numpy()
    mismatches = np.flatnonzero(~(values_match & nulls_match))
    return int(mismatches[0]) if len(mismatches) else None


def _string_schema(table: pa.Table) -> pa.Schema:
    return pa.schema([(name, pa.string()) for name in table.column_names])

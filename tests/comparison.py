"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ebbmark.schemas import SCHEMAS_BY_TABLE


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS_BY_TABLE:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Floats are compared with a tolerance; null and NaN are distinct."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = (table[field.name] for table in (actual, expected))
        equal = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(field.type):
            equal &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            equal &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        if not equal.all():
            first_mismatch = int(np.argmin(equal))
            actual_row, expected_row = (
                table.slice(first_mismatch, 1).to_pylist()[0]
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{field.name} differs in {np.sum(~equal)} rows, first:\n{actual_row}\n{expected_row}"
            )

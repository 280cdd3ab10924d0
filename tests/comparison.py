"""Comparing a DataFrame with the result of a DuckDB statement."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement over a snapshot, with a view for each of its tables."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Same column names, types and rows, in any order. Doubles may differ by rounding."""
    found = _normalize_table(actual.toArrow())
    wanted = _normalize_table(expected)
    assert found.schema == wanted.schema
    assert found.num_rows == wanted.num_rows
    for name, ours, theirs in zip(found.column_names, found.columns, wanted.columns):
        if pa.types.is_floating(ours.type):
            assert ours.is_null().equals(theirs.is_null()), name
            np.testing.assert_allclose(
                ours, theirs, rtol=1e-11, atol=1e-12, err_msg=name
            )
        else:
            assert ours.equals(theirs), name


def _normalize_table(table: pa.Table) -> pa.Table:
    table = pa.table(
        {
            field.name: table[field.name].cast(_normalize_type(field.type))
            for field in table.schema
        }
    )
    sortable = [field for field in table.schema if not pa.types.is_list(field.type)]
    sortable.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sortable])


def _normalize_type(kind: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(kind):
        return pa.timestamp("us")
    return pa.list_(kind.value_type) if pa.types.is_list(kind) else kind

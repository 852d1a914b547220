"""Comparing a query's result with what DuckDB computes from the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.sources.inputs import INPUT_SCHEMAS, input_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(input_path(data_dir, name)).create(name)
        return connection.sql(sql).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the exact columns first, so that rounding errors cannot reorder the rows."""
    sortable = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sortable.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sortable])


def _normalize_type(column_type: pa.DataType) -> str:
    return (
        f"list<{column_type.value_type}>"
        if pa.types.is_list(column_type)
        else str(column_type)
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Same columns, types and rows in any order; doubles may differ by rounding errors."""
    actual = _sort_for_comparison(actual.toArrow())
    expected = _sort_for_comparison(
        expected if isinstance(expected, pa.Table) else expected.toArrow()
    )
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        ours, theirs = actual[name], expected[name]
        if pa.types.is_floating(ours.type):
            assert ours.is_null().equals(theirs.is_null()), name
            np.testing.assert_allclose(
                ours.to_numpy(), theirs.to_numpy(), rtol=1e-9, atol=1.1e-9, err_msg=name
            )
        else:
            differing = [
                pair
                for pair in zip(ours.to_pylist(), theirs.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not differing
            ), f"{name}: {len(differing)} values differ, such as {differing[:3]}"

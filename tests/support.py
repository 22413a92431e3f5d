"""Helpers for building small DataFrames and comparing results. All test data is synthetic."""

from datetime import date

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.periods import month_start
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.tables import Sources


def month(number):
    """Return the first day of the month ``number`` months after January 2024."""
    return month_start(date(2024, 1, 1), number)


def table(ddl, rows):
    """Create a DataFrame from tuples or dicts. Dicts may omit columns, and dates may be strings."""
    schema = StructType.fromDDL(ddl)
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    columns = {}
    for field in to_arrow_schema(schema):
        values = [record.get(field.name) for record in records]
        if pa.types.is_decimal(field.type) or pa.types.is_temporal(field.type):
            string_values = [None if value is None else str(value) for value in values]
            columns[field.name] = pa.array(string_values, pa.string()).cast(field.type)
        else:
            columns[field.name] = pa.array(values, field.type)
    return SparkSession.active().createDataFrame(pa.table(columns), schema)


def source(name, rows):
    return table(SCHEMAS[name], rows)


def sources(**tables):
    """Build ``Sources`` from the given rows per table; all other tables are empty."""
    return Sources(lambda name: source(name, tables.get(name, [])))


def values(df, column, *order_by):
    """Collect one column as a list, optionally sorted by ``order_by``."""
    return [
        row[column] for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def collect_by_key(df, key, *columns):
    """Return a dict mapping each key to its row or the selected columns. Keys must be unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {
        row[key]: tuple(row[name] for name in columns) if columns else row
        for row in rows
    }


def collect_sorted_tuples(df, *columns):
    """Collect rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate(expression, data_type, inputs):
    """Evaluate an expression on ``inputs``, exposed as a column ``x`` of the given type."""
    df = table(f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables are equal within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_column = actual[field.name]
        expected_column = expected[field.name]
        assert (
            field not in scalar_fields or actual_column.type == expected_column.type
        ), field.name
        if pa.types.is_floating(field.type):
            assert actual_column.is_null().equals(expected_column.is_null()), field.name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_column.to_pylist() == expected_column.to_pylist(), field.name

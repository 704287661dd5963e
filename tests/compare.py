"""Helpers for comparing DataFrames against DuckDB query results or explicit expected rows."""

import io
from contextlib import redirect_stdout

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.queries.common_sql import valid_rows_sql
from skyledger.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def kept_rows(data_dir: str) -> pd.DataFrame:
    """Return an archive's rows with a city and a valid date, using DuckDB. Nulls become NaN."""
    return run_sql(f"WITH {valid_rows_sql()} FROM kept", data_dir).to_pandas()


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    actual = df.toArrow()
    records = [dict(zip(df.columns, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema))


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_rows(actual.toArrow(), expected.toArrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and unordered rows (null != NaN, float tolerance 1e-9)."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name in float_columns:
            assert pc.is_null(actual[name]).equals(pc.is_null(expected[name])), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(
                actual[name].cast(pa.string()), expected[name].cast(pa.string())
            )
            raise AssertionError(
                f"{name}: {next(pair for pair in pairs if pair[0] != pair[1])}"
            )

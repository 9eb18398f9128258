"""Helpers for comparing Spark results with Python values and DuckDB query results."""

import io
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pitlake.scratch import Scratch
from pitlake.session import session_settings


def rows_of(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def assert_rows_equal(df: DataFrame, *expected: tuple) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order. Timestamps are compared as instants."""
    rows = (
        [value.astimezone() if isinstance(value, datetime) else value for value in row]
        for row in df.collect()
    )
    assert Counter(map(tuple, rows)) == Counter(expected)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    untruncated_metadata = session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    )
    with untruncated_metadata, redirect_stdout(io.StringIO()) as stdout:
        df.collect()
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def stored_steps() -> Iterator[list[tuple[str, int]]]:
    """Record the physical plan and row count of every scratch table materialized inside the ``with`` block."""
    steps, original_store = [], Scratch.store

    def store_and_record(scratch: Scratch, df: DataFrame) -> DataFrame:
        stored_df = original_store(scratch, df)
        row_count = sum(
            pq.read_metadata(path).num_rows for path in stored_df.inputFiles()
        )
        steps.append((df._jdf.queryExecution().executedPlan().toString(), row_count))
        return stored_df

    with patch.object(Scratch, "store", store_and_record):
        yield steps


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the exported tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (sorted(unexpected, key=repr)[:3], sorted(missing, key=repr)[:3]) == ([], [])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _to_row_multiset(table: pa.Table) -> Counter:
    def normalize(value: object) -> object:
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.11g}")
        return value

    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return Counter(zip(*(map(normalize, column.to_pylist()) for column in columns)))

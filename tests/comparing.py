"""Compare Spark results with each other, or with plain SQL run by DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from funnelworks import plain_sql
from funnelworks.sources.schemas import LOOKUP_TABLES, RAW_TABLES
from funnelworks.sources.tables import table_path

DUCKDB_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view on each input table."""
    conn = duckdb.connect()
    for spec in (*RAW_TABLES, *LOOKUP_TABLES):
        path = Path(table_path(data_dir, spec))
        conn.sql(
            f"CREATE VIEW {spec.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def fetch_sql_rows(data_dir: str, query: str, *statement_names: str) -> list[tuple]:
    """Return the rows of `query`, which may read the input tables and the results of the named SQL statements."""
    with connect(data_dir) as conn:
        for name in statement_names:
            conn.sql(f"CREATE TABLE {name} AS {plain_sql.build_statement(name)}")
        return conn.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = _to_hashable_rows(actual)
    expected = _to_hashable_rows(expected)
    extra = sorted(
        (Counter(actual) - Counter(expected)).elements(), key=_sort_key_without_floats
    )
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_sort_key_without_floats
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {extra[:3]} vs {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, column types and rows as the SQL result."""
    with connect(data_dir) as conn:
        result = conn.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        schema = [
            (name, DUCKDB_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ]
        assert df.dtypes == schema, f"{df.dtypes} != {schema}"
        assert_same_rows(df, result.fetchall())


def _to_hashable_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    ]


def _sort_key_without_floats(row: tuple) -> str:
    return repr([None if isinstance(value, float) else value for value in row])


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted

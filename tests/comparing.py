"""Helpers for comparing DataFrames with expected rows and with their SQL specifications."""

import io
import json
import math
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import DataFrame

from meteolake.sources.dataset import TABLES, table_path
from tests.specifications import specification_sql, with_views

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# JSON string columns, compared regardless of key order and formatting.
JSON_COLUMNS = {
    "ingest_stamp": "doc",
    "ingest_outcomes": "doc",
    "staging_upsert": "value",
    "stream_raw_append": "_airbyte_data",
}
# Processing-time columns, excluded from comparison.
CLOCK_COLUMNS = {"stream_raw_append": "_airbyte_emitted_at"}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def run_sql(data_dir, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may use the specifications' shared views."""
    return connect_duckdb(data_dir).sql(with_views(query)).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [
            (0,) if value is None else (1,) if isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact, [round(value, 5) for value in row if isinstance(value, float)]

    return sorted(tuples, key=sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def _row_matches(row: tuple, candidates: list[tuple]) -> bool:
    return all(
        any(_is_close(value, x) for x in allowed)
        for value, *allowed in zip(row, *candidates, strict=True)
    )


def assert_same_rows(actual: Iterable[tuple], *expected: Iterable[tuple]) -> None:
    """Assert rows are equal in any order, within float tolerance. Each value may match any `expected` variant."""
    actual, variants = _sort_rows(actual), [_sort_rows(variant) for variant in expected]
    mismatches = [
        (row, candidates[0])
        for row, *candidates in zip(actual, *variants)
        if not _row_matches(row, candidates)
    ]
    assert not mismatches[:3]
    assert len(actual) == len(variants[0])


def assert_meets_specification(query_name: str, result: DataFrame, data_dir) -> None:
    """Assert that the result's schema and rows match the query's SQL specification run on the same tables."""
    connection = connect_duckdb(data_dir)
    sql = specification_sql(query_name)
    result = result.drop(CLOCK_COLUMNS.get(query_name, ""))
    relation = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert result.dtypes == list(zip(relation.columns, expected_types))

    def normalise_row(row: tuple) -> tuple:
        return tuple(
            (
                json.dumps(json.loads(value, parse_int=float), sort_keys=True)
                if column == JSON_COLUMNS.get(query_name) and value is not None
                else value
            )
            for column, value in zip(relation.columns, row)
        )

    # Summation order can push a mean to either side of a rounding tie, so accept both rounded values.
    statements = dict.fromkeys(
        sql.replace("round_even(", f"round_even({epsilon} + ")
        for epsilon in ("1e-9", "-1e-9")
    )
    expected = [
        map(normalise_row, connection.sql(statement).fetchall())
        for statement in statements
    ]
    assert_same_rows(map(normalise_row, result.collect()), *expected)

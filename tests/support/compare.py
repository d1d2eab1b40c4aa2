"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.schemas import INPUT_TABLES


def run_in_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result of `sql`.

    Doubles are compared with a tolerance because summation order can differ.
    """
    expected = run_in_duckdb(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()

    actual_rows, expected_rows = (
        _sorted_rows(table) for table in (actual.toArrow(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset of tuples, converting arrays and structs to tuples too."""
    return Counter(_to_hashable(row) for row in df.collect())


def _to_hashable(value: object) -> object:
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [(i, v) for i, v in enumerate(row) if isinstance(v, float)]

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return found == wanted

"""Helpers for running reference SQL on a directory of input tables and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from closecast.plans.sql import with_shared_ctes
from closecast.schemas import INPUT_SCHEMAS

TOLERANCE = 1e-9


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run ``query`` in DuckDB and return the result. The query may start with a ``-- uses:`` line."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(with_shared_ctes(query)).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so that floating-point error does not misalign the compared rows."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

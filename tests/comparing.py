"""Helpers for order-insensitive result comparison with a floating-point tolerance."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def rows_of(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps normalized to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(map(_normalize_value, row)) for row in result]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, folder: str) -> None:
    """Assert that `result` has the same columns, types and rows as the DuckDB query's output."""
    actual = result.toArrow()
    expected = run_sql(query, folder)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual, expected)


def get_physical_plan(result: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    if isinstance(value, (dict, list)):
        return (1, repr(value))
    return (0,) if value is None else (1, value)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b

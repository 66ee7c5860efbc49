"""Helpers for running SQL on DuckDB and comparing results regardless of row order."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbwatch.schemas import TABLE_SCHEMAS
from curbwatch.sources.tables import table_path


def run_sql(statement: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a SQL statement on DuckDB, with the tables in `data_dir` and any `extra_tables` registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps converted to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples."""
    return sorted(
        (tuple(record.values()) for record in collect_records(result)), key=_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def great_circle_m(lat1, lon1, lat2, lon2):
    """Return the haversine distance in metres between coordinates given as scalars or arrays."""
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value)
        for value in (None if isinstance(v, float) else v for v in row)
    ]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return non_float_keys, [value is None for value in row], float_keys


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted

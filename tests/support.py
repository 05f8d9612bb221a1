"""Test helpers for locating input tables and comparing results."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def data_folder(name: str) -> str:
    """Return the path to a test dataset, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.default_connection()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def snapshot_parquet_files(folder: Path) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every Parquet file under `folder`."""
    file_stats = {path: path.stat() for path in folder.rglob("*.parquet")}
    return {path: (stat.st_size, stat.st_mtime_ns) for path, stat in file_stats.items()}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match, ignoring order and allowing for floating-point error."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    columns: list[tuple[str, str]], rows: list[tuple], sql: str, data_dir: str
) -> None:
    """Assert that a result matches the schema and rows of a DuckDB query."""
    expected = run_sql(sql, data_dir)
    types = [
        _DUCKDB_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert columns == list(zip(expected.columns, types))
    assert_same_rows(rows, expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values first so that floating-point error does not misalign rows."""
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    rounded = [
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    ]
    return non_numeric, [
        (0, 0) if not isinstance(n, (int, float)) else (1, n) for n in rounded
    ]

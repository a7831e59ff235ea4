"""Helpers for comparing Spark results with DuckDB, ignoring row and column order."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from lossrun.schemas import TABLE_SCHEMAS
from lossrun.specifications import load_specification


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            file_pattern = f"{path}/**/*.parquet" if path.is_dir() else path
            source = f"read_parquet('{file_pattern}', hive_partitioning = false)"
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {source}")
    return connection


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return repr(exact_values), [
        round(value, 4) for value in row if isinstance(value, float)
    ]


def is_close(left, right) -> bool:
    """Return whether two values are equal, using a tolerance of 1e-9 for floats."""
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that the rows match in any order, using a tolerance of 1e-9 for floats."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(want) and all(
            map(is_close, got, want)
        ), f"{got} != {want}"


def assert_meets_specification(
    result: DataFrame, name: str, folder: str | Path
) -> None:
    """Assert that ``result`` matches the columns, types and rows of SQL specification ``name``."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(load_specification(name)).to_arrow_table()
    actual = result.toArrow()
    types = [
        {field.name: field.type for field in table.schema}
        for table in (actual, expected)
    ]
    assert types[0] == types[1], set(types[0].items()) ^ set(types[1].items())
    rows = [
        list(zip(*[table[column].to_pylist() for column in actual.column_names]))
        for table in (actual, expected)
    ]
    assert_same_rows(*rows)


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written in this context, since a job's result shows only the last."""
    captured_dfs: list[DataFrame] = []

    def capturing_init(writer, df, original_init=DataFrameWriter.__init__):
        captured_dfs.append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capturing_init):
        yield captured_dfs

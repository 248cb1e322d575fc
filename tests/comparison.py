"""Helpers for comparing a job's output with the result of its reference SQL query."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from staycast.sql_statements import expand_references


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(expand_references(query)))


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    return sorted(
        zip(*(table[name].to_pylist() for name in columns), strict=True), key=_sort_key
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_columns),
        _sorted_rows(expected, sort_columns),
        strict=True,
    ):
        if actual_row != expected_row:
            cells = zip(sort_columns, actual_row, expected_row, strict=True)
            differences = {name: pair for name, *pair in cells if not _is_close(*pair)}
            assert not differences, f"Row {actual_row[:4]} differs in {differences}"


def brute_force_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )

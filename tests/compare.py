"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

import math
import statistics
from collections import defaultdict
from pathlib import Path

import duckdb

from moodmill.sources.tables import SCHEMAS


def query_rows(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def query_records(data_dir, sql):
    """Run a DuckDB query and return its rows as dictionaries."""
    columns, rows = query_rows(data_dir, sql)
    return [dict(zip(columns, row)) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df, data_dir, sql):
    """Assert that a DataFrame has the same columns and rows as the SQL query's result."""
    columns, rows = query_rows(data_dir, sql)
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), rows)


def macro_recall(pairs):
    """Compute macro-averaged recall from (actual, predicted) pairs."""
    correct_by_class = defaultdict(list)
    for actual, predicted in pairs:
        correct_by_class[actual].append(actual == predicted)
    return statistics.fmean(map(statistics.fmean, correct_by_class.values()))


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float | list)], repr(
        row
    )


def _is_close(ours, theirs):
    if isinstance(ours, list | tuple) and isinstance(theirs, list | tuple):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return type(ours) is type(theirs) and ours == theirs

"""Helpers for comparing DataFrames with expected rows or DuckDB query results."""

from collections.abc import Iterable
from contextlib import redirect_stdout
from decimal import Decimal
from io import StringIO
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from forecourt.queries.layers_sql import with_ctes


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns), strict=True))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (0,) if value is None else (1, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return [*exact_keys, *((1, value) for value in row if isinstance(value, float))]

    return sorted(map(tuple, rows), key=sort_key)


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on a directory's Parquet tables and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.sql(with_ctes(query))
        return result.columns, in_order(result.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = in_order(actual)
    expected = in_order(expected)
    for found, wanted in zip(actual, expected, strict=False):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    assert_same_rows(sorted_rows(df), expected)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's ``explain`` output as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def money(amount: str | int | None) -> Decimal | None:
    """Convert an amount to Decimal, preserving None."""
    return None if amount is None else Decimal(amount)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted

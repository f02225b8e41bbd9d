"""Helpers for comparing query results regardless of row order."""

import math

import duckdb
from pyspark.sql import DataFrame

from tests.support.tables import INPUT_TABLES
from tillbook.plain_sql import get_sql_statements


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_reference_sql(job_name: str, data_dir: str) -> list[dict]:
    """Run a job's reference SQL in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(get_sql_statements()[job_name])
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates. Extra fields in expected rows are ignored."""
    columns = actual.columns

    def sort_rows(rows: list[dict]) -> list[tuple]:
        values = [tuple(row[column] for column in columns) for row in rows]
        return sorted(
            values,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual_rows = sort_rows(collect_rows(actual))
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"\ncolumns {columns}\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)

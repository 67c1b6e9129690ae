"""Helpers for comparing results against DuckDB as multisets of rows."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from repoledger.plans.definitions import load_sql_definitions, written_out
from repoledger.sources.tables import SCHEMAS


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def query_with_shared_sql(sql: str, data_dir: str) -> list[tuple]:
    """Return the rows of a query that may use the SQL definitions' shared expressions and macros."""
    return collect_rows(run_duckdb_query(written_out(sql), data_dir))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps and floats rounded to 12 significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(map(_normalize_value, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Report a sample of mismatches."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(tuple(map(_normalize_value, row)) for row in expected)
    extra, missing = (
        sorted(difference, key=repr)
        for difference in (
            actual_counts - expected_counts,
            expected_counts - actual_counts,
        )
    )
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus rows {extra[:3]}\n{len(missing)} missing rows {missing[:3]}"
        )


def assert_matches_sql(actual: pa.Table, job_name: str, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as its SQL definition."""
    expected = run_duckdb_query(load_sql_definitions()[job_name], data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, collect_rows(expected))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value

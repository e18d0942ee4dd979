"""Helpers for comparing Spark results with reference SQL and expected rows."""

import math
from operator import itemgetter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from evenkeel.sources.schemas import LANDING_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each landing table."""
    connection = duckdb.connect()
    for table in LANDING_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> int:
    """Assert that ``df`` and ``sql`` have the same schema and rows, ignoring row order. Return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        expected_rows = expected.fetchall()
    assert_same_rows(df.collect(), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal in any order, with a tolerance on doubles to allow for summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"\n{got}\n{wanted}"
    assert len(actual) == len(expected)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples with nulls first, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect ``df`` into a dict indexed by its unique key. Composite keys are tuples."""
    rows = df.collect()
    rows_by_key = {itemgetter(*key_columns)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame, column: str) -> int:
    """Count the shuffles in the plan of ``df`` that include ``column``. Materialized data counts as a source."""
    plan = df._jdf.queryExecution().executedPlan()
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    count = 0
    while stack:
        node = stack.pop()
        count += node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return count


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows that its scans decode. The plan must not contain shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [(v is not None, v) for v in row if not isinstance(v, float)]
        return [(is_not_null, type(v).__name__, v) for is_not_null, v in non_floats], [
            float(f"{v:.9g}") for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted

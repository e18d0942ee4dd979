"""Helpers for working with DataFrame columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise ``ValueError`` listing any ``required_cols`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in required_cols if name not in present]
    if missing:
        raise ValueError(f"{dataset_name} lacks required columns: {', '.join(missing)}")


def evaluate_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    When Catalyst pushes a filter below a projection, it inlines the projected expression at
    every reference. It does not do this for generator output, while filters on the other
    columns are still pushed down to the scan.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")

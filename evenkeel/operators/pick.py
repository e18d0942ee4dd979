"""Deduplicate to one row per key, using an aggregate so that hot keys are reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenkeel.functions import named


def latest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by the ``order`` columns."""
    return _select_row_per_key(df, key, order, "max_by")


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key, ordered by the ``order`` columns."""
    return _select_row_per_key(df, key, order, "min_by")


def _select_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(name for name in df.columns if name not in key)
    agg_exprs = named(
        _row=f"{agg_func}(struct({value_cols}), struct({', '.join(order)}))"
    )
    return df.groupBy(*key).agg(*agg_exprs).select(*key, "_row.*")

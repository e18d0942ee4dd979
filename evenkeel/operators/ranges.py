"""Range filters that let lookups skip files and pages through predicate pushdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64
_NUM_BUCKETS = 4096


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that matches every value of ``column`` in ``df`` and few others.

    The column must hold non-null integers or timestamps. Its values are split at the widest gaps into
    at most ``MAX_RANGES`` ranges, so a few late-arriving rows do not force a scan of everything in between.
    """
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    value = F.unix_micros(column) if is_timestamp else F.col(column)
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return F.lit(False)
    buckets = df.groupBy(
        F.floor(value / ((max_value - min_value) // _NUM_BUCKETS + 1))
    ).agg(F.min(value), F.max(value))
    lows, highs = zip(*sorted(row[1:] for row in buckets.collect()), strict=True)
    split_points = sorted(
        sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])[
            : MAX_RANGES - 1
        ]
    )
    literal = "timestamp_micros({})" if is_timestamp else "{}"
    return F.expr(
        " OR ".join(
            f"{column} >= {literal.format(lows[start])} AND {column} <= {literal.format(highs[stop - 1])}"
            for start, stop in zip(
                [0, *split_points], [*split_points, len(lows)], strict=True
            )
        )
    )

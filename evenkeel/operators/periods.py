"""Split a long history into consecutive periods so it can be loaded in restartable batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_periods(
    df: DataFrame, timestamp_col: str, num_periods: int
) -> list[DataFrame]:
    """Split ``df`` by ``timestamp_col`` into at most ``num_periods`` time ranges of equal length."""
    if num_periods < 1:
        raise ValueError(f"periods must be at least 1, not {num_periods}")
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(timestamp_col)), F.unix_micros(F.max(timestamp_col))
    ).first()
    if min_micros is None:
        return []
    period_micros = (max_micros - min_micros) // num_periods + 1
    return [
        df.filter(
            f"{timestamp_col} >= timestamp_micros({start}) "
            f"AND {timestamp_col} < timestamp_micros({start + period_micros})"
        )
        for start in range(min_micros, max_micros + 1, period_micros)
    ]

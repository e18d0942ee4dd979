"""Exact ranks and running totals for groups too large for a single task.

Each group is range-partitioned into buckets by its sort key. Buckets are summed independently, and
only their totals (two buckets per shuffle partition) are combined in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.operators.reuse import checkpoint


def seeded_fraction(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudorandom value in [0, 1) by hashing the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tiebreak_cols: Sequence[str],
    amount: str | None = None,
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the group's preceding rows, and the group's ``total``.

    Rows are ordered by ``order_col``, which should be uniformly distributed from 0 to 1, and then by
    ``tiebreak_cols``. Without ``amount``, each row counts as 1, so ``before`` is a zero-based row number.
    Null is treated as a regular group key.
    """
    num_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    increment = F.col(amount) if amount else F.lit(1)
    bucket_key = F.struct(
        F.struct(*group_cols).alias("group"),
        F.floor(F.col(order_col) * num_buckets).alias("bucket"),
    )
    bucketed = checkpoint(df).withColumn("cell", bucket_key)

    group_window = Window.partitionBy("cell.group")
    bucket_offsets = (
        bucketed.groupBy("cell")
        .agg(F.sum(increment).alias("own"))
        .select(
            "cell",
            (
                F.sum("own").over(group_window.orderBy("cell.bucket")) - F.col("own")
            ).alias("cell_start"),
            F.sum("own").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("cell")
        .orderBy(order_col, *tiebreak_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumn("before", F.sum(increment).over(running_window) - increment)
        .join(bucket_offsets, "cell")
        .withColumn("before", F.col("cell_start") + F.col("before"))
        .drop("cell", "cell_start")
    )

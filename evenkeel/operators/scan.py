"""Skew-resistant running aggregates that spread each key across multiple tasks.

A window partitioned by account or ticker sends all rows of a hot key to one task. ``prefix_scan``
splits each key into blocks instead. It aggregates each block into a summary row, runs the window
over the summaries, and adds one carry row to each block to account for the other blocks.
The result is identical to that of a plain window. Lag, lead, row numbers, as-of joins and
interval counts are all built on it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from evenkeel.functions import named
from evenkeel.functions.clock import HOUR, MINUTE

NUM_HASH_BLOCKS = 4096


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows, the following rows or all rows of a key."""

    aggregate: Literal["min", "max", "sum"]
    value: str
    span: Literal["before", "after", "all"]

    def over(
        self, column: str, partition_by: Sequence[str], order: Sequence[str]
    ) -> str:
        """Build the SQL window expression. Rows with ``_carried`` set sort first in both directions."""
        partition_clause = (
            f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
        )
        if self.span == "all":
            return f"{self.aggregate}(IF(_carried, {column}, NULL)) OVER ({partition_clause})"
        direction = "ASC" if self.span == "before" else "DESC"
        order_terms = ", ".join(f"{term} {direction}" for term in order)
        return (
            f"{self.aggregate}({column}) OVER ({partition_clause} ORDER BY _carried DESC, {order_terms} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )


def max_before(value: str) -> RunningAggregate:
    """Maximum of ``value`` over preceding rows; acts as a lag for a struct that starts with the sort columns."""
    return RunningAggregate("max", value, "before")


def sum_before(value: str) -> RunningAggregate:
    """Sum of ``value`` over preceding rows."""
    return RunningAggregate("sum", value, "before")


def min_after(value: str) -> RunningAggregate:
    """Minimum of ``value`` over following rows; acts as a lead for a struct that starts with the sort columns."""
    return RunningAggregate("min", value, "after")


def min_overall(value: str) -> RunningAggregate:
    """Minimum of ``value`` over all rows of the key."""
    return RunningAggregate("min", value, "all")


def max_overall(value: str) -> RunningAggregate:
    """Maximum of ``value`` over all rows of the key."""
    return RunningAggregate("max", value, "all")


def sum_overall(value: str) -> RunningAggregate:
    """Sum of ``value`` over all rows of the key."""
    return RunningAggregate("sum", value, "all")


def get_block_seconds(spark: SparkSession) -> int:
    """Return a time block length short enough to spread a trading day across all shuffle partitions.

    The minimum is one minute, which caps each key at 525,600 summary rows per year of data.
    """
    return max(8 * HOUR // int(spark.conf.get("spark.sql.shuffle.partitions")), MINUTE)


def prefix_scan(
    rows: DataFrame,
    key: Sequence[str],
    block: str,
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to ``rows``. An aggregate is null when its window frame has no values.

    ``block`` must be a SQL expression that is non-decreasing with respect to ``order``.
    """
    tagged_df = rows.select(
        "*",
        *named(
            _block=block,
            _carried="false",
            **{name: agg.value for name, agg in columns.items()},
        ),
    )
    block_summaries = tagged_df.groupBy(*key, "_block").agg(
        *named(
            _carried="true",
            **{name: f"{agg.aggregate}({name})" for name, agg in columns.items()},
        )
    )
    cross_block_exprs = {
        name: agg.over(name, key, ["_block"]) for name, agg in columns.items()
    }
    within_block_exprs = {
        name: agg.over(name, [*key, "_block"], order) for name, agg in columns.items()
    }
    carry_df = block_summaries.select(
        *key, "_block", "_carried", *named(**cross_block_exprs)
    ).filter(" OR ".join(f"{name} IS NOT NULL" for name in columns))
    return (
        tagged_df.unionByName(carry_df, allowMissingColumns=True)
        .select(*rows.columns, "_carried", *named(**within_block_exprs))
        .filter("NOT _carried")
        .drop("_carried")
    )


def prefix_scan_by_time(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Run ``prefix_scan`` with time-based blocks. The first ``order`` term must be a timestamp."""
    block = f"unix_seconds({order[0]}) DIV {get_block_seconds(rows.sparkSession)}"
    return prefix_scan(rows, key, block, order, **columns)


def with_key_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add whole-key aggregates with ``prefix_scan``, salting each key by a hash of ``salt_cols``."""
    return prefix_scan(
        rows,
        key,
        f"pmod(hash({', '.join(salt_cols)}), {NUM_HASH_BLOCKS})",
        [],
        **columns,
    )


def with_totals(
    rows: DataFrame, key: Sequence[str], salt_cols: Sequence[str], **totals: str
) -> DataFrame:
    """Add the per-key sum of each ``totals`` expression to every row."""
    return with_key_aggregates(
        rows, key, salt_cols, **{name: sum_overall(sql) for name, sql in totals.items()}
    )

"""Compaction of the trade log, which accumulates a few small files on every pass of the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.clock import kst_date
from evenkeel.ledger.gate import DEFAULT_RULE, GateRule
from evenkeel.ledger.log import TradeLog
from evenkeel.operators.reuse import checkpoint


def compact_log(log: TradeLog, rule: GateRule = DEFAULT_RULE) -> DataFrame:
    """Compact and deduplicate closed partitions, and return row and file counts per date before and after.

    A partition is closed once it is outside the gate's lookback window, measured from the latest log row.
    Other partitions are left untouched. Readers already deduplicate identical rows, so their results do not change.
    """
    latest_date = log.read().selectExpr(kst_date("max(update_dt)")).first()[0]
    is_closed = F.col("reg_date") <= F.date_sub(F.lit(latest_date), rule.lookback_days)
    before = checkpoint(log.table.sizes()).toDF(
        "reg_date", "rows_before", "files_before"
    )
    log.table.compact(is_closed, order=["account_id", "update_dt"])
    after = checkpoint(log.table.sizes()).toDF("reg_date", "rows_after", "files_after")
    return (
        after.join(before, "reg_date", "left")
        .fillna(0)
        .select(
            "reg_date",
            is_closed.alias("is_closed"),
            "rows_before",
            "rows_after",
            "files_before",
            "files_after",
        )
    )

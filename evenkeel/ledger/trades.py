"""Clean trades: legacy and current trade rows normalised to one schema, used by all history reports.

Rows with the same ``account_id`` and ``update_dt`` form a *load*, the output of one run.
"""

from pyspark.sql import DataFrame

from evenkeel.functions import named
from evenkeel.functions.clock import kst_date
from evenkeel.functions.numbers import finite_or_zero
from evenkeel.sources.files import empty_dataframe
from evenkeel.sources.schemas import LANDING_SCHEMAS
from evenkeel.sources.tables import SnapshotTable
from evenkeel.sources.workspace import Workspace

LOAD_KEY = ["account_id", "update_dt"]
DIRECTION = "CASE required_transaction WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END"
_MEASURES = (
    "weight",
    "current_price",
    "current_quantity",
    "current_value",
    "current_pct",
)


def get_migrated_trades_table(workspace: Workspace) -> SnapshotTable:
    """Return the materialised clean trades table. Reports that read it can skip deduplication."""
    schema = clean_trades(
        empty_dataframe(workspace.spark, LANDING_SCHEMAS["trade_log"])
    ).schema
    return SnapshotTable(
        workspace.spark,
        workspace.path("clean_trades"),
        schema,
        partition_by="trade_date",
    )


def clean_trades(log: DataFrame) -> DataFrame:
    """Return the log's deduplicated trade rows, with missing or non-finite numbers replaced by 0.

    Legacy rows have only ``transaction_quantity``, which is used as both the requested and the filled
    quantity. ``trade_date`` is derived from the timestamp because ``reg_date`` can be wrong.
    """
    return (
        log.filter("(row_type IS NULL OR row_type = 'trade') AND ticker IS NOT NULL")
        .distinct()
        .select(
            *LOAD_KEY,
            *named(
                trade_date=kst_date("update_dt"),
                run_id="run_id",
                is_legacy="row_type IS NULL",
            ),
            "ticker",
            "category_1",
            *named(
                **{name: finite_or_zero(name) for name in _MEASURES},
                direction=DIRECTION,
                required_quantity="coalesce(required_quantity, 0)",
                requested_quantity="coalesce(requested_quantity, transaction_quantity, 0)",
                filled_quantity="coalesce(filled_quantity, transaction_quantity, 0)",
                outcome="struct(skipped_reason, is_success, response_msg)",
            ),
        )
        .select(
            "*",
            *named(
                after_quantity="current_quantity + direction * double(filled_quantity)",
                traded_value="filled_quantity * current_price",
            ),
            "outcome.*",
        )
        .drop("outcome")
    )

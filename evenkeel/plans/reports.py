"""Post-run account reports and manual trade lists for retirement accounts."""

from pyspark.sql import DataFrame

from evenkeel.broker.balances import CASH_TICKER
from evenkeel.functions import named
from evenkeel.ledger.trades import DIRECTION
from evenkeel.operators.columns import require_columns

IS_STOCK = f"ticker != '{CASH_TICKER}'"
DISPLAY_NAME = "coalesce(stock_nm, ticker)"

TOTALS_COLUMNS = (
    "stocks_before",
    "cash_before",
    "before_total",
    "stocks_after",
    "cash_after",
    "after_total",
    "buys_filled",
    "sells_filled",
)
MANUAL_PLAN_COLUMNS = (
    "request_id",
    "ticker",
    "required_transaction",
    "required_quantity",
    "weight",
    "current_pct",
)


def with_run_totals(results: DataFrame) -> DataFrame:
    """Add per-line ``after_value`` and per-request ``TOTALS_COLUMNS``. Requires a ``closing_cash`` column.

    Only filled quantities affect values; legacy results store them as ``transaction_quantity``. Opening
    and closing cash both use the broker's D+2 balance, so fees appear as a difference between the totals.
    """

    def sum_per_request(condition: str, value: str) -> str:
        return f"sum(IF({IS_STOCK} AND {condition}, {value}, 0)) OVER (PARTITION BY request_id)"

    if "filled_quantity" not in results.columns:
        results = results.withColumnRenamed("transaction_quantity", "filled_quantity")
    after_value = f"coalesce(current_value, 0) + coalesce({DIRECTION} * filled_quantity * current_price, 0)"
    return (
        results.drop("cash_before", "cash_after")
        .select(
            "*",
            *named(
                cash_before="cash", cash_after="closing_cash", after_value=after_value
            ),
        )
        .select(
            "*",
            *named(
                stocks_before=sum_per_request("true", "current_value"),
                stocks_after=sum_per_request("true", "after_value"),
                buys_filled=sum_per_request(
                    "filled_quantity > 0 AND required_transaction = 'buy'", "1"
                ),
                sells_filled=sum_per_request(
                    "filled_quantity > 0 AND required_transaction = 'sell'", "1"
                ),
            ),
        )
        .select(
            "*",
            *named(
                before_total="stocks_before + cash_before",
                after_total="stocks_after + cash_after",
            ),
        )
    )


def with_allocation_percentages(lines: DataFrame) -> DataFrame:
    """Add allocation percentages and deviations from target to the output of ``with_run_totals``."""

    def percent(value: str, total: str) -> str:
        return f"IF({total} <= 0, 0D, try_divide({value}, {total}) * 100)"

    return lines.select(
        "*",
        *named(
            display_name=DISPLAY_NAME,
            target_pct="weight * 100",
            before_pct=percent("current_value", "before_total"),
            after_pct=percent("after_value", "after_total"),
            before_gap="before_pct - target_pct",
            after_gap="after_pct - target_pct",
        ),
    )


def audit_cash(results: DataFrame, closing_cash: DataFrame) -> DataFrame:
    """Reconcile cash for each request with a filled order, to validate the order sizing assumptions.

    ``unexplained_cash`` is actual minus expected closing cash, caused by fees, slippage and partial fills.
    ``is_cautious`` is true if the tracked buy limit did not exceed the actual closing cash.
    """
    # Pension savings balances have no price, so derive a liquidated holding's price from its value.
    price = "coalesce(nullif(current_price, 0), try_divide(current_value, current_quantity), 0)"
    request_totals = results.groupBy("request_id", "account_id", "cash").agg(
        *named(
            orders_filled="count_if(filled_quantity > 0)",
            net_spent=f"sum({DIRECTION} * filled_quantity * {price})",
            tracked_limit="max_by(cash_after, plan_order)",
        )
    )
    return (
        request_totals.filter("orders_filled > 0")
        .join(closing_cash, "request_id", "left")
        .select(
            "request_id",
            "account_id",
            "orders_filled",
            *named(
                cash_before="cash",
                expected_cash="cash - net_spent",
                cash_after="prvs_rcdl_excc_amt",
                unexplained_cash="cash_after - expected_cash",
                tracked_limit="tracked_limit",
                is_cautious="tracked_limit <= cash_after",
            ),
        )
    )


def with_manual_actions(plan: DataFrame) -> DataFrame:
    """Rank the lines that require a trade: sells first, then by largest absolute allocation change.

    ``action_no`` and ``side`` are null for all other lines.
    """
    require_columns(plan, MANUAL_PLAN_COLUMNS, "the plan")
    requires_trade = f"required_transaction IN ('buy', 'sell') AND required_quantity > 0 AND {IS_STOCK}"
    rank = """row_number() OVER (
        PARTITION BY request_id ORDER BY side DESC NULLS LAST, abs(delta_pct) DESC, ticker)"""
    return plan.select(
        "*",
        *named(
            side=f"IF({requires_trade}, required_transaction, NULL)",
            display_name=DISPLAY_NAME if "stock_nm" in plan.columns else "ticker",
            signed_quantity=f"{DIRECTION} * required_quantity",
            target_pct="weight * 100",
            delta_pct="target_pct - current_pct",
        ),
    ).select("*", *named(action_no=f"IF(side IS NULL, NULL, {rank})"))

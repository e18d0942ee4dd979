"""Build plan lines: the trade that moves each ticker from its current value to its target value."""

from pyspark.sql import DataFrame

from evenkeel.broker.balances import CASH_TICKER
from evenkeel.functions import first_match, named
from evenkeel.functions.numbers import truncate_to_bigint

PLAN_COLUMNS = (
    "request_id",
    "ticker",
    "account_id",
    "stock_nm",
    "category_1",
    "category_2",
    "weight",
    "current_price",
    "current_quantity",
    "current_value",
    "target_value",
    "required_value",
    "required_quantity",
    "required_transaction",
    "current_pct",
    "is_liquidation",
    "plan_order",
)


def _map_by_ticker(array_col: str) -> str:
    return f"map_from_arrays({array_col}.ticker, {array_col})"


def build_plan_lines(worksheets: DataFrame) -> DataFrame:
    """Return ``PLAN_COLUMNS`` for every ready worksheet, along with the worksheet's scalar columns.

    Weights apply to the integer part of the total minus the cash buffer. The side is determined by
    value, so a line can be a buy of zero shares. Holdings missing from the target sheet are fully
    liquidated. ``plan_order`` sorts the largest sell first and the largest buy last.
    """
    targets_and_holdings = f"""map_zip_with({_map_by_ticker("targets")}, {_map_by_ticker("holdings")},
        (ticker, target, held) -> named_struct('target', target, 'held', held))"""
    investable_value = "(total_value - buffer_cash)"
    target_value = f"weight * ({investable_value} - mod({investable_value}, 1))"
    side_conditions = {
        "sell": "is_liquidation OR required_value < 0",
        "buy": "required_value > 0",
    }
    shares = "IF(is_liquidation, current_quantity, abs(try_divide(required_value, current_price)))"
    plan_order = "row_number() OVER (PARTITION BY request_id ORDER BY required_value, ticker) - 1"
    return (
        worksheets.filter("status = 'ready'")
        .selectExpr("*", f"explode({targets_and_holdings}) AS (ticker, line)")
        .filter(f"line.target IS NOT NULL OR ticker != '{CASH_TICKER}'")
        .select(
            "*",
            *named(
                is_liquidation="line.target IS NULL",
                stock_nm="IF(is_liquidation, line.held.stock_nm, line.target.stock_nm)",
                category_1="line.target.category_1",
                category_2="line.target.category_2",
                is_held="line.held IS NOT NULL",
                weight="coalesce(line.target.weight, 0)",
                current_price="coalesce(line.target.current_price, line.held.current_price)",
                current_quantity="coalesce(line.held.current_quantity, 0)",
                current_value="coalesce(line.held.current_value, 0)",
                required_value=f"{target_value} - current_value",
            ),
        )
        .drop("targets", "holdings", "line", "status", "detail")
        # Derive columns that the sort does not need after the window, to keep the sorted rows narrow.
        .select("*", *named(plan_order=plan_order))
        .select(
            "*",
            *named(
                currency_type="IF(is_held, 'domestic', NULL)",
                target_value=target_value,
                required_quantity=truncate_to_bigint(shares),
                required_transaction=first_match(side_conditions),
                current_pct="try_divide(current_value, total_value) * 100",
            ),
        )
        .drop("is_held")
    )

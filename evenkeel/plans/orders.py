"""Order sizing: cap sells at the sellable quantity, then size buys sequentially against remaining cash."""

from pyspark.sql import DataFrame

from evenkeel.broker.capacity import (
    MARKET_ORDER,
    affordable_quantity,
    parse_order_responses,
    get_ticker_capacity,
    get_trading_limits,
)
from evenkeel.functions import first_match, named
from evenkeel.functions.clock import kst_date

LINE_KEY = ["request_id", "ticker"]

BROKER_REQUEST_SCHEMA = """
    request_id BIGINT, send_no INT, side STRING, cano STRING, acnt_prdt_cd STRING, pdno STRING,
    ord_dvsn STRING, ord_qty STRING, ord_unpr STRING, wait_seconds INT, run_date DATE"""

SKIP_REASONS = {
    "test_mode": "is_test",
    "no_capacity": "enable_quantity IS NULL",
    "zero_quantity": "requested_quantity = 0",
}

_ENABLE_QUANTITY = f"""CASE required_transaction
    WHEN 'sell' THEN sellable_quantity
    WHEN 'buy' THEN {affordable_quantity("cash_before", "calc_price", "buy_cash_safety_ratio")} END"""


def _clamp_quantity(quantity: str, max_quantity: str) -> str:
    return f"IF({max_quantity} IS NULL, NULL, greatest(least({quantity}, {max_quantity}), 0))"


def _if_ordered(value: str) -> str:
    return f"IF(required_transaction IS NULL, NULL, {value})"


def execute_plan(
    plan: DataFrame, order_capacity: DataFrame, order_responses: DataFrame
) -> DataFrame:
    """Add order size and outcome columns to ``plan``. They are null for lines with no side.

    ``requested_quantity`` is the quantity sent to the broker. ``filled_quantity`` equals it if
    the broker accepted the order, and is 0 otherwise.
    """
    lines = _with_broker_responses(plan, order_capacity, order_responses)
    return _with_orders(
        _with_running_cash(lines, get_trading_limits(order_capacity, "funded"))
    )


def execute_sells(
    plan: DataFrame, order_capacity: DataFrame, order_responses: DataFrame
) -> DataFrame:
    """Compute only the sell orders of ``execute_plan``, which do not depend on available cash."""
    sells = _with_broker_responses(
        plan.filter("required_transaction = 'sell'"), order_capacity, order_responses
    )
    return _with_orders(sells.select("*", *named(cash_before="bigint(NULL)")))


def _with_broker_responses(
    plan: DataFrame, order_capacity: DataFrame, order_responses: DataFrame
) -> DataFrame:
    """Add the broker's responses for each line's ticker, or nulls if there are none.

    Plan lines are wide, and the surrounding steps need them partitioned by request, so responses are
    aggregated to one row per request. Adding ticker to the join key would shuffle and sort the lines twice more.
    """
    response_struct = "struct(sellable_quantity, calc_price, is_accepted, answer_msg)"
    responses_by_request = (
        get_ticker_capacity(order_capacity)
        .join(parse_order_responses(order_responses), LINE_KEY, "full")
        .dropna(subset=LINE_KEY)
        .repartition("request_id")
        .groupBy("request_id")
        .agg(
            *named(
                answers=f"map_from_entries(collect_list(struct(ticker, {response_struct})))"
            )
        )
    )
    return (
        plan.join(responses_by_request, "request_id", "left")
        .select("*", *named(answer="try_element_at(answers, ticker)"))
        .select(*plan.columns, "answer.*")
    )


def _with_orders(lines: DataFrame) -> DataFrame:
    clamped_quantity = _clamp_quantity("required_quantity", "enable_quantity")
    return lines.select(
        "*",
        *named(
            transaction_order=_if_ordered("plan_order"),
            enable_quantity=_ENABLE_QUANTITY,
            requested_quantity=_if_ordered(
                f"IF(is_test, 0, coalesce({clamped_quantity}, 0))"
            ),
            skipped_reason=_if_ordered(first_match(SKIP_REASONS)),
            is_success="IF(requested_quantity > 0, is_accepted, NULL)",
            response_msg="IF(requested_quantity > 0, answer_msg, NULL)",
            filled_quantity=_if_ordered("IF(is_accepted, requested_quantity, 0)"),
            transaction_quantity="filled_quantity",
        ),
    ).drop("sellable_quantity", "is_accepted", "answer_msg")


def _with_running_cash(lines: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``cash_before`` and ``cash_after``, starting from each request's buy limit.

    The size of a buy depends on the cost of earlier buys, which a window frame cannot express.
    Instead, each request's buys are folded once, on its first line, into an array of running
    cash balances that every line indexes into. Only accepted buys reduce cash, and they use
    the broker's conservative price, so the account is never overdrawn.
    """
    window_prefix = "PARTITION BY request_id ORDER BY plan_order ROWS BETWEEN UNBOUNDED PRECEDING AND"
    is_accepted_buy = "(required_transaction = 'buy' AND is_accepted AND calc_price > 0 AND NOT is_test) IS TRUE"
    buy_struct = "struct(required_quantity, calc_price)"
    remaining_cash = "element_at(balances, -1)"
    max_quantity = affordable_quantity(
        remaining_cash, "buy.calc_price", "buy_cash_safety_ratio"
    )
    running_balances = f"""aggregate(_buys, array(limit_amount), (balances, buy) ->
        array_append(balances, {remaining_cash} - least(buy.required_quantity, {max_quantity}) * buy.calc_price))"""
    return (
        lines.join(limits, "request_id", "left")
        .select(
            "*",
            *named(
                _buys=f"collect_list(IF({is_accepted_buy}, {buy_struct}, NULL)) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
                _spent=f"int(count_if({is_accepted_buy}) OVER ({window_prefix} CURRENT ROW))",
            ),
        )
        .select(
            "*",
            *named(
                _balances=f"first(IF(plan_order = 0, {running_balances}, NULL)) OVER ({window_prefix} CURRENT ROW)"
            ),
        )
        .select(
            *lines.columns,
            *named(
                cash_before=f"_balances[_spent - int({is_accepted_buy})]",
                cash_after="_balances[_spent]",
            ),
        )
    )


def preview_plan(plan: DataFrame, order_capacity: DataFrame) -> DataFrame:
    """Return the feasible quantity of each order in ``plan``, before any sells or buys are executed."""
    limits = get_trading_limits(order_capacity, "opening").withColumnRenamed(
        "limit_amount", "cash_before"
    )
    return (
        plan.filter("required_transaction IS NOT NULL")
        .join(limits, "request_id", "left")
        .join(get_ticker_capacity(order_capacity), LINE_KEY, "left")
        .select(
            *LINE_KEY,
            *named(transaction_order="plan_order"),
            "required_transaction",
            "required_quantity",
            *named(
                enable_quantity=_ENABLE_QUANTITY,
                possible_quantity=_clamp_quantity(
                    "required_quantity", "enable_quantity"
                ),
                requested_quantity="0L",
                filled_quantity="0L",
                skipped_reason="'test_mode'",
            ),
        )
    )


def build_broker_requests(results: DataFrame) -> DataFrame:
    """Convert the sent orders in ``results`` to broker request records, with sells before buys.

    If the plan includes a sell, the first buy waits for the sale proceeds to reach the account.
    """
    partition_clause = "PARTITION BY request_id"
    is_first_buy = f"plan_order = min(IF(side = 'buy', plan_order, NULL)) OVER ({partition_clause})"
    return (
        results.withColumnRenamed("required_transaction", "side")
        .select(
            "*",
            *named(plans_a_sell=f"bool_or(side = 'sell') OVER ({partition_clause})"),
        )
        .filter("requested_quantity > 0")
        .select(
            "request_id",
            *named(
                send_no=f"row_number() OVER ({partition_clause} ORDER BY side = 'buy', plan_order)",
                side="side",
                cano="prefix",
                acnt_prdt_cd="postfix",
                pdno="ticker",
                ord_dvsn=f"'{MARKET_ORDER}'",
                ord_qty="string(requested_quantity)",
                ord_unpr="'0'",
                wait_seconds=f"IF(plans_a_sell AND {is_first_buy}, sell_to_buy_wait_seconds, 0)",
                run_date=kst_date("requested_at"),
            ),
        )
    )

"""Parse the broker's buy limits, sell limits and order responses.

For retried calls, the response with the highest ``call_id`` is used.
"""

from pyspark.sql import DataFrame

from evenkeel.functions import first_match, named
from evenkeel.functions.numbers import integer_text, truncate_to_bigint

MARKET_ORDER = "01"
_IS_MARKET_BUY = f"call_kind = 'buy' AND ord_dvsn = '{MARKET_ORDER}'"

# The buy limit excluding credit. For retirement accounts, the broker returns only the overall limit.
LIMIT_FIELD = "nrcvb_buy_amt"
IRP_LIMIT_FIELD = "max_buy_amt"


def _latest_value(field: str, condition: str = "true") -> str:
    return f"max_by({integer_text(field)}, IF({condition}, call_id, NULL))"


def affordable_quantity(cash: str, price: str, safety_ratio: str) -> str:
    """Return SQL for the number of whole shares ``cash * safety_ratio`` buys; null if any input is null."""
    return f"""CASE
        WHEN {cash} IS NULL OR {price} IS NULL OR {safety_ratio} IS NULL THEN NULL
        WHEN {cash} <= 0 OR {price} <= 0 THEN 0L
        ELSE {truncate_to_bigint(f"double({cash}) * {safety_ratio} / {price}")} END"""


def extract_limit_amounts(order_capacity: DataFrame) -> DataFrame:
    """Return each request's limit amounts before any order ('opening') and after the sells ('funded')."""
    fields = (LIMIT_FIELD, IRP_LIMIT_FIELD, "ruse_psbl_amt")
    return (
        order_capacity.filter("rt_cd = '0' AND call_kind IN ('opening', 'funded')")
        .groupBy("request_id", "call_kind")
        .agg(
            *named(
                is_answered="true", **{field: _latest_value(field) for field in fields}
            )
        )
    )


def get_buy_limits(requests: DataFrame, order_capacity: DataFrame) -> DataFrame:
    """Return the opening and funded buy limits for ``requests``, which must include ``is_irp``.

    A missing limit is null, never zero.
    """
    error_rules = {
        "no_answer": "is_answered IS NULL",
        "bad_field": "limit_amount IS NULL",
    }
    return (
        requests.selectExpr(
            "request_id", "is_irp", "explode(array('opening', 'funded')) AS call_kind"
        )
        .join(
            extract_limit_amounts(order_capacity), ["request_id", "call_kind"], "left"
        )
        .select(
            "request_id",
            "call_kind",
            *named(
                source_field=f"IF(is_irp, '{IRP_LIMIT_FIELD}', '{LIMIT_FIELD}')",
                limit_amount=f"IF(is_irp, {IRP_LIMIT_FIELD}, {LIMIT_FIELD})",
                status=first_match(error_rules, "ok"),
            ),
        )
    )


def get_trading_limits(order_capacity: DataFrame, call_kind: str) -> DataFrame:
    """Return each request's ``limit_amount`` for ``call_kind``, using the limit for accounts that place orders."""
    limits = extract_limit_amounts(order_capacity)
    return limits.filter(limits["call_kind"] == call_kind).select(
        "request_id", *named(limit_amount=LIMIT_FIELD)
    )


def get_ticker_capacity(order_capacity: DataFrame) -> DataFrame:
    """Return the sellable quantity and the conservative market-buy unit price per request and ticker."""
    return (
        order_capacity.filter(
            f"rt_cd = '0' AND (call_kind = 'sell' OR {_IS_MARKET_BUY})"
        )
        .groupBy("request_id", "ticker")
        .agg(
            *named(
                sellable_quantity=_latest_value("ord_psbl_qty", "call_kind = 'sell'"),
                calc_price=_latest_value("psbl_qty_calc_unpr", _IS_MARKET_BUY),
                broker_quantity=_latest_value("max_buy_qty", _IS_MARKET_BUY),
            )
        )
    )


def parse_order_responses(order_responses: DataFrame) -> DataFrame:
    """Return the order's acceptance status and the broker's message per request and ticker."""
    return order_responses.groupBy("request_id", "ticker").agg(
        *named(
            is_accepted="max_by(rt_cd <=> '0', call_id)",
            answer_msg="max_by(msg1, call_id)",
        )
    )


def compute_single_buy_capacity(
    requests: DataFrame,
    policies: DataFrame,
    cash_summary: DataFrame,
    order_capacity: DataFrame,
) -> DataFrame:
    """Compare the quantity a single buy order could afford from D+2 cash with the broker's maximum."""
    safety_ratios = policies.filter("is_valid").select(
        "account_id", "buy_cash_safety_ratio"
    )
    request_funds = (
        requests.select("request_id", "account_id")
        .join(safety_ratios, "account_id", "left")
        .join(
            cash_summary.select("request_id", *named(cash="prvs_rcdl_excc_amt")),
            "request_id",
            "left",
        )
    )
    return (
        get_ticker_capacity(order_capacity.filter(_IS_MARKET_BUY))
        .join(request_funds, "request_id")
        .select(
            "request_id",
            "ticker",
            "cash",
            "calc_price",
            *named(
                enable_quantity=affordable_quantity(
                    "cash", "calc_price", "buy_cash_safety_ratio"
                ),
                broker_quantity="broker_quantity",
                exceeds_broker="enable_quantity > broker_quantity",
            ),
        )
    )

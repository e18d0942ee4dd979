"""Reconcile the broker's cash amounts, valuations and buy limits."""

from pyspark.sql import DataFrame

from evenkeel.broker.capacity import MARKET_ORDER, extract_limit_amounts
from evenkeel.functions import all_matches, first_match, named
from evenkeel.functions.numbers import integer_or_zero, truncate_to_bigint

# The cash balance field for each settlement day.
SETTLEMENT_CASH_FIELDS = {
    "D+0": "dnca_tot_amt",
    "D+1": "nxdy_excc_amt",
    "D+2": "prvs_rcdl_excc_amt",
}

SUSPICIOUS_ZERO_RULES = {
    "all_zero": "cash = 0 AND limit_amount = 0 AND stock_value = 0 AND tot_evlu_amt = 0",
    "stocks_without_cash": "cash = 0 AND limit_amount = 0 AND stock_value > 0",
}


def verify_cash(
    requests: DataFrame, balances: DataFrame, limits: DataFrame
) -> DataFrame:
    """Reconcile each valid balance against the broker's totals; every ``*_gap`` column should be 0."""
    opening_limits = limits.filter("call_kind = 'opening'").select(
        "request_id", "limit_amount"
    )
    valid_balances = balances.filter("problem IS NULL").select(
        "request_id",
        "cash",
        "figures.*",
        *named(stock_value=truncate_to_bigint("stock_value")),
    )
    return (
        requests.join(valid_balances, "request_id")
        .join(opening_limits, "request_id", "left")
        .select(
            "request_id",
            "account_id",
            "cash",
            "stock_value",
            *named(
                d1_increase="nxdy_excc_amt - dnca_tot_amt",
                d2_increase="cash - nxdy_excc_amt",
                total_increase="cash - dnca_tot_amt",
                identity_gap="scts_evlu_amt + cash - tot_evlu_amt",
                stock_gap="try_subtract(stock_value, scts_evlu_amt)",
                total_gap="try_add(stock_value, cash - tot_evlu_amt)",
                limit_amount="limit_amount",
                limit_ok="limit_amount <= cash",
                warning=first_match(SUSPICIOUS_ZERO_RULES),
            ),
        )
    )


def filter_failed_checks(check_results: DataFrame) -> DataFrame:
    """Return the ``verify_cash`` rows with a failed check or a warning, for operator review."""
    return check_results.filter(
        "identity_gap != 0 OR stock_gap != 0 OR total_gap != 0 OR NOT limit_ok OR warning IS NOT NULL"
    )


def compare_cash_definitions(
    cash_summary: DataFrame, order_capacity: DataFrame
) -> DataFrame:
    """Compute three definitions of available cash and the amount the most conservative one leaves idle."""
    opening_limits = extract_limit_amounts(order_capacity).filter(
        "call_kind = 'opening'"
    )
    return (
        cash_summary.filter("bad_field IS NULL")
        .join(opening_limits, "request_id", "left")
        .select(
            "request_id",
            *named(
                cash_settled="dnca_tot_amt + thdt_sll_amt - thdt_buy_amt",
                cash_broker="nrcvb_buy_amt + ruse_psbl_amt + thdt_sll_amt",
                cash_d2="prvs_rcdl_excc_amt",
                idle_cash="cash_d2 - cash_settled",
            ),
        )
    )


def _get_buy_inquiries(order_capacity: DataFrame, *amount_columns: str) -> DataFrame:
    """Return distinct successful per-ticker buy inquiries for diagnostics; unparseable amounts default to 0."""
    return (
        order_capacity.filter("call_kind = 'buy' AND rt_cd = '0'")
        .select(
            "call_id",
            "request_id",
            "ticker",
            "ord_dvsn",
            *named(**{name: integer_or_zero(name) for name in amount_columns}),
        )
        .distinct()
    )


def check_limit_consistency(
    order_capacity: DataFrame, cash_summary: DataFrame
) -> DataFrame:
    """Check whether each request has the same buy limit for all tickers, as cash tracking assumes."""
    is_market_order = f"ord_dvsn = '{MARKET_ORDER}'"
    limit_stats = (
        _get_buy_inquiries(order_capacity, "nrcvb_buy_amt", "ord_psbl_cash")
        .groupBy("request_id", "nrcvb_buy_amt")
        .agg(
            *named(
                calls=f"count_if({is_market_order})",
                least_cash=f"min(ord_psbl_cash) FILTER (WHERE {is_market_order})",
                most_cash=f"max(ord_psbl_cash) FILTER (WHERE {is_market_order})",
            )
        )
    )
    request_stats = limit_stats.groupBy("request_id").agg(
        *named(
            market_calls="sum(calls)",
            distinct_limits="count_if(calls > 0)",
            min_limit="min(nrcvb_buy_amt) FILTER (WHERE calls > 0)",
            max_limit="max(nrcvb_buy_amt) FILTER (WHERE calls > 0)",
            spread="max_limit - min_limit",
            is_constant="spread = 0",
            distinct_limits_all_kinds="count(*)",
            least_cash="min(least_cash)",
            most_cash="max(most_cash)",
        )
    )
    matches_d0_cash = "IF(dnca_tot_amt IS NULL, NULL, least_cash = dnca_tot_amt AND most_cash = dnca_tot_amt)"
    return (
        request_stats.filter("market_calls > 0")
        .join(cash_summary.select("request_id", "dnca_tot_amt"), "request_id", "left")
        .select("*", *named(cash_is_d0=matches_d0_cash))
        .drop("least_cash", "most_cash", "dnca_tot_amt")
    )


def compute_limit_residuals(
    order_capacity: DataFrame, cash_summary: DataFrame
) -> DataFrame:
    """Split each buy limit into a whole-share order value and a residual.

    ``matched_days`` lists the settlement days whose cash equals the limit plus ``ruse_psbl_amt``.
    """
    inquiries = _get_buy_inquiries(
        order_capacity,
        "nrcvb_buy_amt",
        "ruse_psbl_amt",
        "max_buy_qty",
        "psbl_qty_calc_unpr",
    )
    matched_days_expr = all_matches(
        {
            day: f"{field} = nrcvb_buy_amt + ruse_psbl_amt"
            for day, field in SETTLEMENT_CASH_FIELDS.items()
        }
    )
    return (
        inquiries.join(cash_summary, "request_id", "left")
        .select(
            "*",
            *named(
                residual="try_subtract(nrcvb_buy_amt, try_multiply(max_buy_qty, psbl_qty_calc_unpr))"
            ),
        )
        .select(
            "call_id",
            "request_id",
            "ticker",
            "ord_dvsn",
            *named(
                order_value="nrcvb_buy_amt - residual",
                residual="residual",
                residual_ratio="IF(residual IS NULL, NULL, "
                "coalesce(try_divide(residual, psbl_qty_calc_unpr), 0))",
                matched_days=f"IF(dnca_tot_amt IS NULL, NULL, array_join({matched_days_expr}, ','))",
            ),
        )
    )

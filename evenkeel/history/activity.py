"""Trading activity reports: turnover, order outcomes, settlement cash flows and holder counts."""

from pyspark.sql import DataFrame

from evenkeel.functions import first_match, named
from evenkeel.functions.clock import month_start
from evenkeel.functions.formats import ascii_lower
from evenkeel.functions.numbers import share, sum_if
from evenkeel.market.calendar import with_settle_date
from evenkeel.operators.scan import with_totals

IS_EXECUTED = "filled_quantity > 0 AND direction != 0"
SIDE = first_match({"buy": "direction = 1", "sell": "direction = -1"})
ORDER_OUTCOMES = {
    "filled": "is_success",
    "refused": "NOT is_success",
    "skipped": "skipped_reason IS NOT NULL",
}

_TOTAL_BUY_VALUE = sum_if("direction = 1", "traded_value")
_TOTAL_SELL_VALUE = sum_if("direction = -1", "traded_value")


def compute_monthly_turnover(trades: DataFrame) -> DataFrame:
    """Compute each account's monthly buy and sell values; turnover is the lesser divided by mean holdings."""
    return (
        trades.groupBy("account_id", *named(month_start=month_start("trade_date")))
        .agg(
            *named(
                loads="count(DISTINCT update_dt)",
                bought_value=_TOTAL_BUY_VALUE,
                sold_value=_TOTAL_SELL_VALUE,
                mean_holdings="sum(current_value) / loads",
            )
        )
        .select(
            "*",
            *named(turnover=share("least(bought_value, sold_value)", "mean_holdings")),
        )
    )


def rank_tickers_by_traded_value(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` tickers by traded value, with their share of the daily total."""
    daily_totals = (
        trades.filter(IS_EXECUTED)
        .groupBy("trade_date", "ticker")
        .agg(
            *named(
                gross_value="sum(traded_value)",
                net_quantity="sum(direction * filled_quantity)",
                accounts="count(DISTINCT account_id)",
            )
        )
    )
    day_window = "PARTITION BY trade_date"
    return daily_totals.select(
        "trade_date",
        "ticker",
        *named(
            day_rank=f"row_number() OVER ({day_window} ORDER BY gross_value DESC, ticker)"
        ),
        "gross_value",
        "net_quantity",
        "accounts",
        *named(day_share=share("gross_value", f"sum(gross_value) OVER ({day_window})")),
    ).filter(f"day_rank <= {top_n}")


def count_monthly_outcomes(trades: DataFrame) -> DataFrame:
    """Count orders by month, side, outcome and rejection or skip reason."""
    reason = "CASE outcome WHEN 'refused' THEN response_msg WHEN 'skipped' THEN skipped_reason END"
    counts = (
        trades.filter("direction != 0")
        .select(
            "*",
            *named(
                month_start=month_start("trade_date"),
                side=SIDE,
                outcome=first_match(ORDER_OUTCOMES, "unanswered"),
                reason=f"coalesce({ascii_lower(f'trim({reason})')}, '')",
            ),
        )
        .groupBy("month_start", "side", "outcome", "reason")
        .agg(
            *named(
                order_count="count(*)",
                accounts="count(DISTINCT account_id)",
                missed_quantity="sum(required_quantity - filled_quantity)",
            )
        )
    )
    # Reasons are free text, so their cardinality within a month is unbounded.
    return (
        with_totals(
            counts, ["month_start", "side"], ["reason"], side_orders="order_count"
        )
        .select("*", *named(side_share="order_count / side_orders"))
        .drop("side_orders")
    )


def aggregate_cash_by_settle_date(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate each account's cash inflows and outflows by settlement date, with a running net total."""
    running_net = "sum(net_cash) OVER (PARTITION BY account_id ORDER BY settle_date)"
    return (
        with_settle_date(trades.filter(IS_EXECUTED), calendar, "trade_date")
        .filter("settle_date IS NOT NULL")
        .groupBy("account_id", "settle_date")
        .agg(
            *named(
                trades="count(*)",
                cash_in=_TOTAL_SELL_VALUE,
                cash_out=_TOTAL_BUY_VALUE,
                net_cash="cash_in - cash_out",
            )
        )
        .select("*", *named(running_net=running_net))
    )


def estimate_holders_per_ticker(trades: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate the number of distinct accounts that held each ticker, per month and all-time.

    The all-time HyperLogLog sketch is the union of the monthly sketches, so the trades are scanned
    only once. The default sketch size has a standard error of 0.8 percent.
    """
    return (
        trades.filter("current_quantity > 0 OR after_quantity > 0")
        .groupBy("ticker", *named(month=month_start("trade_date")))
        .agg(
            *named(
                row_count="count(*)",
                holders=f"hll_sketch_agg(account_id, {log2_buckets})",
            )
        )
        .selectExpr(
            "*",
            "explode(array(substring_index(string(month), '-', 2), 'all')) AS period_label",
        )
        .groupBy("ticker", "period_label")
        .agg(
            *named(
                row_count="sum(row_count)",
                accounts="hll_sketch_estimate(hll_union_agg(holders))",
            )
        )
    )

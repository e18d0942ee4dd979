"""Backtest each account's target weights against historical prices.

Each run depends on all previous runs, so every account is simulated by folding over the trading days within
a single row. Row size is bounded by listed tickers times trading days, and accounts are processed in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import let, named
from evenkeel.functions.clock import kst_date
from evenkeel.ledger.gate import DEFAULT_RULE, GateRule
from evenkeel.market.calendar import trading_days_between
from evenkeel.market.quotes import closing_prices
from evenkeel.operators.reuse import broadcast_if_small

_PORTFOLIO_TYPE = "STRUCT<cash: DOUBLE, held: ARRAY<DOUBLE>>"
_RUN_STATE_TYPE = """STRUCT<
    run_date: DATE, total_value: DOUBLE, order_count: BIGINT, traded_value: DOUBLE, cash_after: DOUBLE,
    hold_value: DOUBLE>"""
# Up to this many tickers are small enough to broadcast, even with years of daily prices each.
_SMALL_MARKET_MAX_TICKERS = 5_000


def backtest_accounts(
    targets: DataFrame,
    policies: DataFrame,
    quotes: DataFrame,
    calendar: DataFrame,
    starting_cash: float = 10_000_000,
    rule: GateRule = DEFAULT_RULE,
) -> DataFrame:
    """Return one row per simulated run, starting from ``starting_cash`` and trading at closing prices without fees.

    An account runs on every trading day on which ``rule`` allows it, all its tickers have a price, and its
    value exceeds its cash buffer. ``hold_value`` is the buy-and-hold value of the portfolio after the first run.
    """
    date_range = quotes.agg(
        *(F.expr(kst_date(f"{agg_func}(quoted_at)")) for agg_func in ("min", "max"))
    ).first()
    first_date, last_date = (F.lit(date).cast("date") for date in date_range)
    trading_days = trading_days_between(calendar, first_date, last_date)
    # Prices are forward-filled, so every ticker's series ends on the last day and is indexed from the end.
    price_series = (
        closing_prices(quotes, first_date, last_date)
        .filter(F.array_contains(trading_days, F.col("value_date")))
        .groupBy("ticker")
        .agg(
            *named(
                series="sort_array(collect_list(struct(value_date, current_price))).current_price"
            )
        )
    )
    accounts = (
        targets.join(
            broadcast_if_small(price_series, _SMALL_MARKET_MAX_TICKERS),
            "ticker",
            "left",
        )
        .groupBy("account_id")
        .agg(*named(lines="sort_array(collect_list(struct(ticker, weight, series)))"))
        .join(policies.filter("is_valid"), "account_id")
        .withColumn("days", trading_days)
    )
    initial_state = f"""CAST(
        struct(struct({starting_cash}, array_repeat(0D, size(lines))), NULL, array())
        AS STRUCT<now: {_PORTFOLIO_TYPE}, first: {_PORTFOLIO_TYPE}, runs: ARRAY<{_RUN_STATE_TYPE}>>)"""
    is_blocked = f"datediff(day.date, try_element_at(state.runs, -1).run_date) < {rule.lookback_days}"
    run_if_possible = let(
        "total",
        _portfolio_value("state.now"),
        f"IF(total > buffer_cash, {_simulate_run()}, state)",
    )
    next_state = let(
        "prices",
        "transform(lines, line -> try_element_at(line.series, day.from_end))",
        run_if_possible,
    )
    indexed_days = "transform(days, (date, i) -> named_struct('date', date, 'from_end', i - size(days)))"
    runs = f"aggregate({indexed_days}, {initial_state}, (state, day) -> IF({is_blocked}, state, {next_state})).runs"
    return accounts.selectExpr("account_id", f"inline({runs})")


def _truncate(value: str) -> str:
    """Truncate ``value`` toward zero. The result stays a double, since one outlier quote can compound past 64 bits."""
    return f"(({value}) - mod({value}, 1))"


def _portfolio_value(portfolio: str) -> str:
    """Return SQL for cash plus holdings at the day's ``prices``; it evaluates to null if any price is missing."""
    return f"aggregate(zip_with({portfolio}.held, prices, (held, price) -> held * price), 0D, (a, b) -> a + b) + {portfolio}.cash"


def _simulate_run() -> str:
    """Return SQL for the state after a run. Orders execute from largest sell to largest buy, as in a live plan."""
    investable = _truncate("total - buffer_cash")
    plan = f"""sort_array(transform(lines, (line, i) -> named_struct(
        'required_value', line.weight * {investable} - state.now.held[i] * prices[i],
        'line_no', i, 'price', prices[i])))"""
    shares = _truncate(
        "least(wish.required_value, greatest(book.cash, 0) * buy_cash_safety_ratio) / wish.price"
    )
    apply_fill = """named_struct(
        'cash', book.cash - shares * wish.price,
        'traded', book.traded + abs(shares) * wish.price,
        'fills', array_append(book.fills, named_struct('line_no', wish.line_no, 'shares', shares)))"""
    execution_result = f"""aggregate(
        {plan},
        named_struct(
            'cash', state.now.cash, 'traded', 0D,
            'fills', CAST(array() AS ARRAY<STRUCT<line_no: INT, shares: DOUBLE>>)),
        (book, wish) -> {let("shares", shares, apply_fill)})"""
    new_holdings = "zip_with(state.now.held, sort_array(done.fills), (held, fill) -> held + fill.shares)"
    new_portfolio = f"named_struct('cash', done.cash, 'held', {new_holdings})"
    new_state = f"""named_struct(
        'now', after, 'first', coalesce(state.first, after),
        'runs', array_append(state.runs, named_struct(
            'run_date', day.date, 'total_value', total,
            'order_count', bigint(size(filter(done.fills, fill -> fill.shares != 0))),
            'traded_value', done.traded, 'cash_after', done.cash,
            'hold_value', {_portfolio_value("coalesce(state.first, after)")})))"""
    return let("done", execution_result, let("after", new_portfolio, new_state))

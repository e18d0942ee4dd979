"""Daily market value and performance of each account's holdings between runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import named
from evenkeel.ledger.trades import LOAD_KEY
from evenkeel.market.calendar import trading_days_between
from evenkeel.market.quotes import closing_prices
from evenkeel.operators.reuse import broadcast_if_small, checkpoint


def compute_daily_valuation(
    trades: DataFrame, quotes: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per account and trading day since its first load, valued at that day's closing prices."""
    daily_positions, prices = _build_daily_positions(
        trades, quotes, calendar, wanted="quantity != 0"
    )
    return (
        daily_positions.join(
            broadcast_if_small(prices), ["ticker", "value_date"], "left"
        )
        .groupBy("account_id", "value_date")
        .agg(
            *named(
                holdings="count(quantity)",
                unpriced="count(quantity) - count(current_price)",
                market_value="coalesce(sum(quantity * current_price), 0)",
            )
        )
    )


def compute_performance(
    trades: DataFrame, quotes: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each account's actual and target-weight growth, tracking error and maximum drawdown.

    Each daily return uses the earlier day's positions, so deposits and trades do not count as gains.
    Days that lack either a priced holding or a priced target are excluded.
    """
    daily_positions, prices = _build_daily_positions(
        trades, quotes, calendar, wanted="quantity > 0 OR weight > 0"
    )
    next_price = "lead(current_price) OVER (PARTITION BY ticker ORDER BY value_date)"
    price_changes = prices.select("*", *named(next_price=next_price)).filter(
        "next_price IS NOT NULL"
    )
    held_filter = "FILTER (WHERE quantity > 0)"
    target_filter = "FILTER (WHERE weight > 0)"
    daily_returns = (
        daily_positions.join(
            broadcast_if_small(price_changes), ["ticker", "value_date"]
        )
        .groupBy("account_id", "value_date")
        .agg(
            *named(
                gain=f"try_divide(sum(quantity * next_price) {held_filter}, sum(quantity * current_price) {held_filter})",
                target=f"try_divide(sum(weight * next_price / current_price) {target_filter}, sum(weight) {target_filter})",
            )
        )
        .dropna()
    )
    # The accumulator tracks the ratio of value to its running peak, and the minimum of that ratio.
    min_peak_ratio = """aggregate(
        steps.gain, named_struct('share', 1D, 'lowest', 1D),
        (so_far, gain) -> named_struct(
            'share', least(so_far.share * gain, 1), 'lowest', least(so_far.share * gain, so_far.lowest))).lowest"""
    return (
        daily_returns.groupBy("account_id")
        .agg(
            *named(
                steps="sort_array(collect_list(struct(value_date, gain, target)))",
                miss="stddev(gain - target)",
            )
        )
        .select(
            "account_id",
            *named(
                day_count="bigint(size(steps))",
                growth="aggregate(steps.gain, 1D, (product, gain) -> product * gain)",
                target_growth="aggregate(steps.target, 1D, (product, gain) -> product * gain)",
                tracking_error="round(miss, 8)",
                max_drawdown=f"round(1 - {min_peak_ratio}, 8)",
            ),
        )
    )


def _build_daily_positions(
    trades: DataFrame, quotes: DataFrame, calendar: DataFrame, wanted: str
) -> tuple[DataFrame, DataFrame]:
    """Return the positions matching ``wanted``, forward-filled daily until the next load, and those days' prices.

    A load with no matching positions yields one row of nulls per trading day.
    """
    positions = checkpoint(
        trades.groupBy(*LOAD_KEY, "trade_date", "ticker").agg(
            *named(quantity="sum(after_quantity)", weight="max(weight)")
        )
    )
    date_range = positions.agg(F.min("trade_date"), F.max("trade_date")).first()
    first_date, last_date = (F.lit(date).cast("date") for date in date_range)
    trading_days = trading_days_between(calendar, first_date, last_date)

    # Only the last load of each day is kept, so an account's window partition has at most one row per day.
    next_load_date = F.expr(
        "lead(trade_date) OVER (PARTITION BY account_id ORDER BY trade_date)"
    )
    loads = (
        positions.groupBy("account_id", "trade_date")
        .agg(*named(update_dt="max(update_dt)"))
        .withColumn(
            "stands_until", F.coalesce(F.date_sub(next_load_date, 1), last_date)
        )
        .withColumn(
            "days",
            F.filter(
                trading_days,
                lambda day: day.between(F.col("trade_date"), F.col("stands_until")),
            ),
        )
    )
    # Explode days after the last shuffle of positions; the rows are aggregated before the next shuffle.
    daily_positions = loads.join(positions.filter(wanted), LOAD_KEY, "left").selectExpr(
        "account_id", "ticker", "quantity", "weight", "explode(days) AS value_date"
    )
    prices = closing_prices(quotes, first_date, last_date)
    return daily_positions, prices.filter(
        F.array_contains(trading_days, F.col("value_date"))
    )

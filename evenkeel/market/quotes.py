"""Price quote transformations. This is the largest table, and it can be heavily skewed by ticker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import named
from evenkeel.functions.clock import kst_date, month_start
from evenkeel.functions.numbers import decimal_text
from evenkeel.operators.asof import asof_join
from evenkeel.operators.pick import latest
from evenkeel.operators.scan import with_totals

QUOTE_ORDER = ("quoted_at", "quote_id")
_PRICE = decimal_text("stck_prpr")


def successful_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes from successful API calls, with ``current_price`` null if it cannot be parsed."""
    return quotes.filter("rt_cd = '0'").select(
        "ticker", *QUOTE_ORDER, *named(current_price=_PRICE)
    )


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Return successful quotes with a valid, positive price."""
    return successful_quotes(quotes).filter("current_price > 0")


def unusable_quotes(quotes: DataFrame) -> DataFrame:
    """Return the raw rows that ``usable_quotes`` filters out."""
    return quotes.filter(f"(rt_cd = '0' AND {_PRICE} > 0) IS NOT TRUE")


def with_quote_as_of(
    df: DataFrame, prices: DataFrame, as_of: str, since: Column | None = None
) -> DataFrame:
    """Add the latest quote for each row's ticker at the timestamp ``as_of``, with no staleness limit."""
    return asof_join(df, prices, ["ticker"], as_of, QUOTE_ORDER, since)


def latest_prices(quotes: DataFrame) -> DataFrame:
    """Return the latest usable quote per ticker from a batch or streaming DataFrame."""
    return latest(usable_quotes(quotes), ["ticker"], QUOTE_ORDER)


def closing_prices(
    quotes: DataFrame, first_date: Column, last_date: Column
) -> DataFrame:
    """Return each ticker's last usable price per ``value_date`` in a KST date range, forward-filling gaps."""
    dated_quotes = usable_quotes(quotes).withColumns(
        {"value_date": F.greatest(F.expr(kst_date("quoted_at")), first_date)}
    )
    closes = latest(
        dated_quotes.filter(F.col("value_date") <= last_date),
        ["ticker", "value_date"],
        QUOTE_ORDER,
    )
    next_close_date = F.expr(
        "lead(value_date) OVER (PARTITION BY ticker ORDER BY value_date)"
    )
    return closes.withColumn(
        "stands_until", F.coalesce(F.date_sub(next_close_date, 1), last_date)
    ).select(
        "ticker",
        "current_price",
        *named(value_date="explode(sequence(value_date, stands_until))"),
    )


def find_hot_tickers(quotes: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the tickers that account for at least ``min_percent`` of a month's price calls.

    The counts are exact: partial aggregation leaves one row per task, month and ticker, so
    a frequent-items sketch would save nothing.
    """
    counts = quotes.groupBy(
        *named(month_start=month_start(kst_date("quoted_at"))), "ticker"
    ).agg(*named(quote_rows="count(*)"))
    return (
        with_totals(counts, ["month_start"], ["ticker"], month_rows="quote_rows")
        .filter(f"quote_rows * 100 >= month_rows * {min_percent}")
        .select("month_start", "ticker", "month_rows", "quote_rows")
    )

"""Tests for the trading calendar and price quotes."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from evenkeel.market.calendar import build_date_spine, with_settle_date
from evenkeel.market.quotes import find_hot_tickers, closing_prices
from evenkeel.sources.schemas import LANDING_SCHEMAS
from tests.book import DAY, MICROSECOND
from tests.compare import collect_sorted


def july_date(day: int) -> date:
    return date(2025, 7, day)


@pytest.fixture
def calendar(spark):
    valid_date_rows = [
        ("20250703", "Y", "Y"),
        ("20250704", "y", "Y"),
        ("20250706", "Y", None),
        ("20250707", "Y", "Y"),
    ]
    invalid_date_rows = [
        (text, "Y", "Y")
        for text in ("20250231", "2025070", "20250708 ", "2025-7-9", "00000101")
    ]
    return spark.createDataFrame(
        valid_date_rows + invalid_date_rows, LANDING_SCHEMAS["market_calendar"]
    )


def test_trading_day_requires_calendar_entry_with_open_and_settlement_flags(calendar):
    assert collect_sorted(build_date_spine(calendar)) == [
        (july_date(3), True, True, july_date(7)),
        (july_date(4), True, False, july_date(7)),
        (july_date(5), False, False, july_date(7)),
        (july_date(6), True, False, july_date(7)),
        (july_date(7), True, True, None),
    ]
    assert collect_sorted(build_date_spine(calendar.filter("false"))) == []


def test_trades_settle_on_t_plus_two(spark, calendar):
    trades_df = spark.createDataFrame(
        [(july_date(day),) for day in (1, 2, 3, 4, 9)], "traded DATE"
    )
    assert collect_sorted(with_settle_date(trades_df, calendar, "traded")) == [
        (july_date(1), july_date(4)),
        (july_date(2), july_date(4)),
        (july_date(3), july_date(7)),
        (july_date(4), None),
        (july_date(9), None),
    ]


def test_closing_price_is_forward_filled_until_next_valid_quote(spark, book):
    kst_midnight = datetime(2025, 7, 2, 15)
    book.quote("A", 1, kst_midnight - 90 * DAY)
    book.quote("A", 2, kst_midnight - MICROSECOND)
    book.quote("A", 3, kst_midnight)
    book.quote("A", 0, kst_midnight + DAY)
    book.quote("A", 5, kst_midnight + 2 * DAY)
    prices_df = closing_prices(
        book.frame(spark, "price_quotes"), F.lit(july_date(1)), F.lit(july_date(4))
    )
    assert collect_sorted(prices_df, "value_date", "current_price") == [
        (july_date(1), 1),
        (july_date(2), 2),
        (july_date(3), 3),
        (july_date(4), 3),
    ]


def test_hot_ticker_counts_include_failed_quote_calls(spark, book):
    for ticker, call_count in {"A": 197, "B": 2, "C": 1}.items():
        for _ in range(call_count):
            book.quote(ticker, "", rt_cd="1")
    hot_tickers_df = find_hot_tickers(book.frame(spark, "price_quotes"))
    assert collect_sorted(hot_tickers_df, "ticker", "month_rows", "quote_rows") == [
        ("A", 200, 197),
        ("B", 200, 2),
    ]

"""Queries on the trading calendar and price quotes."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.market.calendar import build_date_spine
from evenkeel.market.quotes import find_hot_tickers
from evenkeel.sources.landing import Landing


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date with its trading-day flag and the next trading day."""
    return build_date_spine(Landing(spark, data_dir)["market_calendar"])


def hot_quote_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per month, the tickers quoted often enough that accounts should share one API call."""
    return find_hot_tickers(Landing(spark, data_dir)["price_quotes"])

"""Holdings aggregated across accounts, using each account's latest valid balance."""

from pyspark.sql import DataFrame

from evenkeel.broker.balances import explode_balance_lines
from evenkeel.broker.overseas import INQUIRY_KEY
from evenkeel.functions import named
from evenkeel.functions.numbers import share
from evenkeel.operators.pick import earliest_per_key, latest
from evenkeel.operators.reuse import checkpoint
from evenkeel.sources.schemas import REQUEST_ORDER


def compute_market_exposure(
    overseas_lines: DataFrame, requests: DataFrame, markets: DataFrame
) -> DataFrame:
    """Aggregate overseas holdings per exchange and count those valued at another currency's rate."""
    inquiries = checkpoint(
        overseas_lines.groupBy(*INQUIRY_KEY, "rate_currency").agg(
            *named(
                holdings="count_if(NOT is_cash)",
                value_won="sum(current_value) FILTER (WHERE NOT is_cash)",
            )
        )
    )
    matched_requests = requests.select("account_id", *REQUEST_ORDER).join(
        inquiries, "request_id", "left_semi"
    )
    exchanges = earliest_per_key(
        markets.withColumnRenamed("balance_code", "exchange_code"),
        ["exchange_code"],
        ["market_name"],
    )
    # An account has one inquiry per exchange, so account counts are additive across currencies.
    currency_totals = (
        inquiries.filter("holdings > 0")
        .join(
            latest(matched_requests, ["account_id"], REQUEST_ORDER),
            "request_id",
            "left_semi",
        )
        .groupBy("exchange_code", "rate_currency")
        .agg(
            *named(
                accounts="count(*)",
                holdings="sum(holdings)",
                value_won="sum(value_won)",
            )
        )
    )
    return (
        currency_totals.join(exchanges, "exchange_code", "left")
        .groupBy(
            "exchange_code", "market_name", "quote_code", "order_code", "currency_code"
        )
        .agg(
            *named(
                accounts="sum(accounts)",
                holdings="sum(holdings)",
                value_won="sum(value_won)",
                misrated_holdings="sum(IF(rate_currency != currency_code, holdings, 0))",
            )
        )
    )


def aggregate_holdings_by_owner(
    accounts: DataFrame,
    requests: DataFrame,
    balances: DataFrame,
    overseas_lines: DataFrame,
) -> DataFrame:
    """Aggregate each owner's domestic holdings, cash and overseas holdings across their accounts.

    Overseas cash is excluded because every exchange reports the same account cash.
    """
    valid_balances = requests.select("account_id", *REQUEST_ORDER).join(
        balances.filter("problem IS NULL").select("request_id", "problem", "holdings"),
        "request_id",
    )
    owners = accounts.filter("user_id IS NOT NULL").select("account_id", "user_id")
    latest_balances = checkpoint(
        latest(valid_balances, ["account_id"], REQUEST_ORDER).join(owners, "account_id")
    )
    overseas_holdings = overseas_lines.filter("NOT is_cash").join(
        latest_balances.select("request_id", "account_id", "user_id"), "request_id"
    )
    # Aggregation leaves one row per owner and ticker, so the number of listings bounds the window size.
    owner_total = "sum(value_won) OVER (PARTITION BY user_id)"
    return (
        explode_balance_lines(latest_balances, "account_id", "user_id")
        .unionByName(overseas_holdings, allowMissingColumns=True)
        .groupBy("user_id", "currency_type", *named(ticker="coalesce(ticker, '')"))
        .agg(
            *named(
                accounts="count(DISTINCT account_id)",
                quantity="sum(current_quantity)",
                value_won="sum(current_value)",
            )
        )
        .select("*", *named(share_pct=f"{share('value_won', owner_total)} * 100"))
    )

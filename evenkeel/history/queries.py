"""Queries and jobs over the trade history.

Pass a rebalancing job's workspace as ``log_dir`` to include that job's runs as well.
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.accounts.register import resolve_policies
from evenkeel.allocations.sheets import parse_sheets
from evenkeel.allocations.store import get_current_targets
from evenkeel.history import activity, backtest, drift, fills, positions, valuation
from evenkeel.ledger.runs import summarise_runs
from evenkeel.ledger.trades import clean_trades
from evenkeel.operators.periods import split_into_periods
from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace


def _load_trades(landing: Landing) -> DataFrame:
    return clean_trades(landing["trade_log"])


def position_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_batches: int = 3,
    log_dir: str | None = None,
) -> DataFrame:
    """Upsert the logged runs into the current positions table and return it."""
    store = positions.PositionStore(Workspace(spark, out_dir))
    for batch in split_into_periods(
        Landing(spark, data_dir, log_dir=log_dir)["trade_log"], "update_dt", num_batches
    ):
        store.merge(clean_trades(batch))
    return store.read()


def position_breaks(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return holdings that changed between consecutive runs because of partial fills or manual trades."""
    return positions.find_position_breaks(
        _load_trades(Landing(spark, data_dir, log_dir=log_dir))
    )


def underfilled_streaks(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return tickers that an account failed to buy in full over consecutive runs."""
    return positions.find_underfill_streaks(
        _load_trades(Landing(spark, data_dir, log_dir=log_dir))
    )


def drift_history(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return each account's drift at every run, with the drift at the previous run."""
    return drift.compute_drift_per_load(
        _load_trades(Landing(spark, data_dir, log_dir=log_dir))
    )


def drift_quantiles(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return approximate drift quantiles per month and asset category."""
    return drift.compute_drift_quantiles(
        _load_trades(Landing(spark, data_dir, log_dir=log_dir))
    )


def monthly_turnover(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return each account's monthly buys and sells relative to its holdings."""
    return activity.compute_monthly_turnover(
        _load_trades(Landing(spark, data_dir, log_dir=log_dir))
    )


def top_traded_tickers(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return the ten most traded tickers per day, with their net flow."""
    return activity.rank_tickers_by_traded_value(
        _load_trades(Landing(spark, data_dir, log_dir=log_dir))
    )


def order_outcomes(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Count filled, refused, skipped and unanswered orders per month, with the reasons."""
    return activity.count_monthly_outcomes(
        _load_trades(Landing(spark, data_dir, log_dir=log_dir))
    )


def ticker_reach(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct accounts that held each ticker, per month and overall."""
    return activity.estimate_holders_per_ticker(
        _load_trades(Landing(spark, data_dir, log_dir=log_dir))
    )


def settlement_ladder(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return each account's cash inflows and outflows per settlement date."""
    landing = Landing(spark, data_dir, log_dir=log_dir)
    return activity.aggregate_cash_by_settle_date(
        _load_trades(landing), landing["market_calendar"]
    )


def daily_valuation(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Value each account's holdings at closing prices on every trading day."""
    landing = Landing(spark, data_dir, log_dir=log_dir)
    return valuation.compute_daily_valuation(
        _load_trades(landing), landing["price_quotes"], landing["market_calendar"]
    )


def account_performance(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return each account's performance against its target weights, and its maximum drawdown."""
    landing = Landing(spark, data_dir, log_dir=log_dir)
    return valuation.compute_performance(
        _load_trades(landing), landing["price_quotes"], landing["market_calendar"]
    )


def rebalance_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly rebalancing to each account's current weights against buy-and-hold, over all past prices."""
    landing = Landing(spark, data_dir)
    targets = get_current_targets(
        parse_sheets(landing["allocation_sheets"]).filter("verdict = 'ok'")
    )
    policies = resolve_policies(landing["broker_accounts"])
    return backtest.backtest_accounts(
        targets, policies, landing["price_quotes"], landing["market_calendar"]
    )


def unlogged_orders(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return broker orders missing from the trade log: manual orders, or orders that a run failed to log."""
    landing = Landing(spark, data_dir, log_dir=log_dir)
    return fills.find_unlogged_orders(
        _load_trades(landing),
        summarise_runs(landing["trade_log"]),
        landing["fill_notices"],
    )


def partial_fill_reconcile(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Reconcile the filled quantities in the trade log with the broker's fill notices."""
    landing = Landing(spark, data_dir, log_dir=log_dir)
    return fills.reconcile_fills(_load_trades(landing), landing["fill_notices"])


def fill_slippage(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return market order slippage against the last quoted price, per ticker and side."""
    landing = Landing(spark, data_dir, log_dir=log_dir)
    return fills.compute_slippage(landing["fill_notices"], landing["price_quotes"])

"""Track account positions across runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import first_match, named
from evenkeel.functions.numbers import share
from evenkeel.ledger.trades import LOAD_KEY
from evenkeel.operators.columns import evaluate_once
from evenkeel.operators.reuse import checkpoint
from evenkeel.operators.scan import (
    max_before,
    min_after,
    prefix_scan_by_time,
    sum_before,
    sum_overall,
)
from evenkeel.sources.tables import KeyedTable
from evenkeel.sources.workspace import Workspace

POSITIONS_SCHEMA = """
    account_id BIGINT, ticker STRING, quantity DOUBLE, weight DOUBLE, last_price DOUBLE,
    as_of TIMESTAMP"""
IS_CLOSED = "quantity = 0 AND weight = 0"
BROADCAST_MAX_TICKERS = 5_000


def get_latest_positions(trades: DataFrame) -> DataFrame:
    """Return one row per account and ticker in the account's latest load, including closed positions."""
    latest_loads = trades.groupBy("account_id").agg(*named(update_dt="max(update_dt)"))
    return (
        trades.groupBy(*LOAD_KEY, "ticker")
        .agg(
            *named(
                quantity="sum(after_quantity)",
                weight="max(weight)",
                last_price="max(current_price)",
            )
        )
        .join(latest_loads, LOAD_KEY)
        .withColumnRenamed("update_dt", "as_of")
    )


class PositionStore:
    """Current positions per account. Merging batches of complete loads is idempotent and order-independent."""

    def __init__(self, workspace: Workspace):
        self.table = KeyedTable(
            workspace.spark,
            workspace.path("positions"),
            POSITIONS_SCHEMA,
            key=["account_id"],
            newest=["as_of"],
            deleted=IS_CLOSED,
        )

    def merge(self, trades: DataFrame) -> None:
        """Upsert positions from cleaned trades, ignoring loads older than the stored one."""
        self.table.merge(get_latest_positions(trades))

    def read(self) -> DataFrame:
        return self.table.read()


def portfolios(positions: DataFrame) -> DataFrame:
    """Collect ``positions`` into one array per account, with at most one element per listed ticker."""
    positions_array = (
        "sort_array(collect_list(struct(ticker, quantity, weight, last_price)))"
    )
    return positions.groupBy("account_id").agg(*named(positions=positions_array))


def compute_drift_at_prices(
    accounts: DataFrame, prices: DataFrame, updated_tickers: DataFrame | None = None
) -> DataFrame:
    """Return the market value and drift, in percentage points, of each ``portfolios`` row at ``prices``.

    A position without a price falls back to its logged price. If ``updated_tickers`` is given, only
    accounts with a position in one of those tickers are valued.
    """
    update_flags = (prices if updated_tickers is None else updated_tickers).selectExpr(
        "ticker", "true AS has_moved"
    )
    quotes = prices.join(update_flags, "ticker", "left").selectExpr(
        "ticker", "struct(current_price, has_moved) AS quote"
    )
    price = "coalesce(quote.current_price, held.last_price)"
    position_values = (
        f"zip_with(positions, quotes, (held, quote) -> held.quantity * {price})"
    )
    drift = f"abs({share('value', 'market_value')} * 100 - held.weight * 100)"
    position_drifts = f"zip_with(positions, worth, (held, value) -> {drift})"
    return (
        _join_quotes(accounts, checkpoint(quotes))
        .filter(
            "true"
            if updated_tickers is None
            else "array_contains(quotes.has_moved, true)"
        )
        .select("*", *named(worth=position_values))
        .select(
            "*",
            *named(
                market_value="aggregate(worth, 0D, (total, value) -> total + value)"
            ),
        )
        .select("*", *named(gaps=position_drifts))
        .select(
            "account_id",
            *named(unquoted="bigint(size(quotes) - size(array_compact(quotes)))"),
            "market_value",
            *named(
                max_drift="round(array_max(gaps), 6)",
                total_drift="round(aggregate(gaps, 0D, (total, gap) -> total + gap), 6)",
            ),
        )
    )


def _join_quotes(accounts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add a ``quotes`` array with one entry per position. Small quote sets are broadcast to avoid a shuffle."""
    if quotes.count() <= BROADCAST_MAX_TICKERS:
        quote_map = quotes.agg(
            F.map_from_entries(F.collect_list(F.struct("ticker", "quote")))
        ).scalar()
        quote_lookup = "transform(positions, held -> market[held.ticker])"
        return evaluate_once(
            accounts.withColumn("market", quote_map), quotes=quote_lookup
        ).drop("market")
    account_quotes = (
        accounts.selectExpr(
            "account_id", "posexplode(positions.ticker) AS (place, ticker)"
        )
        .join(quotes, "ticker", "left")
        .groupBy("account_id")
        .agg(*named(quotes="sort_array(collect_list(struct(place, quote))).quote"))
    )
    return accounts.join(account_quotes, "account_id")


def find_position_breaks(trades: DataFrame) -> DataFrame:
    """Return positions whose opening quantity differs from the previous run's closing quantity."""
    positions = checkpoint(
        trades.groupBy(*LOAD_KEY, "ticker").agg(
            *named(opening="sum(current_quantity)", closing="sum(after_quantity)")
        )
    )
    loads = prefix_scan_by_time(
        positions.select(*LOAD_KEY).distinct(),
        ["account_id"],
        ["update_dt"],
        earlier_dt=max_before("update_dt"),
        later_dt=min_after("update_dt"),
    )
    # Emit each position twice: its opening quantity as the actual value for this load,
    # and its closing quantity as the expected value for the next.
    stack_expr = (
        "stack(2, earlier_dt, update_dt, 0D, opening, update_dt, later_dt, closing, 0D)"
    )
    break_kinds = {
        "appeared": "expected_quantity = 0",
        "vanished": "found_quantity = 0",
    }
    return (
        positions.join(loads, LOAD_KEY)
        .selectExpr(
            "account_id",
            "ticker",
            f"{stack_expr} AS (previous_dt, found_dt, expected, found)",
        )
        .filter("previous_dt IS NOT NULL AND found_dt IS NOT NULL")
        .groupBy("account_id", *named(update_dt="found_dt"), "ticker", "previous_dt")
        .agg(*named(expected_quantity="sum(expected)", found_quantity="sum(found)"))
        .filter("expected_quantity != found_quantity")
        .select(
            "*",
            *named(
                difference="found_quantity - expected_quantity",
                break_kind=first_match(break_kinds, "changed"),
            ),
        )
    )


def find_underfill_streaks(trades: DataFrame, min_loads: int = 2) -> DataFrame:
    """Return streaks of an account's consecutive loads in which a ticker's required buy was not fully filled."""
    shortfalls = checkpoint(
        trades.groupBy(*LOAD_KEY, *named(ticker="IF(direction = 1, ticker, NULL)")).agg(
            *named(
                shortfall="sum(IF(direction = 1, required_quantity - filled_quantity, 0))"
            )
        )
    )
    loads = prefix_scan_by_time(
        shortfalls.select(*LOAD_KEY).distinct(),
        ["account_id"],
        ["update_dt"],
        loads_before=sum_before("1"),
        load_count=sum_overall("1"),
    )
    numbered_shortfalls = prefix_scan_by_time(
        shortfalls.filter("shortfall > 0").join(loads, LOAD_KEY),
        ["account_id", "ticker"],
        ["update_dt"],
        shortfalls_before=sum_before("1"),
    ).fillna(0, ["loads_before", "shortfalls_before"])
    # Gaps and islands: both counts increase together within a streak, so their difference identifies it.
    return (
        numbered_shortfalls.groupBy(
            "account_id", "ticker", *named(streak="loads_before - shortfalls_before")
        )
        .agg(
            *named(
                first_dt="min(update_dt)",
                last_dt="max(update_dt)",
                loads="count(*)",
                last_shortfall="max_by(shortfall, update_dt)",
                is_open="bool_or(loads_before + 1 = load_count)",
            )
        )
        .filter(f"loads >= {min_loads}")
        .drop("streak")
    )

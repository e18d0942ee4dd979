"""Streaming jobs for price quotes. Each keeps one row of state per ticker."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from evenkeel.history.positions import (
    PositionStore,
    compute_drift_at_prices,
    portfolios,
)
from evenkeel.ledger.trades import clean_trades
from evenkeel.market.quotes import latest_prices, unusable_quotes
from evenkeel.operators.ranges import build_range_filter
from evenkeel.operators.reuse import checkpoint
from evenkeel.sources.arrivals import ingest_new_files
from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace
from evenkeel.streaming.job import StreamJob, foreach_changed_batch

PRICES_SCHEMA = (
    "ticker STRING, quote_id BIGINT, quoted_at TIMESTAMP, current_price DOUBLE"
)
DRIFT_SCHEMA = """
    account_id BIGINT, unquoted BIGINT, market_value DOUBLE, max_drift DOUBLE, total_drift DOUBLE"""


class LatestPrices(StreamJob):
    """Tracks the latest valid price per ticker and quarantines invalid quotes."""

    def __init__(self, landing: Landing, workspace: Workspace):
        super().__init__(landing, workspace)
        self.prices = self.keyed_table("latest_prices", PRICES_SCHEMA, key=["ticker"])

    def writers(self) -> dict[str, DataStreamWriter]:
        quotes = self.landing.stream("price_quotes")
        return {
            "latest_prices": foreach_changed_batch(
                latest_prices(quotes), self.prices.merge
            ),
            "unusable_quotes": self.quarantine_writer(
                "quotes", unusable_quotes(quotes)
            ),
        }

    def read(self) -> DataFrame:
        return self.prices.read()


class DriftMonitor(StreamJob):
    """Recomputes each account's drift from its target weights whenever one of its prices changes.

    ``positions`` are static while the job runs. By default they are derived from the landed trade log.
    """

    def __init__(
        self, landing: Landing, workspace: Workspace, positions: DataFrame | None = None
    ):
        super().__init__(landing, workspace)
        self.positions = positions
        self.portfolios: DataFrame | None = None
        self.prices = self.keyed_table("drift_prices", PRICES_SCHEMA, key=["ticker"])
        self.drift = self.keyed_table("drift", DRIFT_SCHEMA, key=["account_id"])

    def prepare(self) -> None:
        """Compute drift for all accounts at startup, since some never get a quote and positions may have changed."""
        self.portfolios = checkpoint(
            portfolios(
                self._logged_positions() if self.positions is None else self.positions
            )
        )
        self.drift.replace(compute_drift_at_prices(self.portfolios, self.prices.read()))

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "drift": foreach_changed_batch(
                latest_prices(self.landing.stream("price_quotes")), self._revalue
            )
        }

    def _logged_positions(self) -> DataFrame:
        store = PositionStore(self.workspace)

        # A load may span old and new files, so read all log rows in the new rows' update_dt ranges.
        def upsert_positions(new_rows: DataFrame) -> None:
            store.merge(
                clean_trades(
                    self.landing["trade_log"].filter(
                        build_range_filter(new_rows, "update_dt")
                    )
                )
            )

        ingest_new_files(
            self.landing, "trade_log", self.workspace, "positions", upsert_positions
        )
        return store.read()

    def _revalue(self, updated_prices: DataFrame) -> None:
        updated_prices = checkpoint(updated_prices)
        self.prices.merge(updated_prices)
        self.drift.merge(
            compute_drift_at_prices(self.portfolios, self.prices.read(), updated_prices)
        )

    def read(self) -> DataFrame:
        return self.drift.read()

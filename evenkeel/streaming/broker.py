"""Streaming jobs for broker responses and fill notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from evenkeel.broker.answers import select_call_statuses, validate_calls
from evenkeel.broker.balances import assemble_balances, select_balance_pages
from evenkeel.functions import named
from evenkeel.history.fills import ORDER_KEY, aggregate_order_fills
from evenkeel.operators.reuse import checkpoint
from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace
from evenkeel.streaming.copies import StreamDeduplicator
from evenkeel.streaming.job import StreamJob, foreach_changed_batch

BALANCES_SCHEMA = """
    request_id BIGINT, page_count INT, holdings BIGINT, stock_value DOUBLE, cash DOUBLE,
    total_value DOUBLE, problem STRING"""
WINDOWS_SCHEMA = """
    window_start TIMESTAMP, tr_id STRING, calls BIGINT, failed_calls BIGINT, is_alert BOOLEAN"""
ORDERS_SCHEMA = """
    account_id BIGINT, order_no BIGINT, ticker STRING, side STRING, order_quantity BIGINT,
    filled_quantity BIGINT, average_price DOUBLE, last_notice_at TIMESTAMP, order_state STRING"""

OUTAGE_WINDOW = "30 minutes"
OUTAGE_SLIDE = "10 minutes"
IS_OUTAGE = "failed_calls >= 3 AND failed_calls * 5 >= calls"


class BalanceAssembler(StreamJob):
    """Publishes a balance once all its pages have arrived, and updates it after a late retry.

    The latest successful call for each page is stored in a table, so the stream itself is stateless.
    When a request gets a new page, its balance is rebuilt from that table with the same code as in batch mode.
    """

    def __init__(self, landing: Landing, workspace: Workspace):
        super().__init__(landing, workspace)
        self._calls = landing.stream("balance_pages")
        self.pages = self.keyed_table(
            "balance_pages",
            select_balance_pages(self._calls, "before").schema,
            sorted_by="request_id",
            key=["request_id", "page_no"],
            newest=["page.call_id"],
        )
        self.balances = self.keyed_table(
            "whole_balances",
            BALANCES_SCHEMA,
            key=["request_id"],
            deleted="problem IS NOT NULL",
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        failed_calls = select_call_statuses(validate_calls(self._calls)).filter(
            "verdict != 'ok'"
        )
        return {
            "whole_balances": foreach_changed_batch(self._calls, self._assemble),
            "failed_calls": self.quarantine_writer("streamed_calls", failed_calls),
        }

    def _assemble(self, calls: DataFrame) -> None:
        new_pages = checkpoint(select_balance_pages(calls, "before"))
        self.pages.merge(new_pages)
        pages = self.pages.read_matching(new_pages, "request_id")
        self.balances.merge(
            assemble_balances(pages).select(
                "request_id",
                "stock_value",
                "total_value",
                "problem",
                *named(
                    page_count="last_page",
                    holdings="bigint(size(holdings) - 1)",
                    cash="double(cash)",
                ),
            )
        )

    def read(self) -> DataFrame:
        return self.balances.read().drop("problem")


class OutageAlerts(StreamJob):
    """Counts total and failed balance calls per endpoint over sliding windows, and flags likely outages."""

    def __init__(self, landing: Landing, workspace: Workspace):
        calls = validate_calls(landing.stream("balance_pages")).selectExpr(
            "call_id", "fetched_at", "tr_id", "verdict != 'ok' AS has_failed"
        )
        self.calls = StreamDeduplicator(
            landing, workspace, "checked_calls", calls, "call_id", "fetched_at"
        )
        super().__init__(landing, workspace, fed_by=self.calls)
        self.windows = self.keyed_table(
            "call_windows", WINDOWS_SCHEMA, key=["window_start", "tr_id"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        windowed_counts = (
            self.calls.table.stream()
            .groupBy(F.window("fetched_at", OUTAGE_WINDOW, OUTAGE_SLIDE), "tr_id")
            .agg(*named(calls="count(*)", failed_calls="count_if(has_failed)"))
            .select("*", *named(window_start="window.start", is_alert=IS_OUTAGE))
        )
        return {
            "call_windows": foreach_changed_batch(windowed_counts, self.windows.merge)
        }

    def read(self) -> DataFrame:
        return self.windows.read()


class OrderFills(StreamJob):
    """Tracks each broker order's filled quantity, average price and state."""

    def __init__(self, landing: Landing, workspace: Workspace):
        notices = landing.stream("fill_notices")
        self.notices = StreamDeduplicator(
            landing, workspace, "fill_notices", notices, "notice_id", "noticed_at"
        )
        super().__init__(landing, workspace, fed_by=self.notices)
        self.orders = self.keyed_table("broker_orders", ORDERS_SCHEMA, key=ORDER_KEY)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "broker_orders": foreach_changed_batch(
                aggregate_order_fills(self.notices.table.stream()), self.orders.merge
            )
        }

    def read(self) -> DataFrame:
        return self.orders.read()

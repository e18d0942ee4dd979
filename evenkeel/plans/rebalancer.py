"""The rebalancing pipeline, from landing tables to order results."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.accounts.register import (
    DEFAULT_POLICY,
    AccountPolicy,
    classify_accounts,
    resolve_policies,
)
from evenkeel.broker.balances import extract_cash_summary, assemble_opening_balances
from evenkeel.functions import named
from evenkeel.market.quote_book import QuoteBook
from evenkeel.operators.reuse import BROADCAST_ROWS, checkpoint, checkpoint_partitioned
from evenkeel.plans.lines import build_plan_lines
from evenkeel.plans.orders import execute_plan, execute_sells, preview_plan
from evenkeel.plans.reports import with_run_totals
from evenkeel.plans.worksheets import (
    READINESS_COLUMNS,
    build_worksheets,
    build_priced_targets,
)
from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace


class Rebalancer:
    """Computes plans and order results for ``requests``, without sending or logging anything.

    ``requests`` defaults to all requests in the landing zone. Jobs that plan repeatedly can pass
    a ``quote_book`` to avoid rescanning historical quotes.
    """

    def __init__(
        self,
        landing: Landing,
        requests: DataFrame | None = None,
        policy: AccountPolicy = DEFAULT_POLICY,
        quote_book: QuoteBook | None = None,
    ):
        self.landing = landing
        self.policy = policy
        self.quote_book = quote_book
        self.requests = (
            landing["run_requests"] if requests is None else checkpoint(requests)
        )
        self._selection = None
        if requests is not None:
            key_ranges = {
                key: f"array(min({key}), max({key}))"
                for key in ("request_id", "account_id")
            }
            max_micros = "coalesce(unix_micros(max(requested_at)), 0)"
            self._selection = self.requests.agg(
                *named(size="count(*)", last_micros=max_micros, **key_ranges)
            ).first()

    @classmethod
    def for_retirement_accounts(cls, landing: Landing) -> Self:
        """Create a rebalancer for IRP account requests only, to avoid parsing other balances and sheets."""
        accounts = classify_accounts(landing["broker_accounts"]).filter("is_irp")
        return cls(
            landing, landing["run_requests"].join(accounts, "account_id", "left_semi")
        )

    def table(self, name: str, key: str) -> DataFrame:
        """Read a landing table and filter it on column ``key`` using ``narrowed``."""
        return self.narrowed(self.landing[name], key)

    def narrowed(self, rows: DataFrame, key: str) -> DataFrame:
        """Filter ``rows`` to the selected requests, as far as possible without a shuffle.

        A range filter on ``key`` is pushed down to the scan. Small selections are also matched
        exactly with a broadcast semi join.
        """
        if self._selection is None:
            return rows
        rows = rows.filter(F.col(key).between(*self._selection[key]))
        if self._selection.size > BROADCAST_ROWS:
            return rows
        return rows.join(F.broadcast(self.requests.select(key)), key, "left_semi")

    def quotes(self, sheets: DataFrame) -> DataFrame:
        """Return the quotes for pricing ``sheets``, pushing the latest selected request time down to the scan."""
        quotes = (
            self.quote_book.quotes_for(self.requests, sheets)
            if self.quote_book
            else self.landing["price_quotes"]
        )
        if self._selection is None:
            return quotes
        return quotes.filter(
            f"quoted_at <= timestamp_micros({self._selection.last_micros})"
        )

    def keep_worksheets(self) -> DataFrame:
        """Materialize the worksheets for jobs that use them more than once."""
        self.worksheets = checkpoint_partitioned(self.worksheets)
        return self.worksheets

    def quarantine_unready(self, workspace: Workspace) -> None:
        """Quarantine the requests that cannot be planned, recording the check that each one failed."""
        unready_requests = (
            self.keep_worksheets()
            .filter("status != 'ready'")
            .select(*READINESS_COLUMNS)
        )
        workspace.quarantine("unready_requests", unready_requests, ["request_id"])

    @cached_property
    def worksheets(self) -> DataFrame:
        """One row per request, with its planning inputs and readiness status."""
        accounts = classify_accounts(self.table("broker_accounts", "account_id"))
        sheets = self.table("allocation_sheets", "account_id")
        return build_worksheets(
            self.requests.drop("app_amount"),
            resolve_policies(accounts, self.policy).drop(
                "user_id", "account_number", "account_class", "violations"
            ),
            build_priced_targets(self.requests, sheets, self.quotes(sheets)),
            assemble_opening_balances(self.table("balance_pages", "request_id")),
        )

    def plan(self, condition: str = "true") -> DataFrame:
        """Return the plan lines for ready requests whose worksheet matches ``condition``."""
        return build_plan_lines(self.worksheets.filter(condition))

    def results(self) -> DataFrame:
        """Return plan lines with their order outcomes for accounts allowed to place orders."""
        return execute_plan(self.plan("NOT is_irp"), *self._order_calls())

    def sells(self) -> DataFrame:
        """Return only the sell orders from ``results``."""
        return execute_sells(self.plan("NOT is_irp"), *self._order_calls())

    def preview(self) -> DataFrame:
        """Preview the orders that could be placed now, for accounts allowed to place orders."""
        return preview_plan(
            self.plan("NOT is_irp"), self.table("order_capacity", "request_id")
        )

    def closing_cash(self) -> DataFrame:
        """Return the broker-reported cash balances after each request's orders."""
        return extract_cash_summary(self.table("balance_pages", "request_id"), "after")

    def with_closing_cash(self, results: DataFrame) -> DataFrame:
        """Add a ``closing_cash`` column with the D+2 cash balance after each request's orders."""
        closing_balances = self.closing_cash().selectExpr(
            "request_id", "prvs_rcdl_excc_amt AS closing_cash"
        )
        return results.join(closing_balances, "request_id", "left")

    def with_totals(self, results: DataFrame) -> DataFrame:
        """Add each account's asset totals before and after the run to ``results``."""
        return with_run_totals(self.with_closing_cash(results))

    def _order_calls(self) -> tuple[DataFrame, DataFrame]:
        return self.table("order_capacity", "request_id"), self.table(
            "order_responses", "request_id"
        )

"""Streaming job that builds rebalancing plans from run requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from evenkeel.market.quote_book import QuoteBook
from evenkeel.plans.rebalancer import Rebalancer
from evenkeel.plans.rollups import newest_plans, summarize_plan_volumes
from evenkeel.sources.landing import Landing
from evenkeel.sources.schemas import REQUEST_ORDER
from evenkeel.sources.workspace import Workspace
from evenkeel.streaming.job import StreamJob, foreach_changed_batch

PLANS_SCHEMA = """
    account_id BIGINT, request_id BIGINT, requested_at TIMESTAMP, plan_order INT, ticker STRING,
    stock_nm STRING, category_1 STRING, category_2 STRING, weight DOUBLE, current_price DOUBLE,
    current_quantity DOUBLE, current_value DOUBLE, current_pct DOUBLE, target_value DOUBLE,
    required_value DOUBLE, required_quantity BIGINT, required_transaction STRING,
    is_liquidation BOOLEAN"""


class LatestPlans(StreamJob):
    """Builds a plan for each incoming request and stores the latest plan per account."""

    def __init__(self, landing: Landing, workspace: Workspace):
        super().__init__(landing, workspace)
        self.plans = self.keyed_table(
            "newest_plans", PLANS_SCHEMA, key=["account_id"], newest=REQUEST_ORDER
        )
        self.quote_book = QuoteBook(landing, workspace)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "newest_plans": foreach_changed_batch(
                self.landing.stream("run_requests"), self._plan
            )
        }

    def _plan(self, requests: DataFrame) -> None:
        rebalancer = Rebalancer(self.landing, requests, quote_book=self.quote_book)
        rebalancer.quarantine_unready(self.workspace)
        self.plans.merge(newest_plans(rebalancer.worksheets))

    def read(self) -> DataFrame:
        """Return a volume summary of each stored plan."""
        return summarize_plan_volumes(self.plans.read())

"""The rebalancing job for all accounts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.accounts.register import DEFAULT_POLICY, AccountPolicy
from evenkeel.jobs.action_plans import ActionPlanStore
from evenkeel.jobs.decisions import DecisionStore, DecisionBatch
from evenkeel.jobs.outcomes import decide_outcomes
from evenkeel.ledger.gate import DEFAULT_RULE, GateRule
from evenkeel.ledger.log import TradeLog, build_run_markers
from evenkeel.market.quote_book import QuoteBook
from evenkeel.operators.pick import latest
from evenkeel.operators.reuse import checkpoint, checkpoint_partitioned
from evenkeel.plans.messages import (
    MESSAGE_SCHEMA,
    Link,
    build_manual_plan_messages,
    build_run_messages,
)
from evenkeel.plans.orders import BROKER_REQUEST_SCHEMA, build_broker_requests
from evenkeel.plans.rebalancer import Rebalancer
from evenkeel.plans.reports import with_run_totals
from evenkeel.sources.landing import Landing
from evenkeel.sources.schemas import REQUEST_ORDER
from evenkeel.sources.workspace import Workspace

# The ``RebalanceRun`` methods that apply decisions, ordered so that the job can recover from a crash at any point.
STEPS = (
    "quarantine",
    "log_starts",
    "post_orders",
    "log_results",
    "publish_plans",
    "post_messages",
)


@dataclass(frozen=True)
class RunOptions:
    """Job options: account filters (all accounts by default), policy, gate rule and message links.

    ``force`` bypasses the trading calendar and the gate, and reprocesses an account's latest request
    if an earlier pass skipped it.
    """

    account_ids: Sequence[int] = ()
    account_type: str | None = None
    force: bool = False
    policy: AccountPolicy = DEFAULT_POLICY
    rule: GateRule = DEFAULT_RULE
    log_link: Link | None = None
    plan_link: Link | None = None

    def selected_requests(self, landing: Landing) -> DataFrame | None:
        """Return the landed requests with the filters and force flag applied, or None if none are set."""
        all_requests = requests = landing["run_requests"]
        if self.account_ids:
            requests = requests.filter(F.col("account_id").isin(*self.account_ids))
        if self.account_type is not None:
            accounts = landing["broker_accounts"].filter(
                F.col("account_type") == self.account_type
            )
            requests = requests.join(accounts, "account_id", "left_semi")
        if self.force:
            requests = requests.withColumn("is_force", F.lit(True))
        return None if requests is all_requests else requests


ALL_ACCOUNTS = RunOptions()


class RebalanceRun:
    """Decides the outcome of each pending request in the workspace and applies the decisions.

    Each request is planned once. Its decision is persisted before any side effects, and every step
    is idempotent. An interrupted job can therefore be completed by rerunning it, even if new data
    has landed in the meantime.
    """

    def __init__(
        self, landing: Landing, workspace: Workspace, options: RunOptions = ALL_ACCOUNTS
    ):
        self.landing = landing
        self.workspace = workspace
        self.options = options
        self.log = TradeLog(workspace)
        self.decisions = DecisionStore(workspace)
        self.orders = workspace.outbox(
            "orders", BROKER_REQUEST_SCHEMA, ["request_id", "send_no"]
        )
        self.messages = workspace.outbox("messages", MESSAGE_SCHEMA, ["request_id"])
        self._has_adopted = False

    def adopt_log(self) -> None:
        """Import new rows from the landed log into the job's log, and use the job's log for gate checks."""
        self.log.adopt_landed(self.landing)
        self._has_adopted = True

    def execute(self, steps: Sequence[str] = STEPS) -> DataFrame:
        """Decide pending requests, apply ``steps`` to all decisions, and return every request's outcome."""
        self.decide()
        for step in steps:
            self.decisions.carry_out(step, getattr(self, step))
        return self.decisions.outcomes.read().drop(
            "account_type", "requested_at", "pass_name"
        )

    def decide(self) -> None:
        """Plan, gate and commit pending requests. No broker responses or quotes are read if none are pending."""
        requests = self.options.selected_requests(self.landing)
        is_first_pass = not self.decisions.outcomes.exists()
        if not is_first_pass:
            requests = self._still_open(
                self.landing["run_requests"] if requests is None else requests
            )
            if requests.isEmpty():
                return
        quote_book = None if is_first_pass else QuoteBook(self.landing, self.workspace)
        rebalancer = Rebalancer(self.landing, requests, self.options.policy, quote_book)
        worksheets = rebalancer.keep_worksheets()
        # Each join input has at most one row per request and ticker, so there is no key skew.
        results = checkpoint_partitioned(rebalancer.results())

        log = rebalancer.narrowed(
            self.log.read() if self._has_adopted else self.landing["trade_log"],
            "account_id",
        )
        if not is_first_pass:
            log = log.unionByName(
                self._earlier_runs(requests), allowMissingColumns=True
            )
        calendar = self.landing["market_calendar"]
        outcomes = checkpoint(
            decide_outcomes(worksheets, results, calendar, log, self.options.rule)
        )
        accepted = outcomes.filter(
            "outcome IN ('completed', 'tested', 'planned')"
        ).select("request_id", "outcome")
        order_lines = rebalancer.with_closing_cash(results).join(accepted, "request_id")
        plan_lines = rebalancer.plan("is_irp").join(accepted, "request_id")
        self.decisions.commit(
            outcomes, order_lines.unionByName(plan_lines, allowMissingColumns=True)
        )

    def quarantine(self, batch: DecisionBatch) -> None:
        """Quarantine rejected and failed requests along with the reason."""
        self.workspace.quarantine(
            "requests", batch.requests("rejected", "failed"), ["request_id"]
        )

    def log_starts(self, batch: DecisionBatch) -> None:
        """Write a start marker for every run that passed the gate, before any orders are posted."""
        self.log.mark_started(
            batch.all_requests.filter("rows_logged > 0"), batch.is_replay
        )

    def post_orders(self, batch: DecisionBatch) -> None:
        """Append the orders of completed runs to the orders outbox."""
        self.orders.append_new(
            build_broker_requests(batch.lines("completed")), batch.is_replay
        )

    def log_results(self, batch: DecisionBatch) -> None:
        """Log the results without account numbers or intermediate columns, then write the completion markers."""
        lines = batch.lines("completed")
        log_columns = [
            name for name in self.log.table.schema.names if name in lines.columns
        ]
        self.log.add_trades(lines.select("requested_at", *log_columns), batch.is_replay)
        self.log.mark_completed(batch.requests("completed"), batch.is_replay)

    def publish_plans(self, batch: DecisionBatch) -> None:
        """Replace the action plan of each retirement account in the batch with its latest plan."""
        latest_runs = latest(batch.requests("planned"), ["account_id"], REQUEST_ORDER)
        ActionPlanStore(self.workspace).publish(
            batch.lines("planned").join(latest_runs, "request_id", "left_semi")
        )

    def post_messages(self, batch: DecisionBatch) -> None:
        """Queue messages for account owners: reports for completed and tested runs, and retirement plan notices."""
        reports = build_run_messages(
            with_run_totals(batch.lines("completed", "tested")), self.options.log_link
        )
        notices = build_manual_plan_messages(
            batch.lines("planned"), self.options.plan_link
        )
        self.messages.append_new(
            reports.union(notices.select(*reports.columns)), batch.is_replay
        )

    def _still_open(self, requests: DataFrame) -> DataFrame:
        """Return the ``requests`` that have no final outcome from an earlier pass."""
        processed = self.decisions.outcomes.read()
        if self.options.force:
            newest = latest(requests, ["account_id"], REQUEST_ORDER).selectExpr(
                "request_id", "true AS is_newest"
            )
            processed = processed.join(newest, "request_id", "left").filter(
                "outcome != 'skipped' OR is_newest IS NULL"
            )
        return checkpoint(requests.join(processed, "request_id", "left_anti"))

    def _earlier_runs(self, requests: DataFrame) -> DataFrame:
        """Build markers for previously admitted runs so that the gate sees them even if they are not logged yet.

        A request can arrive out of order, after a later request for the same account has traded. To prevent
        a second trade, a synthetic completion marker is added at the late request's timestamp.
        """
        admitted = self.decisions.outcomes.read().filter("rows_logged > 0")
        admitted = checkpoint(admitted.join(requests, "account_id", "left_semi"))
        completions = build_run_markers(
            admitted.filter("outcome = 'completed'"), "completed"
        )
        last_completions = completions.groupBy("account_id").agg(
            F.max("update_dt").alias("update_dt")
        )
        synthetic = (
            requests.join(checkpoint(last_completions), "account_id")
            .filter("requested_at < update_dt")
            .selectExpr(
                "account_id", "requested_at AS update_dt", "'completed' AS run_status"
            )
        )
        return (
            build_run_markers(admitted, "started")
            .union(completions)
            .unionByName(synthetic, allowMissingColumns=True)
        )

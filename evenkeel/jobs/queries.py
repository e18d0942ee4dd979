"""Entry points of the scheduled jobs. Passing the same ``out_dir`` again resumes a job."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.jobs.action_plans import ActionPlanStore
from evenkeel.jobs.run import ALL_ACCOUNTS, RebalanceRun, RunOptions
from evenkeel.ledger.gate import with_eligibility
from evenkeel.ledger.log import TradeLog
from evenkeel.ledger.status import summarise_account_status
from evenkeel.operators.reuse import checkpoint
from evenkeel.plans.messages import build_manual_plan_messages
from evenkeel.plans.rebalancer import Rebalancer
from evenkeel.plans.rollups import newest_plans
from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace


def rebalance_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = ALL_ACCOUNTS,
) -> DataFrame:
    """Run every request through validation, eligibility, planning, ordering, logging and reporting; return outcomes."""
    return RebalanceRun(
        Landing(spark, data_dir), Workspace(spark, out_dir), options
    ).execute()


def rebalance_dry_run(
    spark: SparkSession, data_dir: str, options: RunOptions = ALL_ACCOUNTS
) -> DataFrame:
    """Preview the orders each valid request could place now. Nothing is sent, logged or published."""
    landing = Landing(spark, data_dir)
    return Rebalancer(
        landing, options.selected_requests(landing), options.policy
    ).preview()


def trade_log_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the landing zone's trade log, append each run's markers and results, and return the appended rows."""
    appended = _update_trade_log(spark, data_dir, out_dir).own_rows()
    return appended.select(
        "request_id",
        "entry_no",
        "account_id",
        "run_id",
        "row_type",
        "run_status",
        "update_dt",
        "reg_date",
        "ticker",
        "required_transaction",
        "requested_quantity",
        "filled_quantity",
        "transaction_quantity",
        "is_success",
    )


def order_outbox(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the market orders of all completed runs to the outbox exactly once, and return the outbox."""
    run = RebalanceRun(Landing(spark, data_dir), Workspace(spark, out_dir))
    run.execute(["post_orders"])
    return run.orders.read().drop("run_date")


def message_outbox(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every run report and retirement plan notice to the outbox exactly once, and return the outbox."""
    run = RebalanceRun(Landing(spark, data_dir), Workspace(spark, out_dir))
    run.execute(["post_messages"])
    return run.messages.read().drop("run_date")


def live_log_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the job's trade log, then summarise each account's runs, crashes and trades from it."""
    return summarise_account_status(
        _update_trade_log(spark, data_dir, out_dir).read(),
        Landing(spark, data_dir)["market_calendar"],
    )


def pension_plan_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the latest plan of each retirement account, and return all published lines."""
    landing = Landing(spark, data_dir)
    retirement_worksheets = Rebalancer.for_retirement_accounts(landing).worksheets
    eligible = with_eligibility(
        retirement_worksheets, landing["market_calendar"], log=None
    ).filter("should_run")
    latest_plans = checkpoint(newest_plans(eligible))
    workspace = Workspace(spark, out_dir)
    store = ActionPlanStore(workspace)
    store.publish(latest_plans)
    workspace.post(
        "plan_notices", build_manual_plan_messages(latest_plans), ["request_id"]
    )
    return store.read().selectExpr(
        "bigint(account_id)",
        "ticker",
        "bigint(request_id)",
        "int(line_no)",
        "stock_nm",
        "category_1",
        "required_transaction",
        "required_quantity",
        "double(weight)",
        "double(target_value)",
    )


def _update_trade_log(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> TradeLog:
    """Return the job's trade log after importing the landing zone's log and appending every decided run.

    The eligibility check reads this same log.
    """
    run = RebalanceRun(Landing(spark, data_dir), Workspace(spark, out_dir))
    run.adopt_log()
    run.execute(["log_starts", "log_results"])
    return run.log

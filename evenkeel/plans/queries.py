"""Queries for rebalance plans, orders and reports. They cover all requests, regardless of eligibility."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.ledger.queries import run_eligibility
from evenkeel.plans import messages, reports, rollups
from evenkeel.plans.lines import PLAN_COLUMNS
from evenkeel.plans.rebalancer import Rebalancer
from evenkeel.plans.worksheets import READINESS_COLUMNS, get_allocated_prices
from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace

_ORDER_COLUMNS = ("request_id", "ticker", "transaction_order", "required_quantity")
_QUANTITY_COLUMNS = ("enable_quantity", "requested_quantity", "filled_quantity")
_OUTCOME_COLUMNS = ("skipped_reason", "is_success", "response_msg")


def _create_rebalancer(spark: SparkSession, data_dir: str) -> Rebalancer:
    return Rebalancer(Landing(spark, data_dir))


def _lines_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    rebalancer = _create_rebalancer(spark, data_dir)
    return rebalancer.with_totals(rebalancer.results())


def _retirement_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rebalancer.for_retirement_accounts(Landing(spark, data_dir)).plan()


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price of each allocated ticker as of each request's timestamp."""
    landing = Landing(spark, data_dir)
    return get_allocated_prices(
        landing["run_requests"], landing["allocation_sheets"], landing["price_quotes"]
    )


def plan_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status: ready for planning, or the first check it fails."""
    return _create_rebalancer(spark, data_dir).worksheets.select(*READINESS_COLUMNS)


def rebalance_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the required buys and sells for each ready request, and quarantine the other requests."""
    rebalancer = _create_rebalancer(spark, data_dir)
    rebalancer.quarantine_unready(Workspace(spark, out_dir))
    return rebalancer.plan().select(*PLAN_COLUMNS)


def unallocated_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings that each account's latest plan liquidates because they are not on its allocation sheet."""
    liquidations = rollups.newest_plans(
        _create_rebalancer(spark, data_dir).worksheets
    ).filter("is_liquidation")
    return liquidations.select(
        "account_id",
        "ticker",
        "request_id",
        "stock_nm",
        "required_quantity",
        "current_value",
        "current_pct",
    )


def sell_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned sell orders, sized by the sellable quantity reported by the broker."""
    return (
        _create_rebalancer(spark, data_dir)
        .sells()
        .select(*_ORDER_COLUMNS, *_QUANTITY_COLUMNS, *_OUTCOME_COLUMNS)
    )


def buy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned buy orders, sequenced smallest first and sized by the cash remaining after earlier buys."""
    buys = (
        _create_rebalancer(spark, data_dir)
        .results()
        .filter("required_transaction = 'buy'")
    )
    return buys.select(
        *_ORDER_COLUMNS,
        "cash_before",
        "calc_price",
        *_QUANTITY_COLUMNS,
        *_OUTCOME_COLUMNS,
        "cash_after",
    )


def rebalance_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan lines with their order outcomes for all accounts allowed to place orders."""
    results = _create_rebalancer(spark, data_dir).results()
    return results.select(
        "request_id",
        "ticker",
        "account_id",
        "stock_nm",
        "weight",
        "current_price",
        "current_value",
        "required_transaction",
        "required_quantity",
        "plan_order",
        *_QUANTITY_COLUMNS,
        "transaction_quantity",
        *_OUTCOME_COLUMNS,
        "transaction_order",
    )


def rebalance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's total assets, including cash, before and after each run."""
    first_lines = _lines_with_totals(spark, data_dir).filter("plan_order = 0")
    return first_lines.select("request_id", "account_id", *reports.TOTALS_COLUMNS)


def rebalance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's allocation percentage and deviation from target, before and after the run."""
    stocks = reports.with_allocation_percentages(
        _lines_with_totals(spark, data_dir)
    ).filter(reports.IS_STOCK)
    pct_columns = ("target_pct", "before_pct", "after_pct", "before_gap", "after_gap")
    return stocks.select(
        "request_id", "ticker", "display_name", "after_value", *pct_columns
    )


def rebalance_message(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a chat message summarizing each run to an outbox table and return the outbox."""
    run_reports = messages.build_run_messages(_lines_with_totals(spark, data_dir))
    outbox = Workspace(spark, out_dir).post("run_reports", run_reports, ["request_id"])
    return outbox.select("request_id", "title", "message")


def cash_tracking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's broker-reported closing cash against the cash expected from its fills."""
    rebalancer = _create_rebalancer(spark, data_dir)
    return reports.audit_cash(rebalancer.results(), rebalancer.closing_cash())


def manual_action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked sells and buys that retirement account owners must place manually."""
    lines = reports.with_manual_actions(_retirement_plans(spark, data_dir))
    pct_columns = ("current_pct", "target_pct", "delta_pct")
    return lines.filter("side IS NOT NULL").select(
        "request_id",
        "ticker",
        "action_no",
        "side",
        "display_name",
        "signed_quantity",
        *pct_columns,
    )


def manual_plan_message(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a chat message for each retirement account plan to an outbox table and return the outbox."""
    notices = messages.build_manual_plan_messages(_retirement_plans(spark, data_dir))
    outbox = Workspace(spark, out_dir).post("plan_notices", notices, ["request_id"])
    return outbox.select("request_id", "buys", "sells", "message")


def category_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current and target value by asset category across all accounts' latest plans."""
    return rollups.exposure_by_category(
        rollups.newest_plans(_create_rebalancer(spark, data_dir).worksheets)
    )


def planned_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate planned buy and sell quantities by day and ticker across all accounts."""
    worksheets = _create_rebalancer(spark, data_dir).worksheets
    return rollups.demand_by_day(worksheets, run_eligibility(spark, data_dir))

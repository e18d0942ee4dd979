"""Queries and jobs over broker responses. None of them places orders or writes to the trade log."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.accounts.register import resolve_policies, with_irp_flag
from evenkeel.broker import (
    answers,
    balances,
    capacity,
    cash_checks,
    diagnostics,
    holdings,
    overseas,
)
from evenkeel.operators.reuse import checkpoint
from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace


def _load_opening_cash(landing: Landing) -> DataFrame:
    return balances.extract_cash_summary(landing["balance_pages"], "before")


def _load_buy_limits(landing: Landing) -> DataFrame:
    requests = with_irp_flag(landing["run_requests"], landing["broker_accounts"])
    return capacity.get_buy_limits(requests, landing["order_capacity"])


def _load_overseas_lines(landing: Landing) -> DataFrame:
    return overseas.extract_overseas_lines(
        overseas.select_inquiry_pages(landing["oversea_pages"])
    )


def response_guard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every balance call and quarantine failed calls without their payloads."""
    calls = answers.validate_calls(Landing(spark, data_dir)["balance_pages"])
    call_statuses = checkpoint(answers.select_call_statuses(calls).distinct())
    Workspace(spark, out_dir).quarantine(
        "calls", call_statuses.filter("verdict != 'ok'"), ["call_id"]
    )
    return call_statuses


def broker_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily call counts and failure rates for each type of broker call."""
    landing = Landing(spark, data_dir)
    return answers.compute_daily_failure_rates(
        {name: landing[name] for name in answers.CALL_TABLES}
    )


def balance_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the holdings of all valid balance calls, whether sent as an array or a single object."""
    return answers.extract_holding_entries(
        answers.validate_calls(Landing(spark, data_dir)["balance_pages"])
    )


def balance_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each balance's completeness and contents after dropping retries and extra pages."""
    pages = balances.select_balance_pages(
        Landing(spark, data_dir)["balance_pages"], "before", "after"
    )
    return balances.check_pagination(pages)


def cash_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash and valuation figures of each balance before and after its orders."""
    return balances.extract_cash_summary(
        Landing(spark, data_dir)["balance_pages"], "before", "after"
    )


def total_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each request's domestic holdings and cash, and quarantine invalid balances."""
    opening_balances = checkpoint(
        balances.assemble_opening_balances(Landing(spark, data_dir)["balance_pages"])
    )
    invalid_balances = opening_balances.filter("problem IS NOT NULL").select(
        "request_id", "problem"
    )
    Workspace(spark, out_dir).quarantine("balances", invalid_balances)
    return balances.explode_balance_lines(opening_balances)


def oversea_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return overseas holdings and cash in won, and quarantine failed inquiries."""
    pages = checkpoint(
        overseas.select_inquiry_pages(Landing(spark, data_dir)["oversea_pages"])
    )
    failed_inquiries = overseas.find_failed_inquiries(pages)
    Workspace(spark, out_dir).quarantine("inquiries", failed_inquiries)
    return overseas.extract_overseas_lines(pages).drop("rate_currency", "is_cash")


def oversea_currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the overseas holdings of all accounts by market and currency."""
    landing = Landing(spark, data_dir)
    return holdings.compute_market_exposure(
        _load_overseas_lines(landing),
        landing["run_requests"],
        landing["exchange_markets"],
    )


def owner_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one combined portfolio per owner across all their accounts and markets."""
    landing = Landing(spark, data_dir)
    return holdings.aggregate_holdings_by_owner(
        landing["broker_accounts"],
        landing["run_requests"],
        balances.assemble_opening_balances(landing["balance_pages"]),
        _load_overseas_lines(landing),
    )


def buy_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's buy limit before any order and after the sell orders."""
    return _load_buy_limits(Landing(spark, data_dir))


def buy_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of shares that D+2 cash can buy in one order with the broker's figure."""
    landing = Landing(spark, data_dir)
    return capacity.compute_single_buy_capacity(
        landing["run_requests"],
        resolve_policies(landing["broker_accounts"]),
        _load_opening_cash(landing),
        landing["order_capacity"],
    )


def cash_verification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile cash, holdings, total and buy limit, and also publish failed checks separately."""
    landing = Landing(spark, data_dir)
    check_results = checkpoint(
        cash_checks.verify_cash(
            landing["run_requests"],
            balances.assemble_opening_balances(landing["balance_pages"]),
            _load_buy_limits(landing),
        )
    )
    Workspace(spark, out_dir).publish(
        "failed_cash_checks", cash_checks.filter_failed_checks(check_results)
    )
    return check_results


def cash_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three definitions of available cash: settled, derived from the buy limit, and D+2."""
    landing = Landing(spark, data_dir)
    return cash_checks.compare_cash_definitions(
        _load_opening_cash(landing), landing["order_capacity"]
    )


def buy_limit_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's buy limit is constant or varies by ticker and order type."""
    landing = Landing(spark, data_dir)
    return cash_checks.check_limit_consistency(
        landing["order_capacity"], _load_opening_cash(landing)
    )


def orderable_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buy limit's residual after whole shares, and which day's cash it matches."""
    landing = Landing(spark, data_dir)
    return cash_checks.compute_limit_residuals(
        landing["order_capacity"], _load_opening_cash(landing)
    )


def empty_balance_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the responses to diagnostic balance calls to find the parameters that work."""
    landing = Landing(spark, data_dir)
    return diagnostics.compare_probes(landing["balance_pages"], landing["run_requests"])


def payload_value_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the JSON paths in broker responses that hold the amount shown in the broker's app."""
    landing = Landing(spark, data_dir)
    return diagnostics.find_app_amounts(
        landing["balance_pages"], landing["run_requests"]
    )


def balance_cursor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each balance's pagination cursors reach a last page, a missing page or a cycle."""
    return diagnostics.trace_pagination_cursors(
        Landing(spark, data_dir)["balance_pages"]
    )

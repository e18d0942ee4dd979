"""Queries and jobs over the trade log's runs and rows. None of them modifies the log.

If ``log_dir`` is set to a rebalancing job's workspace, the runs of that job are included too.
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.accounts.register import with_irp_flag
from evenkeel.ledger import audit, gate, runs
from evenkeel.ledger.trades import clean_trades, get_migrated_trades_table
from evenkeel.operators.reuse import checkpoint
from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace


def run_gate(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Count the finished or in-progress runs from the past week that block each request."""
    landing = Landing(spark, data_dir, log_dir=log_dir)
    flagged = gate.flag_blocked_requests(landing["run_requests"], landing["trade_log"])
    return flagged.select("request_id", "account_id", "blocking_runs", "is_blocked")


def run_eligibility(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Determine whether each request may run, based on its flags, the trading calendar and the gate."""
    landing = Landing(spark, data_dir, log_dir=log_dir)
    requests = with_irp_flag(landing["run_requests"], landing["broker_accounts"])
    eligibility = gate.with_eligibility(
        requests, landing["market_calendar"], landing["trade_log"]
    )
    return eligibility.select(
        "request_id", "account_id", "reason", "should_run", "writes_log"
    )


def run_classification(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Classify every logged run as finished, running, stale, unmarked or legacy."""
    log = Landing(spark, data_dir, log_dir=log_dir)["trade_log"]
    return runs.classify_runs(runs.summarise_runs(log.distinct()), log).drop("now")


def stale_run_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Return the accounts with an unrecovered stale run, and publish the retryable ones to the retry queue."""
    landing = Landing(spark, data_dir, log_dir=log_dir)
    accounts = checkpoint(
        runs.find_unrecovered_accounts(landing["trade_log"], landing["market_calendar"])
    )
    Workspace(spark, out_dir).publish(
        "retry_queue", accounts.filter("action = 'retry'")
    )
    return accounts


def repeat_run_audit(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Find runs that bypassed the gate, either by being forced or through a race condition."""
    return runs.find_gate_violations(
        Landing(spark, data_dir, log_dir=log_dir)["trade_log"]
    )


def retry_chains(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Return each account's outages, with the number of consecutive crashed runs and the time to recover."""
    return runs.find_crash_chains(
        Landing(spark, data_dir, log_dir=log_dir)["trade_log"]
    )


def trade_log_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Rebuild the clean trades table, partitioned by trade date, from the log's trade rows."""
    table = get_migrated_trades_table(Workspace(spark, out_dir))
    table.replace(clean_trades(Landing(spark, data_dir, log_dir=log_dir)["trade_log"]))
    return table.read()


def trade_log_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Publish the log rows that fail validation, and return violation counts per partition and rule."""
    invalid_rows = audit.find_invalid_rows(
        Landing(spark, data_dir, log_dir=log_dir)["trade_log"]
    )
    return audit.count_violations_by_partition(
        Workspace(spark, out_dir).publish("offending_log_rows", invalid_rows)
    )

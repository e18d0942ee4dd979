"""Entry points that run each streaming job over all available data. Reuse ``out_dir`` to resume a job."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace
from evenkeel.streaming.broker import BalanceAssembler, OrderFills, OutageAlerts
from evenkeel.streaming.ledger import LedgerIngest, StaleRunAlerts
from evenkeel.streaming.plans import LatestPlans
from evenkeel.streaming.prices import DriftMonitor, LatestPrices


def stream_stale_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Return alerts for runs that did not finish within 30 minutes of starting."""
    return StaleRunAlerts(
        Landing(spark, data_dir, log_dir=log_dir), Workspace(spark, out_dir)
    ).catch_up()


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest trade log rows exactly once and return the row counts per partition."""
    return LedgerIngest(Landing(spark, data_dir), Workspace(spark, out_dir)).catch_up()


def stream_rebalance_plans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build plans for incoming requests and return a summary of each account's latest plan."""
    return LatestPlans(Landing(spark, data_dir), Workspace(spark, out_dir)).catch_up()


def stream_latest_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest valid price per ticker from the quote stream."""
    return LatestPrices(Landing(spark, data_dir), Workspace(spark, out_dir)).catch_up()


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each account's drift since its last run, recomputed as quotes arrive."""
    return DriftMonitor(Landing(spark, data_dir), Workspace(spark, out_dir)).catch_up()


def stream_balance_assembly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return complete balances, assembled from pages that may arrive out of order."""
    return BalanceAssembler(
        Landing(spark, data_dir), Workspace(spark, out_dir)
    ).catch_up()


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count failed balance calls per endpoint over sliding windows and flag likely outages."""
    return OutageAlerts(Landing(spark, data_dir), Workspace(spark, out_dir)).catch_up()


def stream_order_fills(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each broker order's filled quantity and average price from the fill notice stream."""
    return OrderFills(Landing(spark, data_dir), Workspace(spark, out_dir)).catch_up()

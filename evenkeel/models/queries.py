"""Model training and scoring jobs."""

import datetime
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from evenkeel.allocations.sheets import parse_sheets
from evenkeel.functions.clock import kst_midnight
from evenkeel.ledger.trades import clean_trades
from evenkeel.models import margins, portfolios, refusals, silent_failures
from evenkeel.operators.pick import latest
from evenkeel.operators.reuse import checkpoint
from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace


def order_refusal_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: datetime.date = datetime.date(2025, 6, 1),
) -> DataFrame:
    """Train the refusal model on orders before ``train_before`` (KST), save it, and score the remaining orders."""
    orders = refusals.answered_orders(Landing(spark, data_dir)["trade_log"])
    cutoff = kst_midnight(f"DATE '{train_before}'")
    model_path = Workspace(spark, out_dir).path(
        "refusal_models", f"{train_before}-{uuid.uuid4().hex}"
    )
    refusals.fit_refusal_model(checkpoint(orders.filter(f"update_dt < {cutoff}"))).save(
        model_path
    )
    return refusals.score_refusals(
        PipelineModel.load(model_path), orders.filter(f"update_dt >= {cutoff}")
    )


def buy_limit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fractions of settled and reusable cash that the broker counts toward the buy limit."""
    return margins.fit_margins(Landing(spark, data_dir)["order_capacity"])


def allocation_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster accounts by their current target weights and publish each cluster's mean weights."""
    valid_sheets = parse_sheets(Landing(spark, data_dir)["allocation_sheets"]).filter(
        "verdict = 'ok'"
    )
    assignments = portfolios.cluster_accounts(
        latest(valid_sheets, ["account_id"], ["saved_at", "sheet_id"])
    )
    centroids = Workspace(spark, out_dir).publish(
        "model_portfolios", portfolios.compute_mean_weights(assignments)
    )
    return portfolios.compute_distances_to_mean(assignments, centroids)


def silent_failure_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each successful balance call, in any phase, by the probability that its response is empty or wrong."""
    landing = Landing(spark, data_dir)
    features = silent_failures.extract_response_features(
        landing["balance_pages"], landing["run_requests"], landing["order_capacity"]
    )
    return silent_failures.score_responses(features, clean_trades(landing["trade_log"]))

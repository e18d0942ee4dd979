"""Queries on brokerage accounts."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.accounts.register import classify_accounts, resolve_policies
from evenkeel.sources.landing import Landing


def build_account_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's parsed account number, class and validation error, if any."""
    return classify_accounts(Landing(spark, data_dir)["broker_accounts"]).select(
        "account_id", "prefix", "postfix", "account_class", "is_irp", "problem"
    )


def policy_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's execution policy and any constraint violations."""
    return resolve_policies(Landing(spark, data_dir)["broker_accounts"]).drop(
        "account_type", "user_id", "account_number"
    )

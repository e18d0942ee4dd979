"""Classify accounts and resolve their execution policies."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions import all_matches, first_match, named
from evenkeel.functions.numbers import finite_or_null

# Broker product codes, found after the hyphen in an account number.
PRODUCT_CODES = {"general": "01", "pension_savings": "22", "irp": "29"}


@dataclass(frozen=True)
class AccountPolicy:
    """Default execution settings for accounts without overrides."""

    buffer_cash: int = 10_000
    sell_to_buy_wait_seconds: int = 3
    buy_cash_safety_ratio: float = 0.99


DEFAULT_POLICY = AccountPolicy()

POLICY_VIOLATIONS = {
    "buffer": "buffer_cash < 0",
    "wait": "sell_to_buy_wait_seconds < 0",
    "ratio": "NOT (buy_cash_safety_ratio > 0 AND buy_cash_safety_ratio <= 1)",
}


def classify_accounts(accounts: DataFrame) -> DataFrame:
    """Add ``prefix``, ``postfix``, ``account_class``, ``is_irp`` and ``problem``.

    The class is derived only from the product code, never from the free-text ``account_type``.
    Retirement (IRP) accounts get a plan, but cannot place orders through the broker's API.
    """
    number_parts = "IF(contains(account_number, '-'), split(account_number, '-'), NULL)"
    class_rules = {name: f"postfix = '{code}'" for name, code in PRODUCT_CODES.items()}
    error_rules = {
        "missing_key": "user_id IS NULL OR coalesce(account_number, '') = ''",
        "bad_number": "postfix IS NULL",
    }
    return accounts.select(
        "*",
        *named(
            prefix=f"{number_parts}[0]",
            postfix=f"{number_parts}[1]",
            account_class=first_match(class_rules, "other"),
            is_irp="account_class = 'irp'",
            problem=first_match(error_rules),
        ),
    )


def resolve_policies(
    accounts: DataFrame, defaults: AccountPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Fill null policy columns from ``defaults`` and add ``violations`` and ``is_valid``.

    Out-of-range values never fall back to a default: the account must not trade until they are fixed.
    """
    ratio_column = "buy_cash_safety_ratio"
    return (
        accounts.withColumns(
            {
                name: F.coalesce(name, F.lit(value))
                for name, value in vars(defaults).items()
            }
        )
        .select(
            "*",
            *named(
                violations=f"array_join({all_matches(POLICY_VIOLATIONS)}, ',')",
                is_valid="violations = ''",
            ),
        )
        .withColumn(ratio_column, F.expr(finite_or_null(ratio_column)))
    )


def with_irp_flag(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``is_irp`` by joining on ``account_id``, defaulting to false for unknown accounts."""
    irp_flags = classify_accounts(accounts).select("account_id", "is_irp")
    return requests.join(irp_flags, "account_id", "left").fillna({"is_irp": False})

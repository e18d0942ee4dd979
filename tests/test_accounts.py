"""Tests for account classification and execution policies."""

from evenkeel.accounts.register import (
    AccountPolicy,
    classify_accounts,
    resolve_policies,
)
from tests.compare import collect_sorted


def test_classifies_accounts_by_product_code(spark, book):
    book.account(1, "01", account_type="IRP")
    book.account(2, "22")
    book.account(3, "29-7")
    book.account(4, "29 ")
    book.account(5, account_number="0000000529")
    book.account(6, account_number="")
    book.account(7, "29", user_id=None)
    accounts_df = classify_accounts(book.frame(spark, "broker_accounts"))
    assert collect_sorted(
        accounts_df, "account_id", "prefix", "account_class", "is_irp", "problem"
    ) == [
        (1, "00000001", "general", False, None),
        (2, "00000002", "pension_savings", False, None),
        (3, "00000003", "irp", True, None),
        (4, "00000004", "other", False, None),
        (5, None, "other", False, "bad_number"),
        (6, None, "other", False, "missing_key"),
        (7, "00000007", "irp", True, "missing_key"),
    ]


def test_policies_fill_nulls_with_defaults_and_flag_invalid_values(spark, book):
    book.account(1)
    book.account(
        2, buffer_cash=0, sell_to_buy_wait_seconds=0, buy_cash_safety_ratio=1.0
    )
    book.account(
        3, buffer_cash=-1, sell_to_buy_wait_seconds=-1, buy_cash_safety_ratio=0.0
    )
    book.account(4, buy_cash_safety_ratio=1.5)
    book.account(5, buy_cash_safety_ratio=float("nan"))
    accounts_df = book.frame(spark, "broker_accounts").drop(
        "account_type", "user_id", "account_number"
    )
    assert collect_sorted(resolve_policies(accounts_df)) == [
        (1, 10_000, 3, 0.99, "", True),
        (2, 0, 0, 1.0, "", True),
        (3, -1, -1, 0.0, "buffer,wait,ratio", False),
        (4, 10_000, 3, 1.5, "ratio", False),
        (5, 10_000, 3, None, "ratio", False),
    ]
    assert collect_sorted(resolve_policies(accounts_df, AccountPolicy(buffer_cash=5)))[
        0
    ] == (1, 5, 3, 0.99, "", True)

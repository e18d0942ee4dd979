"""Test plans, orders and reports on worked examples. Each request ID equals its account ID."""

import pytest

from evenkeel.operators.reuse import checkpoint
from evenkeel.plans import messages, orders, reports
from evenkeel.plans import rebalancer as rebalancer_module
from evenkeel.plans.rebalancer import Rebalancer
from evenkeel.sources.landing import Landing
from tests.book import DAY, NOW, MICROSECOND, LandingDataBuilder, make_holding, summary
from tests.compare import (
    collect_by_key,
    get_physical_plan,
    collect_sorted,
    count_shuffles,
)

PLAIN, BUFFERED, MIXED, TRACKED, TESTED, RETIRED, SETTLED, NO_LIMIT, ABSURD = range(
    1, 10
)
EXPECTED_GUARD_RESULTS = {
    20: ("bad_account", None),
    21: ("bad_policy", None),
    22: ("no_sheet", None),
    23: ("bad_sheet", "overweight"),
    24: ("bad_balance", None),
    25: ("below_buffer", None),
    26: ("bad_price", "HALTED,UNKNOWN"),
}


def add_portfolio(
    book: LandingDataBuilder,
    account_id: int,
    weights,
    cash: int,
    holdings=(),
    is_test=False,
    **account_fields,
) -> None:
    book.account(account_id, **{"buffer_cash": 0} | account_fields)
    book.request(account_id, account_id, is_test=is_test)
    book.sheet(account_id, weights)
    book.page(account_id, holdings, summary(cash))


def build_example_book() -> LandingDataBuilder:
    book = LandingDataBuilder()
    for ticker in "ABCDE":
        book.quote(ticker, 1, NOW)
        book.quote(ticker, 100, NOW)
        book.quote(ticker, 2, NOW, rt_cd="1")
        book.quote(ticker, 3, NOW + MICROSECOND)
    book.quote("HALTED", 100, NOW - 2 * DAY)
    book.quote("HALTED", "", NOW - DAY)

    add_portfolio(book, PLAIN, {"A": 1}, 1_000_000, buffer_cash=None)
    book.sheet(PLAIN, {"B": 1}, NOW + MICROSECOND)
    add_portfolio(book, BUFFERED, {"A": 1}, 1_000_000, buffer_cash=100_000)

    sheet = [
        ["ticker", "weight", "stock_nm"],
        ["A", "0.25", "Alpha"],
        ["B", "0.5", "Beta"],
        ["C", "0.125", ""],
    ]
    holdings = [
        make_holding("A", 40, 100),
        make_holding("C", 10, 100),
        make_holding("Z", 3, 60),
    ]
    for account_id in (MIXED, TESTED):
        add_portfolio(
            book,
            account_id,
            sheet,
            2_820,
            holdings,
            is_test=account_id == TESTED,
            sell_to_buy_wait_seconds=5,
        )
        book.capacity(account_id, "sell", "A", ord_psbl_qty=15)
        book.capacity(account_id, "sell", "Z", ord_psbl_qty=3)
        book.capacity(account_id, "buy", "B", psbl_qty_calc_unpr=110)
        book.capacity(account_id, "opening", nrcvb_buy_amt=2_820)
        book.capacity(account_id, "funded", nrcvb_buy_amt=4_320)
        book.response(account_id, "A", "1", "try again")
        book.response(account_id, "A", "0", "done")
        book.response(account_id, "Z", "1")
        book.response(account_id, "B")
        book.response(account_id, "C")
        book.page(account_id, figures=summary(520), phase="after")

    add_portfolio(
        book,
        TRACKED,
        {"A": 0.00001, "B": 0.01, "C": 0.02, "D": 0.03, "E": 0.9},
        1_000_000,
    )
    book.capacity(TRACKED, "funded", nrcvb_buy_amt=1_000_000)
    for ticker, return_code in {"A": "0", "B": "0", "C": "1", "E": "0"}.items():
        book.response(TRACKED, ticker, return_code)
    for ticker in "ABCDE":
        book.capacity(TRACKED, "buy", ticker, psbl_qty_calc_unpr=5_500)
    add_portfolio(book, NO_LIMIT, {"A": 1}, 1_000)
    book.capacity(NO_LIMIT, "buy", "A", psbl_qty_calc_unpr=100)
    book.response(NO_LIMIT, "A")

    weights = {"A": 0.1, "B": 0.0225, "C": 0.4, "D": 0.001}
    add_portfolio(
        book, RETIRED, weights, 7_000, [make_holding("A", 30, 100)], code="29"
    )
    add_portfolio(book, SETTLED, {"A": 1}, 0, [make_holding("A", 30, 100)], code="29")

    book.quote("DUST", "1e-300")
    add_portfolio(book, ABSURD, {"DUST": 0.5, "A": 0.5}, 1_000)

    book.request(20, 20)
    add_portfolio(book, 21, {"A": 2}, 1, buffer_cash=-1)
    book.account(22)
    book.request(22, 22)
    add_portfolio(book, 23, {"A": 1}, 1)
    book.sheet(23, {"A": 2}, NOW)
    add_portfolio(book, 24, {"A": 1}, 1, [make_holding("", 1, 1)])
    add_portfolio(book, 25, {"UNKNOWN": 1}, 100_000, buffer_cash=100_000)
    add_portfolio(book, 26, {"UNKNOWN": 0, "A": 0.5, "HALTED": 0.5}, 1_000)
    return book


@pytest.fixture(scope="module")
def rebalancer(spark, tmp_path_factory) -> Rebalancer:
    rebalancer = Rebalancer(
        Landing(spark, build_example_book().land(tmp_path_factory.mktemp("examples")))
    )
    rebalancer.keep_worksheets()
    return rebalancer


@pytest.fixture(scope="module")
def results(rebalancer):
    return checkpoint(rebalancer.results())


def of(df, request_id: int, *columns: str) -> list[tuple]:
    return collect_sorted(df.filter(df.request_id == request_id), *columns)


def test_request_status_reports_first_failed_guard(rebalancer):
    unready_df = rebalancer.worksheets.filter("status != 'ready'")
    assert collect_sorted(unready_df, "request_id", "status", "detail") == [
        (n, *reason) for n, reason in EXPECTED_GUARD_RESULTS.items()
    ]


def test_unready_requests_are_quarantined(spark, rebalancer, workspace):
    rebalancer.quarantine_unready(workspace)
    quarantined_df = spark.read.parquet(
        workspace.path("quarantine", "unready_requests")
    )
    assert {
        row.request_id: (row.status, row.detail) for row in quarantined_df.collect()
    } == EXPECTED_GUARD_RESULTS


@pytest.mark.parametrize(
    "broadcast_rows", [100, 0], ids=["few requests", "many requests"]
)
def test_request_subset_results_match_full_run(
    rebalancer, results, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(rebalancer_module, "BROADCAST_ROWS", broadcast_rows)
    predicate = f"request_id IN ({PLAIN}, {TRACKED})"
    subset_rebalancer = Rebalancer(
        rebalancer.landing, rebalancer.requests.filter(predicate)
    )
    assert collect_sorted(
        subset_rebalancer.results(), *results.columns
    ) == collect_sorted(results.filter(predicate))
    assert "LessThanOrEqual(quoted_at" in get_physical_plan(
        subset_rebalancer.quotes(rebalancer.landing["allocation_sheets"])
    )


def test_targets_exclude_cash_buffer(results):
    assert of(results, PLAIN, "ticker", "target_value", "required_quantity") == [
        ("A", 990_000, 9_900)
    ]
    assert of(results, BUFFERED, "ticker", "target_value", "required_quantity") == [
        ("A", 900_000, 9_000)
    ]


def test_quantity_overflow_does_not_affect_other_lines(results):
    assert of(results, ABSURD, "ticker", "required_quantity") == [
        ("A", 5),
        ("DUST", None),
    ]


def test_unlisted_holdings_are_liquidated_and_largest_sell_comes_first(results):
    columns = (
        "plan_order",
        "ticker",
        "required_transaction",
        "required_quantity",
        "is_liquidation",
        "current_pct",
    )
    assert of(results, MIXED, *columns) == [
        (0, "A", "sell", 20, False, 50),
        (1, "Z", "sell", 3, True, 2.25),
        (2, "C", None, 0, False, 12.5),
        (3, "B", "buy", 40, False, 0),
    ]


def test_requested_and_filled_quantities_are_tracked_separately(results):
    columns = (
        "ticker",
        "enable_quantity",
        "requested_quantity",
        "filled_quantity",
        "is_success",
        "response_msg",
    )
    assert of(results, MIXED, *columns) == [
        ("A", 15, 15, 15, True, "done"),
        ("B", 38, 38, 38, True, None),
        ("C", None, None, None, None, None),
        ("Z", 3, 3, 0, False, None),
    ]


def test_only_filled_buys_reduce_cash(results):
    columns = (
        "ticker",
        "cash_before",
        "requested_quantity",
        "is_success",
        "skipped_reason",
        "cash_after",
    )
    assert of(results, TRACKED, *columns) == [
        ("A", 1_000_000, 0, None, "zero_quantity", 1_000_000),
        ("B", 1_000_000, 100, True, None, 450_000),
        ("C", 450_000, 81, False, None, 450_000),
        ("D", 450_000, 81, None, None, 450_000),
        ("E", 450_000, 81, True, None, 4_500),
    ]
    assert of(results, NO_LIMIT, *columns) == [
        ("A", None, 0, None, "no_capacity", None)
    ]


def test_no_orders_are_sent_in_test_mode(results):
    orders_df = results.filter("required_transaction IS NOT NULL")
    columns = ("requested_quantity", "filled_quantity", "skipped_reason", "is_success")
    assert of(orders_df, TESTED, *columns) == [(0, 0, "test_mode", None)] * 3


def test_preview_uses_only_opening_buy_limit(rebalancer):
    preview = of(
        rebalancer.preview(), MIXED, "ticker", "possible_quantity", "requested_quantity"
    )
    assert preview == [("A", 15, 0), ("B", 25, 0), ("Z", 3, 0)]


def test_wait_applies_only_to_buy_following_sell(results):
    broker_requests = collect_sorted(
        orders.build_broker_requests(results),
        "request_id",
        "send_no",
        "cano",
        "pdno",
        "ord_qty",
        "wait_seconds",
    )
    assert broker_requests[:4] == [
        (MIXED, 1, "00000003", "A", "15", 0),
        (MIXED, 2, "00000003", "Z", "3", 0),
        (MIXED, 3, "00000003", "B", "38", 5),
        (TRACKED, 1, "00000004", "B", "100", 0),
    ]


@pytest.mark.parametrize("absent", ["transaction_quantity", "filled_quantity"])
def test_totals_include_cash_before_and_after_rebalance(rebalancer, results, absent):
    totals = of(
        rebalancer.with_totals(results.drop(absent)), MIXED, *reports.TOTALS_COLUMNS
    )
    assert set(totals) == {(5_180, 2_820, 8_000, 7_480, 520, 8_000, 1, 1)}


def test_fills_reconcile_with_closing_cash(rebalancer, results):
    audit_df = reports.audit_cash(results, rebalancer.closing_cash())
    assert of(
        audit_df,
        MIXED,
        "expected_cash",
        "unexplained_cash",
        "tracked_limit",
        "is_cautious",
    ) == [(520, 0, 140, True)]


def test_run_message_format(rebalancer, results):
    link = messages.Link("https://example.org/{account_id}", "거래 내역")
    run_messages = collect_by_key(
        messages.build_run_messages(rebalancer.with_totals(results), link), "request_id"
    )
    assert set(run_messages) == {MIXED, TESTED}
    assert run_messages[MIXED].title == "[ISA] 리밸런싱 완료"
    assert run_messages[MIXED].message.split("\n") == [
        "*[ISA] 리밸런싱 완료* · 2025-07-08 10:00 KST",
        "전 총자산: *8,000원* (현금 2,820)",
        "후 총자산: *8,000원* (현금 520)",
        "<https://example.org/3|거래 내역>",
        "",
        "• *Alpha* (A)",
        "  목표 25.0%",
        "  전 50.0% (+25.0) → 후 31.2% (+6.2)",
        "• *Beta* (B)",
        "  목표 50.0%",
        "  전 0.0% (−50.0) → 후 47.5% (−2.5)",
        "• ** (C)",
        "  목표 12.5%",
        "  전 12.5% (+0.0) → 후 12.5% (+0.0)",
        "• *Fund Z* (Z)",
        "  목표 0.0%",
        "  전 2.2% (+2.2) → 후 2.2% (+2.2)",
    ]


def test_manual_plan_message_format(rebalancer):
    plan_messages = collect_by_key(
        messages.build_manual_plan_messages(rebalancer.plan("is_irp")), "request_id"
    )
    assert (
        plan_messages[SETTLED].message
        == "📌 IRP 리밸런싱 플랜: 2025-07-08\n\n변동 없음 (현재 비중 = 목표)"
    )
    assert plan_messages[RETIRED].message.split("\n\n") == [
        "📌 IRP 리밸런싱 플랜: 2025-07-08",
        "총 3건\n🟢 매수 2건 · 🔴 매도 1건",
        f"{'━' * 14}\n🔴 SELL\n{'━' * 14}",
        "[A] A\n-20주\n30.0% → 10.0% (-20.0%)",
        f"{'━' * 14}\n🟢 BUY\n{'━' * 14}",
        "[C] C\n+40주\n0.0% → 40.0% (+40.0%)",
        "[B] B\n+2주\n0.0% → 2.2% (+2.2%)",
    ]


def test_manual_plan_error_names_missing_column(rebalancer):
    with pytest.raises(ValueError, match="current_pct"):
        reports.with_manual_actions(rebalancer.plan().drop("current_pct"))


def test_plan_lines_are_not_shuffled_and_join_only_matching_responses(
    no_broadcasts, book, tmp_path
):
    for ticker in "ABCD":
        book.quote(ticker, 100)
    for account_id in (1, 2):
        add_portfolio(book, account_id, dict.fromkeys("ABCD", 0.25), 4000)
    book.capacity(1, "funded", nrcvb_buy_amt=9000)
    for request_id, ticker in [(1, "A"), (1, None), (None, "D")] * 2:
        book.capacity(request_id, "buy", ticker, psbl_qty_calc_unpr=100)
        book.response(request_id, ticker, "1", "refused")
        book.response(request_id, ticker)
    book.capacity(1, "buy", "B", psbl_qty_calc_unpr=100)
    book.response(1, "C")
    rebalancer = Rebalancer(Landing(no_broadcasts, book.land(tmp_path)))
    rebalancer.keep_worksheets()
    results_df = rebalancer.results()
    assert count_shuffles(results_df, "target_value") == 0
    columns = (
        "request_id",
        "ticker",
        "requested_quantity",
        "is_success",
        "response_msg",
        "skipped_reason",
    )
    assert collect_sorted(results_df, *columns) == [
        (1, "A", 10, True, None, None),
        (1, "B", 10, None, None, None),
        *[(1, ticker, 0, None, None, "no_capacity") for ticker in "CD"],
        *[(2, ticker, 0, None, None, "no_capacity") for ticker in "ABCD"],
    ]


def test_targets_and_balances_are_not_broadcast_despite_small_size_estimates(
    rebalancer,
):
    assert "Broadcast" not in get_physical_plan(
        Rebalancer(rebalancer.landing).worksheets
    )

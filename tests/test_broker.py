"""Tests for balances, buy limits and diagnostics. All broker responses are synthetic."""

import json

from evenkeel.accounts.register import resolve_policies, with_irp_flag
from evenkeel.broker import (
    answers,
    balances,
    capacity,
    cash_checks,
    diagnostics,
    overseas,
    queries,
)
from tests.book import make_holding, summary
from tests.compare import collect_by_key, collect_sorted, count_shuffles


def test_failed_calls_are_quarantined_once_and_without_payloads(
    spark, book, tmp_path, workspace
):
    book.rows["balance_pages"].append(book.page(1, http_status=None))
    book.page(2, http_status=400)
    book.page(3, payload='{"rt_cd": "0", "output1": [')
    book.page(4, body={"rt_cd": "1", "msg1": " 거절 "})
    book.page(5, payload="{}")
    book.page(6, tr_cont=None)
    book.page(7, body={"rt_cd": 0}, http_status=399)
    data_dir = book.land(tmp_path)
    for _ in range(2):
        validation_df = queries.response_guard(spark, data_dir, workspace.folder)
    assert collect_sorted(validation_df, "request_id", "verdict", "rt_cd", "msg1") == [
        (1, "network", None, None),
        (2, "http", None, None),
        (3, "bad_json", None, None),
        (4, "bad_code", "1", " 거절 "),
        (5, "bad_code", None, None),
        (6, "no_tr_cont", "0", None),
        (7, "ok", "0", None),
    ]
    assert (
        collect_sorted(spark.read.parquet(workspace.path("quarantine", "calls")))
        == collect_sorted(validation_df)[:6]
    )


def test_pagination_handles_retries_and_pages_after_the_last(spark, book):
    book.page(1, [make_holding("C", 1, 1)], page_no=2, tr_cont="E")
    book.page(1, [make_holding("OLD", 1, 1)], tr_cont="D")
    book.page(
        1,
        [make_holding("B", 1, 1), "not an entry", make_holding("A", 1, 1)],
        tr_cont="F",
    )
    book.page(1, [make_holding("FAILED", 1, 1)], http_status=500)
    book.page(1, [make_holding("STRAY", 1, 1)], page_no=3)
    book.page(2, page_no=2)
    book.page(3, tr_cont="M")
    book.page(4, http_status=None)
    book.page(5)
    for page_no in range(1, 601):
        book.page(
            6,
            make_holding(str(page_no), 1, 1),
            page_no=page_no,
            tr_cont="D" if page_no >= 599 else "M",
        )
    pages_df = balances.select_balance_pages(
        book.frame(spark, "balance_pages"), "before"
    )
    assert collect_sorted(balances.check_pagination(pages_df).drop("phase")) == [
        (1, "complete", 2, 4, "B,,A,C"),
        (2, "gap", 2, None, None),
        (3, "no_end", None, None, None),
        (4, "no_end", None, None, None),
        (5, "complete", 1, 0, ""),
        (6, "complete", 599, 599, ",".join(map(str, range(1, 600)))),
    ]


def test_missing_required_field_does_not_default_to_zero(spark, book):
    book.page(
        1,
        figures=summary(
            900, 5000, dnca_tot_amt=490, nxdy_excc_amt=700, thdt_sll_amt=500
        ),
    )
    book.page(2, body={"output2": summary(8, thdt_buy_amt="")})
    book.page(3, figures=summary(1))
    book.page(3, figures=summary(1, prvs_rcdl_excc_amt=None, tot_evlu_amt="1.0"))
    book.page(4, body={"output2": []})
    assert collect_sorted(
        balances.extract_cash_summary(
            book.frame(spark, "balance_pages"), "before"
        ).drop("phase")
    ) == [
        (1, 490, 700, 900, 5000, 5900, 0, 500, None),
        (2, 8, 8, 8, 0, 8, 0, 0, None),
        (3, *[None] * 7, "prvs_rcdl_excc_amt"),
        (4, *[None] * 7, "dnca_tot_amt"),
    ]


def test_aggregates_lots_and_quarantines_invalid_balances(
    spark, book, tmp_path, workspace
):
    book.page(
        1,
        [make_holding("A", 2, 10), make_holding("B", 0, 5) | {"prpr": None}],
        summary(-7),
        tr_cont="F",
    )
    book.page(1, [make_holding("A", 1, 12)], summary(999), page_no=2)
    book.page(2)
    book.page(3, [make_holding("A", 1, 1), make_holding("CASH", 1, 1)])
    book.page(4, [make_holding("A", 1, 1) | {"evlu_amt": ""}])
    book.page(5, figures=summary(tot_evlu_amt=None))
    book.page(6, page_no=2)
    lines_df = queries.total_balance(spark, book.land(tmp_path), workspace.folder)
    assert collect_sorted(lines_df.drop("currency_type")) == [
        (1, "A", "Fund A", 3, 10, 32),
        (1, "B", "Fund B", 0, 0, 0),
        (1, "CASH", "WON_DEPOSIT", 0, 0, -7),
        (2, "CASH", "WON_DEPOSIT", 0, 0, 0),
    ]
    assert collect_sorted(
        spark.read.parquet(workspace.path("quarantine", "balances"))
    ) == [
        (3, "bad_holding"),
        (4, "bad_holding"),
        (5, "bad_field"),
        (6, "gap"),
    ]


def test_overseas_holdings_use_exchange_rate_of_first_cash_entry(spark, book):
    def add_overseas_page(request_id, call_kind, page_no=1, tr_cont="D", **outputs):
        key_fields = {"exchange_code": "X", "call_kind": call_kind, "page_no": page_no}
        book.call(
            "oversea_pages",
            request_id,
            **key_fields,
            tr_cont=tr_cont,
            rt_cd="0",
            **outputs,
        )

    cash_entries = [("JPY", "50", "9.5"), ("USD", "70", "")]
    add_overseas_page(1, "holdings", page_no=2, output1=[("A", "a", "1", "4")])
    add_overseas_page(1, "holdings", tr_cont="F", output1=[("A", "a", "3", "2")])
    add_overseas_page(1, "holdings", page_no=3, output1=[("STRAY", "s", "?", "?")])
    add_overseas_page(2, "holdings", output1=[("A", "a", "0.5", "2")])
    add_overseas_page(3, "holdings", tr_cont="M")
    add_overseas_page(4, "holdings")
    for request_id in (1, 2, 3):
        add_overseas_page(request_id, "cash", output2=cash_entries)
    pages_df = overseas.select_inquiry_pages(book.frame(spark, "oversea_pages"))
    assert collect_sorted(
        overseas.extract_overseas_lines(pages_df),
        "line_no",
        "ticker",
        "current_price",
        "current_value",
    ) == [
        (1, "A", 19, 57),
        (2, "A", 38, 38),
        (3, "CASH", 0, 50),
        (4, "CASH", 0, 70),
    ]
    failures = collect_sorted(
        overseas.find_failed_inquiries(pages_df), "request_id", "problem"
    )
    assert failures == [(2, "bad_number"), (3, "no_end"), (4, "no_cash")]


def test_buy_limit_field_depends_on_account_class(spark, book):
    for account_id, product_code in enumerate(["01", "22", "29", "29"], start=1):
        book.account(account_id, product_code)
        book.request(account_id, account_id)
    book.capacity(1, "opening", nrcvb_buy_amt=510_632, max_buy_amt=1)
    book.capacity(1, "opening", nrcvb_buy_amt=1, rt_cd="1")
    book.capacity(2, "opening", nrcvb_buy_amt=191_209, max_buy_amt=0)
    book.capacity(3, "opening", max_buy_amt=850_000)
    book.capacity(4, "opening", max_buy_amt=5)
    book.capacity(4, "opening", nrcvb_buy_amt=5)
    requests_df = with_irp_flag(
        book.frame(spark, "run_requests"), book.frame(spark, "broker_accounts")
    )
    limits_df = capacity.get_buy_limits(
        requests_df, book.frame(spark, "order_capacity")
    )
    assert collect_sorted(
        limits_df, "call_kind", "request_id", "limit_amount", "status"
    ) == [
        *(("funded", request_id, None, "no_answer") for request_id in (1, 2, 3, 4)),
        ("opening", 1, 510_632, "ok"),
        ("opening", 2, 191_209, "ok"),
        ("opening", 3, 850_000, "ok"),
        ("opening", 4, None, "bad_field"),
    ]


def test_single_buy_capacity_applies_safety_ratio(spark, book):
    cases = {
        1: (1_000_000, 10_000, None, 99),
        2: (100_100, 10_000, None, 9),
        3: (5_000, 10_000, None, 0),
        4: (1_000_000, 0, None, 0),
        5: (-1_000_000, 10, None, 0),
        6: (1_000_000, 10_000, 0.5, 50),
        7: (1_000_000, 10_000, 1.5, None),
    }
    for case_id, (cash, price, ratio, _) in cases.items():
        book.account(case_id, buy_cash_safety_ratio=ratio)
        book.request(case_id, case_id)
        book.page(case_id, figures=summary(cash))
        book.capacity(case_id, "buy", "A", psbl_qty_calc_unpr=price)
    result_df = capacity.compute_single_buy_capacity(
        book.frame(spark, "run_requests"),
        resolve_policies(book.frame(spark, "broker_accounts")),
        balances.extract_cash_summary(book.frame(spark, "balance_pages"), "before"),
        book.frame(spark, "order_capacity"),
    )
    assert collect_sorted(result_df, "request_id", "enable_quantity") == [
        (case_id, case[-1]) for case_id, case in cases.items()
    ]


def test_cash_checks_flag_suspicious_zeros_and_discrepancies(
    spark, book, tmp_path, workspace
):
    stock_holdings = [make_holding("A", 2, 50)]
    cases = {
        1: (stock_holdings, summary(10, 100), 10),
        2: ([], summary(0), 0),
        3: (stock_holdings, summary(0, 100), 0),
        4: ([], summary(0), ""),
        5: (stock_holdings, summary(10, 97, tot_evlu_amt=106), 11),
    }
    for request_id, (holdings, cash_summary, buy_limit) in cases.items():
        book.request(request_id, request_id)
        book.page(request_id, holdings, cash_summary)
        book.capacity(request_id, "opening", nrcvb_buy_amt=buy_limit)
    checks_df = queries.cash_verification(spark, book.land(tmp_path), workspace.folder)
    check_columns = ("identity_gap", "stock_gap", "total_gap", "limit_ok", "warning")
    assert checks_df.count() == 5
    assert collect_sorted(
        cash_checks.filter_failed_checks(checks_df), "request_id", *check_columns
    ) == [
        (2, 0, 0, 0, True, "all_zero"),
        (3, 0, 0, 0, True, "stocks_without_cash"),
        (5, 1, 3, 4, False, None),
    ]


def test_residuals_are_null_on_overflow(spark, book):
    book.page(1, figures=summary(1_050, nxdy_excc_amt=0))
    book.capacity(
        1,
        "buy",
        nrcvb_buy_amt=1_000,
        ruse_psbl_amt=50,
        max_buy_qty=2,
        psbl_qty_calc_unpr=400,
    )
    book.capacity(1, "buy", nrcvb_buy_amt=7)
    book.capacity(2, "buy", max_buy_qty=10**14, psbl_qty_calc_unpr=10**14)
    cash_df = balances.extract_cash_summary(
        book.frame(spark, "balance_pages"), "before"
    )
    residuals = collect_sorted(
        cash_checks.compute_limit_residuals(
            book.frame(spark, "order_capacity"), cash_df
        )
    )
    assert [row[4:] for row in residuals] == [
        (800, 200, 0.5, "D+0,D+2"),
        (0, 7, 0, ""),
        (None,) * 4,
    ]


def test_finds_amount_at_any_json_depth(spark, book):
    book.request(1, 1, app_amount=42)
    body = {
        "a": " 42",
        "b": "42.0",
        "c": 42.0,
        "d": [42, {"e f": "0042"}],
        "deep": "DEEP",
    }
    book.page(
        1,
        payload=json.dumps(body).replace(
            '"DEEP"', '{"x":[' * 12 + '{"y":42}' + "]}" * 12
        ),
        http_status=500,
    )
    matches_df = diagnostics.find_app_amounts(
        book.frame(spark, "balance_pages"), book.frame(spark, "run_requests")
    )
    assert collect_sorted(matches_df, "json_path", "leaf_text") == [
        ("a", " 42"),
        ("d[1].e f", "0042"),
        ("deep" + ".x[0]" * 12 + ".y", "42"),
    ]


def test_cursor_trace_reports_each_termination_status(spark, book):
    cursor_chains = {
        1: [("", "a"), ("a", None), ("stray", "")],
        2: [("", "a"), ("A", None)],
        3: [("", "a"), ("a", "b"), ("b", "a")],
        4: [("", "")],
        5: [("a", None)],
    }
    for request_id, cursor_pairs in cursor_chains.items():
        for request_cursor, next_cursor in cursor_pairs:
            cursor_fields = {
                "ctx_area_nk100": request_cursor,
                "body": {"ctx_area_nk100": next_cursor or ""},
            }
            book.page(
                request_id,
                [make_holding("A", 1, 1)] * 2,
                tr_cont="D" if next_cursor is None else "M",
                **cursor_fields,
            )
    traces = collect_by_key(
        diagnostics.trace_pagination_cursors(book.frame(spark, "balance_pages")),
        "request_id",
    )
    assert [traces[request_id][1:4] for request_id in cursor_chains] == [
        ("complete", 2, 4),
        ("broken", 1, 2),
        ("loop", 3, 6),
        ("loop", 1, 2),
        ("no_start", 0, 0),
    ]


def test_finds_amount_at_any_json_depth(spark, book, tmp_path):
    book.request(1, 1, app_amount=42)
    book.page(
        1,
        payload='{"rt_cd": "0", "top": 42, "a": '
        + '[{"b": ' * 550
        + '" 42", "c": 42.0'
        + "}]" * 550
        + "}",
    )
    data_dir = book.land(tmp_path)
    matches_df = queries.payload_value_hunt(spark, data_dir)
    assert collect_sorted(matches_df, "json_path", "leaf_text") == [
        ("a" + "[0].b" * 550, " 42"),
        ("top", "42"),
    ]
    assert collect_sorted(queries.response_guard(spark, data_dir), "verdict") == [
        ("ok",)
    ]


def test_only_oversized_balances_are_shuffled_for_aggregation(spark, book):
    for request_id in (1, None):
        for page_no, tr_cont in [(None, "D"), (0, "D"), (1, "M"), (2, "D"), (3, "D")]:
            page = book.page(
                request_id,
                [make_holding("A", 1, 10)] * 2,
                summary(5),
                page_no=page_no,
                tr_cont=tr_cont,
            )
            book.rows["balance_pages"].append(page)
    book.page(2, page_no=2)
    columns = ("request_id", "problem", "total_value")
    expected = [(None, None, 45), (1, None, 45), (2, "gap", None)]
    small_balances_df = balances.assemble_opening_balances(
        book.frame(spark, "balance_pages")
    )
    assert count_shuffles(small_balances_df, "ticker") == 0
    assert collect_sorted(small_balances_df, *columns) == expected

    for page_no in range(1, 601):
        book.page(
            3,
            [make_holding("A", 1, 10)],
            page_no=page_no,
            tr_cont="M" if page_no < 590 else "D",
        )
    pages_df = book.frame(spark, "balance_pages")
    mixed_balances_df = balances.assemble_opening_balances(pages_df)
    assert count_shuffles(mixed_balances_df, "ticker") == 1
    assert collect_sorted(mixed_balances_df, *columns) == [*expected, (3, None, 5900)]
    assert balances.assemble_opening_balances(pages_df.limit(0)).isEmpty()

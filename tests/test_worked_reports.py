"""Test reports against hand-calculated results on small datasets, including ties and edge cases."""

from datetime import date, timedelta

from evenkeel.broker import queries as broker
from evenkeel.history import queries as history
from evenkeel.ledger import queries as ledger
from evenkeel.plans import queries as plans
from tests.book import (
    DAY,
    MINUTE,
    NOW,
    MICROSECOND,
    LandingDataBuilder,
    make_holding,
    summary,
)
from tests.compare import collect_sorted

TODAY = date(2025, 7, 8)
MIDNIGHT = NOW + timedelta(hours=14)


def add_portfolio(
    builder: LandingDataBuilder,
    request_id: int,
    account_id: int,
    cash: int,
    holdings=(),
    requested_at=NOW,
    **request_fields,
) -> None:
    builder.request(request_id, account_id, requested_at, **request_fields)
    builder.page(request_id, holdings, summary(cash))


def add_overseas_inquiry(
    builder: LandingDataBuilder,
    request_id: int,
    exchange: str,
    currency: str | None,
    *holdings: tuple,
) -> None:
    """Add an overseas inquiry with (ticker, quantity, price) holdings, 99 won of cash and an exchange rate of 10."""
    call_fields = {
        "exchange_code": exchange,
        "page_no": 1,
        "rt_cd": "0",
        "tr_cont": "D",
    }
    holding_rows = [
        (ticker, "Fund", str(quantity), str(price))
        for ticker, quantity, price in holdings
    ]
    builder.call(
        "oversea_pages",
        request_id,
        call_kind="holdings",
        output1=holding_rows,
        **call_fields,
    )
    builder.call(
        "oversea_pages",
        request_id,
        call_kind="cash",
        output2=[(currency, "99", "10")],
        **call_fields,
    )


def add_filled_trade(
    builder: LandingDataBuilder,
    account_id: int,
    traded_at,
    ticker: str,
    quantity: int,
    price: float | None,
) -> None:
    side = "buy" if quantity > 0 else "sell"
    builder.trade(
        account_id,
        traded_at,
        ticker,
        required_transaction=side,
        filled_quantity=abs(quantity),
        current_price=price,
    )


def test_failure_rates_count_retries_but_not_duplicates(spark, book, tmp_path):
    book.add("balance_pages", **book.page(1, tr_cont=None))
    book.page(1, fetched_at=MIDNIGHT - MICROSECOND)
    book.page(1, fetched_at=MIDNIGHT)
    book.response(1, "A", None)
    book.quote("A", "unreadable", NOW)
    assert collect_sorted(broker.broker_failure_rates(spark, book.land(tmp_path))) == [
        ("balance_pages", TODAY, 2, 1, 1, 0.5),
        ("balance_pages", TODAY + DAY, 1, 0, 0, 0),
        ("order_responses", TODAY, 1, 0, 1, 1),
        ("price_quotes", TODAY, 1, 0, 0, 0),
    ]


def test_flattening_holdings_preserves_raw_entries(spark, book, tmp_path):
    book.add(
        "balance_pages",
        **book.page(1, [make_holding("007", 1, 2), 5, make_holding("007", 3, 2)]),
    )
    book.page(2, {"pdno": " A", "hldg_qty": 1.50}, phase="probe")
    book.page(3, {})
    book.page(4, [make_holding("A", 1, 1)], body={"rt_cd": "1"})
    entries_df = broker.balance_normalise(spark, book.land(tmp_path))
    assert collect_sorted(
        entries_df, "request_id", "entry_no", "pdno", "hldg_qty", "evlu_amt"
    ) == [
        (1, 1, "007", "1", "2"),
        (1, 2, None, None, None),
        (1, 3, "007", "3", "6"),
        (2, 1, " A", "1.5", None),
    ]


def test_currency_exposure_uses_latest_request_with_response_per_account(
    spark, book, tmp_path
):
    for market_name, currency in (("Zeta", "JPY"), ("Alpha", "USD")):
        book.add(
            "exchange_markets",
            market_name=market_name,
            balance_code="X",
            currency_code=currency,
        )
    for request_id, account_id in {1: 1, 2: 1, 3: 1, 4: 2}.items():
        book.request(request_id, account_id)
    add_overseas_inquiry(book, 1, "X", "USD", ("OLD", 9, 9))
    add_overseas_inquiry(book, 2, "X", "JPY", ("A", 2, 3), ("A", 0, 3))
    add_overseas_inquiry(book, 4, "X", None, ("A", 1, 4))
    add_overseas_inquiry(book, 4, "UNKNOWN", "USD", ("B", 1, 1))
    exposure_df = broker.oversea_currency_exposure(spark, book.land(tmp_path)).drop(
        "quote_code", "order_code"
    )
    assert collect_sorted(exposure_df) == [
        ("UNKNOWN", None, None, 1, 1, 10, 0),
        ("X", "Alpha", "USD", 2, 3, 100, 2),
    ]


def test_owner_holdings_aggregate_accounts_and_exclude_foreign_cash(
    spark, book, tmp_path
):
    for account_id, owner_id in {1: 7, 2: 7, 3: None}.items():
        book.account(account_id, user_id=owner_id)
        add_portfolio(book, account_id, account_id, 50, [make_holding("A", 1, 100)])
    book.request(4, 1, NOW + DAY)
    add_overseas_inquiry(book, 2, "X", "USD", (None, 2, 5))
    add_overseas_inquiry(book, 4, "X", "USD", ("UNSEEN", 1, 1))
    assert collect_sorted(broker.owner_holdings(spark, book.land(tmp_path))) == [
        (7, "domestic", "A", 2, 2, 200, 50),
        (7, "domestic", "CASH", 2, 0, 100, 25),
        (7, "oversea", "", 1, 2, 100, 25),
    ]


def test_cash_is_calculated_under_all_three_definitions(spark, book, tmp_path):
    book.page(
        1, figures=summary(900, dnca_tot_amt=1_000, thdt_sll_amt=300, thdt_buy_amt=100)
    )
    book.capacity(1, "opening", nrcvb_buy_amt=1, ruse_psbl_amt=1)
    book.capacity(1, "opening", nrcvb_buy_amt=700, ruse_psbl_amt=50)
    book.capacity(1, "opening", nrcvb_buy_amt=2, ruse_psbl_amt=2, rt_cd=1)
    book.page(2, figures=summary(-5))
    book.capacity(2, "opening", ruse_psbl_amt=50)
    book.page(3, figures=summary(5, dnca_tot_amt=None))
    definitions_df = broker.cash_definitions(spark, book.land(tmp_path))
    assert collect_sorted(definitions_df) == [
        (1, 1_200, 1_050, 900, -300),
        (2, -5, None, -5, 0),
    ]


def test_buy_limit_diagnosis_distinguishes_constant_and_varying_limits(
    spark, book, tmp_path
):
    book.page(1, figures=summary(500))
    for ticker in "AB":
        book.capacity(1, "buy", ticker, nrcvb_buy_amt=400, ord_psbl_cash=500)
    book.capacity(1, "buy", "A", nrcvb_buy_amt=450, ord_psbl_cash=1, ord_dvsn="00")
    book.capacity(2, "buy", "A", nrcvb_buy_amt="")
    book.capacity(2, "buy", "A", nrcvb_buy_amt=70)
    book.add("order_capacity", **book.rows["order_capacity"][-1])
    book.capacity(3, "buy", "A", nrcvb_buy_amt=1, ord_dvsn="00")
    assert collect_sorted(broker.buy_limit_diagnosis(spark, book.land(tmp_path))) == [
        (1, 2, 1, 400, 400, 0, True, 2, True),
        (2, 2, 2, 0, 70, 70, False, 2, None),
    ]


def test_empty_balance_diagnosis_flags_probe_matching_app_amount(spark, book, tmp_path):
    book.request(1, 1, app_amount=700)
    book.page(
        1, make_holding("A", 1, 30), summary(700, 30), phase="probe", inqr_dvsn="01"
    )
    book.page(
        1,
        body={"rt_cd": None, "msg_cd": "E1", "output2": {"dnca_tot_amt": "x"}},
        phase="probe",
        inqr_dvsn="02",
    )
    book.page(1, figures=summary(700), phase="probe", inqr_dvsn="03", http_status=500)
    probes_df = broker.empty_balance_diagnosis(spark, book.land(tmp_path))
    assert collect_sorted(
        probes_df.drop("call_id", "request_id", "acnt_prdt_cd", "acca_dvsn_cd")
    ) == [
        ("01", True, "0", "?", 1, 700, 700, 30, 730, True),
        ("02", True, "?", "E1", 0, 0, 0, 0, 0, False),
        ("03", False, *[None] * 8),
    ]


def test_only_failed_cash_checks_are_published(spark, book, tmp_path, workspace):
    for request_id, total in {1: 15, 2: 16}.items():
        book.request(request_id, request_id)
        book.page(
            request_id, [make_holding("A", 1, 10)], summary(5, 10, tot_evlu_amt=total)
        )
    broker.cash_verification(spark, book.land(tmp_path), workspace.folder)
    failed_df = spark.read.parquet(workspace.path("failed_cash_checks"))
    assert collect_sorted(failed_df, "request_id", "identity_gap", "stock_gap") == [
        (2, -1, 0)
    ]


def test_run_classification_covers_all_states(spark, book, tmp_path):
    book.log(9, "clock", NOW, row_type="note")
    book.marker(1, "running", NOW - 30 * MINUTE + MICROSECOND)
    for logged_at in (NOW - 30 * MINUTE, NOW - 30 * MINUTE, NOW):
        book.marker(1, "stale", logged_at)
    book.marker(1, "finished", NOW - DAY, "completed")
    book.log(1, "unmarked", NOW)
    book.log(1, None, NOW - DAY)
    book.marker(1, None, NOW)
    assert collect_sorted(
        ledger.run_classification(spark, book.land(tmp_path)),
        "run_id",
        "log_rows",
        "run_state",
    ) == [
        (None, 2, "legacy"),
        *(
            (state, 1 + (state == "stale"), state)
            for state in ("finished", "running", "stale", "unmarked")
        ),
    ]


def test_repeat_run_audit_flags_premature_and_overlapping_runs(spark, book, tmp_path):
    lookback_start = NOW - 6 * DAY - 60 * MINUTE
    book.marker(1, "earlier", lookback_start, "completed")
    book.marker(2, "earlier", lookback_start - MICROSECOND, "completed")
    book.marker(3, "earlier", NOW - 30 * MINUTE + MICROSECOND)
    book.marker(3, "earlier", NOW, "completed")
    book.marker(4, "earlier", NOW - 30 * MINUTE)
    book.marker(4, "twin", NOW)
    for account_id in (1, 2, 3, 4):
        book.marker(account_id, "run", NOW)
    assert collect_sorted(ledger.repeat_run_audit(spark, book.land(tmp_path))) == [
        (1, "run", NOW, lookback_start, True, False),
        (3, "run", NOW, None, False, True),
    ]


def test_trade_log_audit_counts_and_writes_invalid_rows(
    spark, book, tmp_path, workspace
):
    for account_id in (1, 1, 2):
        book.trade(
            account_id,
            NOW,
            "A",
            requested_quantity=5,
            filled_quantity=6,
            enable_quantity=5,
            is_success=True,
        )
    book.trade(
        3,
        NOW,
        "B",
        requested_quantity=-1,
        required_quantity=-2,
        filled_quantity=1,
        transaction_quantity=2,
    )
    book.log(4, "r", MIDNIGHT, reg_date=TODAY, row_type="Trade")
    book.trade(5, NOW, "SOUND", transaction_quantity=2)
    counts_df = ledger.trade_log_audit(spark, book.land(tmp_path), workspace.folder)
    assert (
        collect_sorted(counts_df.filter("bad_rows > 1"))
        == [(TODAY, "filled_over_requested", 3, 3)]
        and counts_df.count() == 8
    )
    quantity_rules = [
        "filled_over_requested",
        "requested_over_allowed",
        "alias_differs",
    ]
    quantity_rules += ["negative_quantity", "filled_without_success"]
    assert collect_sorted(
        spark.read.parquet(workspace.path("offending_log_rows")),
        "account_id",
        "rule_names",
    ) == [
        (1, ["repeated", "filled_over_requested"]),
        (2, ["filled_over_requested"]),
        (3, quantity_rules),
        (4, ["unknown_type", "wrong_partition"]),
    ]


def test_price_lookup_uses_latest_successful_quote_even_if_unparseable(
    spark, book, tmp_path
):
    book.request(1, 1)
    book.sheet(1, {"OLD": 1}, NOW)
    book.sheet(
        1,
        [
            ["ticker", "weight"],
            *([ticker, "9"] for ticker in ("A", "A", "", "a", "B", "C")),
        ],
        NOW,
    )
    for ticker, price, quoted_at in [
        ("A", 1, NOW),
        ("A", 2, NOW),
        ("A", 3, NOW + MICROSECOND),
        ("B", 4, NOW - DAY),
        ("B", "?", NOW),
    ]:
        book.quote(ticker, price, quoted_at)
    book.quote("C", -5, NOW - 900 * DAY)
    book.quote("C", 6, NOW, rt_cd="1")
    assert collect_sorted(
        plans.price_lookup(spark, book.land(tmp_path)),
        "ticker",
        "quoted_at",
        "current_price",
    ) == [
        ("A", NOW, 2),
        ("B", NOW, None),
        ("C", NOW - 900 * DAY, -5),
        ("a", None, None),
    ]


def test_exposure_demand_and_unallocated_holdings_across_accounts(
    spark, book, tmp_path
):
    header = ["ticker", "weight", "category_1", "category_2"]
    for ticker in "AB":
        book.quote(ticker, 100)
    for account_id, product_code in {1: "01", 2: "29", 3: "01"}.items():
        book.account(account_id, product_code, buffer_cash=0)
        book.sheet(
            account_id,
            [header, ["A", "0.5", " stock ", "home"], ["B", "0.25", "stock", ""]],
        )
    add_portfolio(book, 1, 1, 1_000)
    add_portfolio(
        book, 2, 1, 400, [make_holding("A", 1, 100), make_holding("Z", 3, 100)]
    )
    add_portfolio(book, 3, 2, 0, [make_holding("A", 3, 100), make_holding("Z", 1, 100)])
    add_portfolio(book, 4, 3, 2_000, is_test=True)
    book.request(5, 1, NOW + DAY)
    data_dir = book.land(tmp_path)

    assert collect_sorted(plans.category_exposure(spark, data_dir)) == [
        ("all", "", "", 3, 8, 800, 2_400, 1),
        ("category", "", "", 2, 2, 400, 0, 0.5),
        ("category", "stock", "", 3, 6, 400, 2_400, 0.5),
        ("detail", "", "", 2, 2, 400, 0, 0.5),
        ("detail", "stock", "", 3, 3, 0, 800, 0),
        ("detail", "stock", "home", 3, 3, 400, 1_600, 0.5),
    ]
    assert collect_sorted(plans.planned_demand(spark, data_dir)) == [
        (TODAY, "A", 1, 1, 5, 1, 4, 0),
        (TODAY, "B", 2, 0, 3, 0, 3, 0),
        (TODAY, "Z", 0, 1, 0, 1, -1, 1),
    ]
    assert collect_sorted(plans.unallocated_holdings(spark, data_dir)) == [
        (1, "Z", 2, "Fund Z", 3, 300, 37.5),
        (2, "Z", 3, "Fund Z", 1, 100, 25),
    ]


def test_cash_audit_reconciles_pension_savings_liquidation_with_missing_price(
    spark, book, tmp_path
):
    book.account(1, "22", buffer_cash=0)
    book.sheet(1, {"A": 0})
    book.quote("A", 100)
    add_portfolio(book, 1, 1, 1_000, [make_holding("Z", 4, 250) | {"prpr": None}])
    book.capacity(1, "sell", "Z", ord_psbl_qty=3)
    book.response(1, "Z")
    book.page(1, figures=summary(1_750), phase="after")
    audit_df = plans.cash_tracking_audit(spark, book.land(tmp_path))
    assert collect_sorted(audit_df, "expected_cash", "unexplained_cash") == [(1_750, 0)]


def test_drift_history_includes_previous_run_drift(spark, book, tmp_path):
    for ticker, percent in {"B": 40.0, "A": 60.0}.items():
        book.trade(1, MIDNIGHT - MICROSECOND, ticker, weight=0.5, current_pct=percent)
    for percent in (1.0, 2.0):
        book.trade(1, MIDNIGHT, "C", current_pct=percent)
    assert collect_sorted(history.drift_history(spark, book.land(tmp_path))) == [
        (1, MIDNIGHT - MICROSECOND, 2, 20, 10, "A", None, None),
        (1, MIDNIGHT, 2, 3, 2, "C", 20, 1),
    ]


def test_top_ten_breaks_ties_by_ticker_and_computes_share_of_daily_total(
    spark, book, tmp_path
):
    for ticker in "ABCDEFGHIJ":
        add_filled_trade(book, 1, NOW, ticker, 1, 5.0)
    add_filled_trade(book, 1, NOW, "Z", 2, 10.0)
    add_filled_trade(book, 2, NOW, "Z", -3, 10.0)
    add_filled_trade(book, 1, MIDNIGHT, "A", 4, None)
    assert collect_sorted(history.top_traded_tickers(spark, book.land(tmp_path))) == [
        *(
            (TODAY, ticker, rank, 5, 1, 1, 0.05)
            for rank, ticker in enumerate("ABCDEFGHI", start=2)
        ),
        (TODAY, "Z", 1, 50, -1, 2, 0.5),
        (TODAY + DAY, "A", 1, 0, 4, 1, None),
    ]


def test_order_outcomes_group_reasons_ignoring_case_and_padding(spark, book, tmp_path):
    for ticker, outcome in {
        "A": {"is_success": False, "response_msg": " No Cash "},
        "B": {
            "is_success": False,
            "response_msg": "no cash",
            "skipped_reason": "ignored",
        },
        "C": {"is_success": True, "filled_quantity": 4, "response_msg": "ignored"},
        "D": {"skipped_reason": "zero_quantity"},
        "E": {"required_transaction": "sell"},
    }.items():
        book.trade(
            1,
            NOW,
            ticker,
            **{"required_transaction": "buy", "required_quantity": 5} | outcome,
        )
    month_start = TODAY.replace(day=1)
    assert collect_sorted(history.order_outcomes(spark, book.land(tmp_path))) == [
        (month_start, "buy", "filled", "", 1, 1, 1, 0.25),
        (month_start, "buy", "refused", "no cash", 2, 1, 10, 0.5),
        (month_start, "buy", "skipped", "zero_quantity", 1, 1, 5, 0.25),
        (month_start, "sell", "unanswered", "", 1, 1, 5, 1),
    ]


def test_cash_settles_on_the_second_settlement_day(spark, book, tmp_path):
    add_filled_trade(book, 1, NOW, "A", 3, 10.0)
    add_filled_trade(book, 1, NOW + 3 * DAY, "A", -5, 10.0)
    add_filled_trade(book, 1, NOW + 4 * DAY, "A", 1, 10.0)
    add_filled_trade(book, 1, NOW + 22 * DAY, "BEYOND", 1, 10.0)
    assert collect_sorted(history.settlement_ladder(spark, book.land(tmp_path))) == [
        (1, TODAY + 2 * DAY, 1, 0, 30, -30, -30),
        (1, TODAY + 7 * DAY, 2, 50, 10, 40, 10),
    ]

"""End-to-end tests for the rebalancing job: its outputs and idempotency across restarts."""

import json
from pathlib import Path

import pytest

from evenkeel.cli import main
from evenkeel.history.queries import top_traded_tickers
from evenkeel.jobs.action_plans import ActionPlanStore
from evenkeel.jobs.decisions import DecisionStore
from evenkeel.jobs.queries import (
    live_log_status,
    order_outbox,
    pension_plan_publish,
    rebalance_run,
    trade_log_append,
)
from evenkeel.jobs.run import RebalanceRun
from evenkeel.ledger.log import TradeLog
from evenkeel.ledger.queries import run_classification, stale_run_restart
from evenkeel.sources.landing import Landing
from evenkeel.sources.tables import AppendTable, KeyedTable
from evenkeel.streaming.queries import stream_stale_runs
from tests.book import DAY, MINUTE, NOW, LandingDataBuilder, make_holding, summary
from tests.compare import collect_sorted, count_shuffles


def add_valid_request(
    book: LandingDataBuilder,
    request_id: int,
    account_id: int,
    requested_at=NOW,
    **flags,
) -> None:
    """Add a request, with its broker responses, that would sell 5 shares of B and buy 10 of A."""
    book.request(request_id, account_id, requested_at, **flags)
    book.page(request_id, [make_holding("B", 5, 100)], summary(10_500))
    book.page(request_id, figures=summary(10_000), phase="after")
    book.capacity(request_id, "sell", "B", ord_psbl_qty=5)
    book.capacity(request_id, "buy", "A", psbl_qty_calc_unpr=105)
    for kind in ("opening", "funded"):
        book.capacity(request_id, kind, nrcvb_buy_amt=11_000)
    for ticker in "AB":
        book.response(request_id, ticker)


@pytest.fixture
def book(book) -> LandingDataBuilder:
    book.quote("A", 100)
    for account_id, product_code in {1: "01", 2: "22", 3: "29", 4: "29"}.items():
        book.account(account_id, product_code)
        book.sheet(account_id, {"A": 1})
    return book


def outbox(workspace, name: str) -> list[int]:
    """Return the sorted request IDs of all records in an outbox, read without Spark."""
    files = Path(workspace.path("outbox", name)).glob("run_date=*/*.json")
    return sorted(
        json.loads(line)["request_id"]
        for file in files
        for line in file.read_bytes().splitlines()
    )


def stop(*_):
    raise InterruptedError("the job is stopped here")


def inject_failure_after(patch, target_class: type, method_name: str) -> None:
    original_method = getattr(target_class, method_name)
    patch.setattr(target_class, method_name, lambda *args: stop(original_method(*args)))


def test_interrupted_job_completes_on_restart(
    spark, book, tmp_path, workspace, monkeypatch
):
    add_valid_request(book, 1, 1)
    add_valid_request(book, 2, 1)
    add_valid_request(book, 3, 1, is_test=True)
    book.request(4, 2)
    add_valid_request(book, 5, 2, NOW + 29 * MINUTE)
    add_valid_request(book, 6, 2, NOW + 30 * MINUTE)
    add_valid_request(book, 7, 3)
    add_valid_request(book, 8, 99)
    data_dir = book.land(tmp_path)
    log = TradeLog(workspace)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TradeLog, "add_trades", stop)
        rebalance_run(spark, data_dir, workspace.folder)
    assert collect_sorted(log.read(), "request_id", "run_status") == [
        (1, "started"),
        (4, "started"),
        (6, "started"),
    ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after(patch, RebalanceRun, "post_messages")
        rebalance_run(spark, data_dir, workspace.folder)

    assert collect_sorted(
        rebalance_run(spark, data_dir, workspace.folder).drop("account_id")
    ) == [
        (1, "completed", None, 4, 2, 2),
        (2, "skipped", "already_run", 0, 0, 0),
        (3, "tested", None, 0, 0, 0),
        (4, "failed", "bad_balance", 1, 0, 0),
        (5, "skipped", "already_run", 0, 0, 0),
        (6, "completed", None, 4, 2, 2),
        (7, "planned", None, 0, 0, 0),
        (8, "rejected", "bad_account", 0, 0, 0),
    ]
    completed_run_entries = [
        (0, "started", None),
        (1, None, "B"),
        (2, None, "A"),
        (3, "completed", None),
    ]
    assert collect_sorted(
        log.read(), "request_id", "entry_no", "run_status", "ticker"
    ) == [
        *((1, *entry) for entry in completed_run_entries),
        (4, 0, "started", None),
        *((6, *entry) for entry in completed_run_entries),
    ]
    assert (
        len(set(collect_sorted(log.read(), "run_id")))
        == len(set(collect_sorted(log.read(), "run_id", "request_id")))
        == 3
    )
    assert Path(workspace.path("trade_log", "reg_date=2025-07-08")).is_dir()
    assert outbox(workspace, "orders") == [1, 1, 6, 6]
    assert collect_sorted(
        spark.read.json(workspace.path("outbox", "messages")),
        "request_id",
        "account_id",
        "title",
    ) == [
        (1, 1, "[ISA] 리밸런싱 완료"),
        (3, 1, "[ISA] 리밸런싱 완료"),
        (6, 2, "[ISA] 리밸런싱 완료"),
        (7, 3, "[IRP] IRP 리밸런싱 플랜 생성"),
    ]
    assert collect_sorted(
        ActionPlanStore(workspace).read(), "account_id", "ticker"
    ) == [("3", "A"), ("3", "B")]
    assert collect_sorted(
        spark.read.parquet(workspace.path("quarantine", "requests")), "request_id"
    ) == [(4,), (8,)]


@pytest.mark.parametrize(
    ("job", "stops"),
    [
        (
            rebalance_run,
            [
                (RebalanceRun, "post_orders"),
                (TradeLog, "add_trades"),
                (TradeLog, "mark_completed"),
            ],
        ),
        (order_outbox, [(RebalanceRun, "post_orders")]),
        (
            trade_log_append,
            [
                (RebalanceRun, "decide"),
                (TradeLog, "mark_started"),
                (TradeLog, "add_trades"),
            ],
        ),
    ],
    ids=["the whole job", "orders alone", "the log alone"],
)
def test_late_arriving_data_does_not_change_committed_decisions(
    spark, book, tmp_path, workspace, monkeypatch, job, stops
):
    add_valid_request(book, 2, 1)
    book.capacity(2, "sell", "B", ord_psbl_qty=0)
    data_dir = book.land(tmp_path)
    # Late-arriving data: a retry that would allow the sale, a quote that would double the buy, and an older request.
    book.capacity(2, "sell", "B", ord_psbl_qty=5)
    book.quote("A", 50, NOW - DAY)
    add_valid_request(book, 1, 1, NOW - 5 * MINUTE)
    for target_class, method_name in stops:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_failure_after(patch, target_class, method_name)
            job(spark, data_dir, workspace.folder)
        book.land(tmp_path)
    job(spark, data_dir, workspace.folder)

    outcomes_df = rebalance_run(spark, data_dir, workspace.folder)
    assert collect_sorted(outcomes_df, "request_id", "outcome", "orders_sent") == [
        (1, "skipped", 0),
        (2, "completed", 1),
    ]
    assert collect_sorted(
        order_outbox(spark, data_dir, workspace.folder), "side", "pdno", "ord_qty"
    ) == [("buy", "A", "10")]
    log_entries = collect_sorted(
        TradeLog(workspace).read(), "entry_no", "ticker", "requested_quantity"
    )
    assert log_entries == [(0, None, None), (1, "B", 0), (2, "A", 10), (3, None, None)]


def test_uncommitted_decisions_are_recomputed_on_restart(
    spark, book, tmp_path, workspace, monkeypatch
):
    add_valid_request(book, 1, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", stop)
        order_outbox(spark, book.land(tmp_path), workspace.folder)
    book.quote("A", 50, NOW - DAY)
    orders_df = order_outbox(spark, book.land(tmp_path), workspace.folder)
    assert collect_sorted(orders_df, "pdno", "ord_qty") == [("A", "20"), ("B", "5")]


def test_rerun_without_new_requests_does_not_read_quotes_or_log(
    spark, book, tmp_path, workspace, monkeypatch
):
    book.marker(1, "earlier", NOW - 20 * DAY, "completed")
    add_valid_request(book, 1, 1)
    data_dir = book.land(tmp_path)
    tables_read = []
    original_getitem = Landing.__getitem__
    first_result = collect_sorted(trade_log_append(spark, data_dir, workspace.folder))
    monkeypatch.setattr(
        Landing,
        "__getitem__",
        lambda landing, name: tables_read.append(name)
        or original_getitem(landing, name),
    )
    monkeypatch.setattr(AppendTable, "append", stop)
    assert collect_sorted(
        trade_log_append(spark, data_dir, workspace.folder)
    ) == first_result and set(tables_read) == {"run_requests"}


def test_reports_can_include_crashes_and_trades_logged_by_the_job(
    spark, book, tmp_path, workspace
):
    book.request(1, 1)
    add_valid_request(book, 2, 2, NOW + 30 * MINUTE)
    book.marker(3, "landed", NOW - DAY, "completed")
    data_dir = book.land(tmp_path)
    expected_status = [
        (1, "ISA", 1, 0, 0, 1, "retry", NOW, 0, 0),
        (2, "ISA", 1, 1, 0, 0, None, None, 1_000, 500),
        (3, None, 0, 1, 0, 0, None, None, 0, 0),
    ]
    assert (
        collect_sorted(live_log_status(spark, data_dir, workspace.folder))
        == expected_status
    )
    main(
        [
            "status",
            "--data",
            data_dir,
            "--out",
            workspace.folder,
            "--save",
            str(tmp_path / "status"),
        ]
    )
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "status"))) == expected_status
    )
    log_kwargs = {"log_dir": workspace.folder}
    assert collect_sorted(
        stale_run_restart(spark, data_dir, **log_kwargs), "account_id", "action"
    ) == [(1, "retry")]
    assert collect_sorted(
        stream_stale_runs(spark, data_dir, **log_kwargs), "account_id", "alert_kind"
    ) == [(1, "stale")]
    assert collect_sorted(
        run_classification(spark, data_dir, **log_kwargs), "account_id", "log_rows"
    ) == [(1, 1), (2, 4), (3, 1)]
    assert collect_sorted(
        top_traded_tickers(spark, data_dir, **log_kwargs), "ticker", "net_quantity"
    ) == [("A", 10), ("B", -5)]


def test_schema_evolution_preserves_extra_columns_on_import_append_and_read(
    spark, book, tmp_path, workspace
):
    log = TradeLog(workspace)
    landing = Landing(spark, str(tmp_path))
    book.marker(1, "old", NOW)
    book.land(tmp_path)
    log.adopt_landed(landing)
    book.marker(1, "old", NOW)
    book.land(tmp_path)
    book.marker(1, "newer", NOW)
    evolved_df = book.frame(spark, "trade_log").selectExpr("*", "'web' AS channel")
    evolved_df.write.mode("append").parquet(landing.path("trade_log"))
    log.adopt_landed(landing)
    select_list = "1 AS request_id, 1 AS account_id, timestamp_seconds(0) AS requested_at, 0 AS plan_order, 1.5D AS fee"
    log.add_trades(spark.sql(f"SELECT {select_list}"))
    assert collect_sorted(
        TradeLog(workspace).read(), "request_id", "channel", "fee"
    ) == [
        *[(None, None, None)] * 2,
        (None, "web", None),
        (1, None, 1.5),
    ]


def test_cli_supports_account_filters_dry_run_and_force(
    spark, book, tmp_path, workspace
):
    def run_cli(*options: str):
        result_path = tmp_path / f"result-{len(list(tmp_path.iterdir()))}"
        main(
            [
                "run",
                "--data",
                book.land(tmp_path / "data"),
                "--out",
                workspace.folder,
                "--save",
                str(result_path),
                *options,
            ]
        )
        return spark.read.parquet(str(result_path))

    add_valid_request(book, 1, 1)
    add_valid_request(book, 2, 2)
    preview_df = run_cli("--account", "1", "--account-type", "ISA", "--test")
    assert collect_sorted(preview_df, "request_id", "ticker", "possible_quantity") == [
        (1, "A", 10),
        (1, "B", 5),
    ]
    assert not Path(workspace.folder).exists()

    assert collect_sorted(run_cli("--account", "1"), "request_id", "outcome") == [
        (1, "completed")
    ]
    # Request 3 arrives late, after the account has already traded; request 4 is made a day after that trade.
    add_valid_request(book, 3, 1, NOW - DAY)
    add_valid_request(book, 4, 1, NOW + DAY)
    common_outcomes = [(1, "completed"), (2, "completed"), (3, "skipped")]
    assert collect_sorted(run_cli(), "request_id", "outcome") == [
        *common_outcomes,
        (4, "skipped"),
    ]
    assert collect_sorted(run_cli("--force"), "request_id", "outcome") == [
        *common_outcomes,
        (4, "completed"),
    ]
    assert outbox(workspace, "orders") == [1, 1, 2, 2, 4, 4]


def test_partial_append_is_completed_without_modifying_history(
    spark, book, tmp_path, workspace
):
    for _ in range(2):
        book.marker(1, "earlier", NOW - 20 * DAY, "completed")
    add_valid_request(book, 1, 1)
    data_dir = book.land(tmp_path)
    log = TradeLog(workspace)
    interrupted_run = RebalanceRun(Landing(spark, data_dir), workspace)
    interrupted_run.execute(["log_starts"])
    interrupted_run.decisions.carry_out(
        "half",
        lambda decisions: log.add_trades(decisions.all_lines.filter("ticker = 'A'")),
    )
    appended_df = trade_log_append(spark, data_dir, workspace.folder)
    assert collect_sorted(appended_df, "entry_no", "filled_quantity") == [
        (0, None),
        (1, 5),
        (2, 10),
        (3, None),
    ]
    assert (
        collect_sorted(log.read().filter("request_id IS NULL"), "run_id")
        == [("earlier",)] * 2
    )
    assert collect_sorted(
        log.read().filter("ticker = 'A'"), "target_value", "enable_quantity"
    ) == [(1_000, 103)]


def test_new_plan_overwrites_only_lines_of_the_same_account(
    spark, book, tmp_path, workspace
):
    add_valid_request(book, 1, 3)
    add_valid_request(book, 2, 4)
    pension_plan_publish(spark, book.land(tmp_path), workspace.folder)
    book.request(3, 3, NOW + DAY)
    book.page(3, [make_holding("A", 10, 100)], summary(10_000))
    add_valid_request(book, 4, 4, NOW + 4 * DAY)
    published_df = pension_plan_publish(spark, book.land(tmp_path), workspace.folder)
    columns = (
        "account_id",
        "request_id",
        "line_no",
        "ticker",
        "required_transaction",
        "required_quantity",
    )
    assert collect_sorted(published_df, *columns) == [
        (3, 3, 1, "A", "", "0"),
        (4, 2, 1, "B", "sell", "5"),
        (4, 2, 2, "A", "buy", "10"),
    ]
    notices_df = spark.read.json(workspace.path("outbox", "plan_notices")).filter(
        "title IS NOT NULL"
    )
    assert collect_sorted(notices_df, "request_id", "account_id") == [
        (1, 3),
        (2, 4),
        (3, 3),
    ]
    assert not TradeLog(workspace).table.exists()


def test_order_results_are_stored_without_extra_shuffle(
    no_broadcasts, book, tmp_path, monkeypatch
):
    add_valid_request(book, 1, 1)
    add_valid_request(book, 2, 1)
    add_valid_request(book, 3, 3)

    def verify_lines_then_abort(_store, _outcomes_df, lines_df):
        assert count_shuffles(lines_df, "filled_quantity") == 0
        assert collect_sorted(
            lines_df, "request_id", "ticker", "outcome", "closing_cash"
        ) == [
            (1, "A", "completed", 10_000),
            (1, "B", "completed", 10_000),
            (3, "A", "planned", None),
            (3, "B", "planned", None),
        ]
        stop()

    monkeypatch.setattr(DecisionStore, "commit", verify_lines_then_abort)
    with pytest.raises(InterruptedError):
        trade_log_append(no_broadcasts, book.land(tmp_path))

"""Tests for the re-run gate and for run tracking in the trade log."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from evenkeel.ledger import gate, queries, runs
from evenkeel.ledger.log import TradeLog, compute_column_coverage
from evenkeel.ledger.trades import clean_trades
from evenkeel.sources.tables import SnapshotTable
from tests.book import DAY, MINUTE, NOW, MICROSECOND, land
from tests.compare import assert_same_rows, collect_sorted

# Inclusive start of the lookback window for a request made at NOW.
HORIZON = datetime(2025, 7, 2)


def blocking_runs(log_rows: list[dict], account_id: int, requested_at: datetime) -> int:
    """Count the runs that block one request, as a brute-force reference implementation of the gate."""
    lookback_start = (requested_at + timedelta(hours=9)).date() - 6 * DAY
    recent_rows = [
        r
        for r in log_rows
        if r["account_id"] == account_id and lookback_start <= r["update_dt"].date()
    ]
    count = 0
    for run_id in {
        row["run_id"] for row in recent_rows if row["update_dt"] <= requested_at
    }:
        times_by_status = {"started": [], "completed": [], None: []}
        for row in recent_rows:
            if row["run_id"] == run_id and row["update_dt"] <= requested_at:
                times_by_status[row["run_status"]].append(row["update_dt"])
        is_running = (
            bool(times_by_status["started"])
            and requested_at - min(times_by_status["started"]) < 30 * MINUTE
        )
        count += run_id is None or bool(times_by_status["completed"]) or is_running
    return count


def test_gate_edge_cases(spark, book):
    cases = [
        (1, [("r", NOW - DAY, "run_marker", "completed")]),
        (1, [("r", NOW, "trade", None)]),
        (0, [("r", NOW + MICROSECOND, "trade", None)]),
        (1, [("r", NOW - 30 * MINUTE + MICROSECOND, "run_marker", "started")]),
        (0, [("r", NOW - 30 * MINUTE, "run_marker", "started")]),
        (
            0,
            [
                ("r", NOW - DAY, "run_marker", "started"),
                ("r", NOW, "run_marker", "started"),
            ],
        ),
        (
            1,
            [
                ("r", HORIZON - MICROSECOND, "run_marker", "started"),
                ("r", NOW, "run_marker", "started"),
            ],
        ),
        (1, [(None, NOW - DAY, None, None), (None, NOW - 2 * DAY, "trade", None)]),
        (0, [("r", NOW - DAY, None, None)]),
        (0, [("r", NOW - DAY, "TRADE", "completed")]),
        (1, [("r", HORIZON, "trade", None)]),
        (0, [("r", HORIZON - MICROSECOND, "trade", None)]),
        (
            2,
            [
                ("r", NOW - DAY, "trade", None),
                ("r", NOW, "trade", None),
                ("s", NOW, None, "started"),
            ],
        ),
        (0, []),
    ]
    for account_id, (_, rows) in enumerate(cases):
        book.request(account_id, account_id)
        for run_id, update_dt, row_type, run_status in rows:
            book.log(
                account_id, run_id, update_dt, row_type=row_type, run_status=run_status
            )
    gated_df = gate.flag_blocked_requests(
        book.frame(spark, "run_requests"), book.frame(spark, "trade_log")
    )
    assert collect_sorted(gated_df, "account_id", "blocking_runs") == [
        (n, case[0]) for n, case in enumerate(cases)
    ]


def test_gate_prunes_old_partitions_when_reg_date_is_trusted(spark, book, workspace):
    book.request(1, 1)
    for run_id, update_dt in {"old": HORIZON - 2 * DAY, "recent": HORIZON}.items():
        book.marker(1, run_id, update_dt, "completed")
    log = TradeLog(workspace)
    log.adopt(book.frame(spark, "trade_log"))
    # Corrupt the old partition so that any attempt to read it fails.
    for file in Path(workspace.path("trade_log", "reg_date=2025-06-30")).glob(
        "*.parquet"
    ):
        file.write_text("not Parquet")
    gated_df = gate.flag_blocked_requests(
        book.frame(spark, "run_requests"),
        log.read(),
        gate.GateRule(trust_reg_date=True),
    )
    assert collect_sorted(gated_df, "blocking_runs") == [(1,)]
    with pytest.raises(Exception, match="reg_date=2025-06-30"):
        gate.flag_blocked_requests(
            book.frame(spark, "run_requests"), log.read()
        ).collect()


def test_gate_matches_reference_implementation_on_random_log(spark, book):
    rng = random.Random(7)

    def random_timestamp() -> datetime:
        """Return a timestamp near KST or UTC midnight, where rows enter and leave the lookback window."""
        hour = rng.choice([0, 15])
        return HORIZON + timedelta(
            days=rng.randrange(24), hours=hour, minutes=10 * rng.randrange(-4, 4)
        )

    for _ in range(150):
        status = rng.choice(["started"] * 8 + ["completed", None])
        book.marker(
            rng.randrange(3),
            rng.choice([*"abcdefghijklmno", None]),
            random_timestamp(),
            status,
        )
    for request_id in range(600):
        book.request(request_id, rng.randrange(3), random_timestamp())
    expected = [
        (
            r["request_id"],
            blocking_runs(book.rows["trade_log"], r["account_id"], r["requested_at"]),
        )
        for r in book.rows["run_requests"]
    ]
    gated_df = gate.flag_blocked_requests(
        book.frame(spark, "run_requests"), book.frame(spark, "trade_log")
    )
    assert collect_sorted(gated_df, "request_id", "blocking_runs") == expected


@pytest.mark.parametrize(
    "busy_requests", [40, 2500], ids=["small accounts", "one hot account"]
)
def test_batch_admission_matches_serial_execution(spark, book, busy_requests):
    rng = random.Random(8)
    account_ids = [0] * busy_requests + [rng.randrange(1, 40) for _ in range(300)]
    attempts = []
    for request_id, account_id in enumerate(account_ids):
        offset = (
            rng.choice([10 * MINUTE, DAY]) * rng.randrange(12)
            if account_id
            else MINUTE * rng.randrange(900)
        )
        is_force, finishes = (
            rng.random() < probability
            for probability in ((0.1, 0.3) if account_id else (0.002, 0))
        )
        attempts.append((NOW + offset, request_id, account_id, is_force, finishes))
    expected = []
    for requested_at, request_id, account_id, is_force, finishes in sorted(attempts):
        if is_force or not blocking_runs(
            book.rows["trade_log"], account_id, requested_at
        ):
            book.marker(
                account_id,
                str(request_id),
                requested_at,
                "completed" if finishes else "started",
            )
            expected.append((request_id,))
    schema = "requested_at TIMESTAMP, request_id BIGINT, account_id BIGINT, is_force BOOLEAN, finishes BOOLEAN"
    assert_same_rows(
        gate.admit_sequentially(spark.createDataFrame(attempts, schema)).collect(),
        expected,
    )


def test_eligibility_depends_on_flags_calendar_and_log(spark, book, tmp_path):
    saturday = NOW - 3 * DAY
    book.account(2, "29")
    for account_id in (1, 2):
        book.marker(account_id, "r", saturday - DAY, "completed")
    book.request(1, 1, saturday, is_force=True)
    book.request(2, 1, saturday, is_test=True)
    book.request(3, 1, is_force=True, is_test=True)
    book.request(4, 1)
    book.request(5, 2)
    book.request(6, 2, saturday)
    book.request(7, 3, datetime(2025, 7, 6, 15))
    assert collect_sorted(
        queries.run_eligibility(spark, book.land(tmp_path)).drop("account_id")
    ) == [
        (1, "force", True, True),
        (2, "test", True, False),
        (3, "force", True, False),
        (4, "already_run", False, False),
        (5, "due", True, False),
        (6, "market_closed", False, False),
        (7, "due", True, True),
    ]


def test_missing_log_yields_no_blocked_requests_or_retries(spark, book, tmp_path):
    book.request(1, 1)
    for table in ("run_requests", "market_calendar"):
        land(tmp_path, table, book.rows[table])
    assert collect_sorted(queries.run_gate(spark, str(tmp_path))) == [(1, 1, 0, False)]
    assert collect_sorted(queries.stale_run_restart(spark, str(tmp_path))) == []


def test_stale_runs_are_queued_for_retry_once(spark, book, tmp_path, workspace):
    for account_id in (1, 2, 3):
        book.marker(account_id, "dead", NOW - 30 * MINUTE)
    book.marker(1, "older", NOW - DAY)
    book.marker(2, "recent", NOW - DAY, "completed")
    book.marker(3, "recovered", NOW, "completed")
    book.marker(4, "running", NOW - 29 * MINUTE)
    data_dir = book.land(tmp_path)
    for _ in range(2):
        stale_df = queries.stale_run_restart(spark, data_dir, workspace.folder)
    assert collect_sorted(stale_df.drop("started_at")) == [
        (1, "dead", 2, 30, "retry"),
        (2, "dead", 1, 30, "blocked"),
    ]
    retry_queue = SnapshotTable(spark, workspace.path("retry_queue"), stale_df.schema)
    assert collect_sorted(retry_queue.read(), "account_id") == [(1,)]


def test_consecutive_crashes_are_grouped_into_one_outage(spark, book):
    for day, run_id in enumerate("abcde"):
        book.marker(1, run_id, NOW + day * DAY)
    for day, run_id in [(2, "c"), (3, "d")]:
        book.marker(1, run_id, NOW + day * DAY + 90 * MICROSECOND, "completed")
    assert collect_sorted(
        runs.find_crash_chains(book.frame(spark, "trade_log")).drop(
            "account_id", "recovered_at"
        )
    ) == [
        ("a", NOW, 2, "c", 2 * 24 * 60),
        ("e", NOW + 4 * DAY, 1, None, None),
    ]


def test_legacy_rows_fall_back_to_transaction_quantity(spark, book):
    late_evening = datetime(2025, 3, 2, 23)
    legacy_sale = {
        "required_transaction": "sell",
        "transaction_quantity": 2,
        "current_quantity": 5,
    }
    for _ in range(2):
        book.log(1, None, late_evening, ticker="A", **legacy_sale)
    unfilled_buy = {
        "required_transaction": "buy",
        "filled_quantity": 0,
        "transaction_quantity": 9,
    }
    book.trade(1, NOW, "B", current_price=float("nan"), **unfilled_buy)
    book.trade(1, NOW, None)
    columns = (
        "ticker",
        "trade_date",
        "requested_quantity",
        "filled_quantity",
        "after_quantity",
        "traded_value",
    )
    assert collect_sorted(clean_trades(book.frame(spark, "trade_log")), *columns) == [
        ("A", (late_evening + DAY).date(), 2, 2, 3, 0),
        ("B", NOW.date(), 9, 0, 0, 0),
    ]


def test_log_import_is_idempotent_and_preserves_source_duplicates(
    spark, book, workspace
):
    for run_id in "aab":
        book.marker(1, run_id, NOW)
    history_df = book.frame(spark, "trade_log")
    log = TradeLog(workspace)
    for df in (history_df.distinct(), history_df, history_df):
        log.adopt(df)
    assert collect_sorted(log.read(), *history_df.columns) == collect_sorted(history_df)
    assert collect_sorted(
        compute_column_coverage(log.read(), ("run_id", "request_id"))
    ) == [(NOW.date(), 3, 3, 0)]

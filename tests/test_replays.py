"""Test the backtest and interval join against Python reference loops, and reports on synthetic histories."""

import operator
import random
from collections import defaultdict
from functools import reduce
from unittest.mock import patch

import pytest

from evenkeel import plain_sql
from evenkeel.history import fills
from evenkeel.history.queries import (
    account_performance,
    rebalance_backtest,
    unlogged_orders,
)
from evenkeel.operators import spans as spans_module
from evenkeel.operators.spans import interval_join
from tests.book import DAY, MINUTE, NOW, MICROSECOND
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_sorted,
    count_shuffles,
)


def compute_portfolio_value(cash: float, holdings: dict, prices: dict) -> float:
    return (
        reduce(
            operator.add,
            (holdings[ticker] * prices[ticker] for ticker in sorted(holdings)),
        )
        + cash
    )


def replay_reference(
    weights: dict, buffer_cash: int, safety_ratio: float, prices_by_day: dict
):
    cash = 10_000_000.0
    holdings = dict.fromkeys(weights, 0.0)
    initial_portfolio = None
    last_run = None
    for day, prices in prices_by_day.items():
        if (
            last_run
            and (day - last_run).days <= 6
            or not weights.keys() <= prices.keys()
        ):
            continue
        total = compute_portfolio_value(cash, holdings, prices)
        if total <= buffer_cash:
            continue
        trade_values = []
        plan = sorted(
            (weight * int(total - buffer_cash) - holdings[t] * prices[t], t)
            for t, weight in weights.items()
        )
        for required_value, ticker in plan:
            shares = int(required_value / prices[ticker])
            if required_value > 0:
                shares = min(shares, int(cash * safety_ratio / prices[ticker]))
            holdings[ticker] += shares
            cash -= shares * prices[ticker]
            trade_values += [abs(shares) * prices[ticker]] if shares else []
        initial_portfolio = initial_portfolio or (cash, dict(holdings))
        last_run = day
        yield day, total, len(trade_values), sum(
            trade_values, 0.0
        ), cash, compute_portfolio_value(*initial_portfolio, prices)


def test_backtest_matches_reference_implementation(spark, odd_dir):
    def run_reference_sql(name: str):
        return connection.sql(plain_sql.build_statement(name))

    connection = connect(odd_dir)
    quote_date_expr = plain_sql.MACROS["kst_date"].format("quoted_at")
    [(last_day,)] = (
        run_reference_sql("quotes").aggregate(f"max({quote_date_expr})").fetchall()
    )
    sorted_quotes = run_reference_sql("usable_quotes").order("quoted_at, quote_id")
    quotes = sorted_quotes.select(
        f"{quote_date_expr}, ticker, current_price"
    ).fetchall()
    days = (
        run_reference_sql("trading_days")
        .filter(f"is_trading_day AND calendar_date <= '{last_day}'")
        .select("calendar_date")
    )
    prices = {
        day: {
            ticker: price for quote_date, ticker, price in quotes if quote_date <= day
        }
        for (day,) in sorted(days.fetchall())
    }
    weights = defaultdict(dict)
    for account_id, ticker, weight in (
        run_reference_sql("allocation_sync")
        .select("account_id, ticker, weight")
        .fetchall()
    ):
        weights[account_id][ticker] = weight
    policies = (
        run_reference_sql("policy_resolve")
        .filter("is_valid")
        .select("account_id, buffer_cash, buy_cash_safety_ratio")
    )
    expected = [
        (account_id, *run)
        for account_id, *policy in policies.fetchall()
        if account_id in weights
        for run in replay_reference(weights[account_id], *policy, prices)
    ]
    assert len(expected) > 1000
    assert_same_rows(rebalance_backtest(spark, odd_dir).collect(), expected)


def test_interval_join_selects_containing_interval_with_latest_start(spark):
    rng = random.Random(4)
    starts = [rng.randrange(300) for _ in range(40)]
    ends = [start + rng.choice([-1, 0, 1, 7, 64]) for start in starts]
    intervals = [
        (n % 2, NOW + start * MICROSECOND, n, NOW + ends[n] * MICROSECOND)
        for n, start in enumerate(starts)
    ]
    probes = [
        (key, NOW + offset * MICROSECOND)
        for key in range(3)
        for offset in range(-2, 370)
    ]
    joined_df = interval_join(
        spark.createDataFrame(probes, "key int, at timestamp"),
        spark.createDataFrame(
            intervals, "key int, since timestamp, n int, until timestamp"
        ),
        ["key"],
        "at",
        "since",
        "until",
    )
    assert collect_sorted(joined_df, "key", "at", "n") == [
        (
            key,
            ts,
            max(
                (iv[1:3] for iv in intervals if iv[0] == key and iv[1] <= ts <= iv[3]),
                default=(None, None),
            )[1],
        )
        for key, ts in probes
    ]


def test_unlogged_orders_are_classified_by_active_run(spark, book, tmp_path):
    book.marker(1, "dead", NOW - DAY)
    book.marker(1, "slow", NOW - 31 * MINUTE)
    book.log(
        1,
        "slow",
        NOW,
        row_type="trade",
        ticker="A",
        required_transaction="buy",
        requested_quantity=1,
    )
    half_hour = 30 * MINUTE
    for order_no, offset in enumerate(
        [
            -DAY + half_hour - MICROSECOND,
            -DAY + half_hour,
            -half_hour - MICROSECOND,
            -half_hour,
            MICROSECOND,
        ]
    ):
        book.notice(order_no, NOW + offset)
    assert collect_sorted(
        unlogged_orders(spark, book.land(tmp_path)), "order_no", "run_id", "finding"
    ) == [
        (0, "dead", "unfinished_run"),
        (1, None, "outside_run"),
        (2, "slow", "missing_rows"),
        (4, None, "outside_run"),
    ]


def test_join_inputs_are_pruned_to_unresolved_orders_and_nearby_runs(
    spark, book, tmp_path
):
    for day in range(20):
        started_at = NOW + day * DAY
        book.marker(1, str(day), started_at)
        book.notice(day, started_at + MINUTE)
        book.trade(
            1,
            started_at + 2 * MINUTE,
            "A",
            required_transaction="buy",
            requested_quantity=1,
        )
    book.notice(20, NOW - MINUTE)
    book.notice(21, NOW - DAY, fill_quantity=3)
    book.notice(22, NOW - DAY, ticker=None)
    book.notice(23, NOW, account_id=None)
    book.notice(24, None)
    book.add("trade_log", **book.rows["trade_log"][1] | {"update_dt": None})
    book.add("trade_log", **book.rows["trade_log"][1] | {"account_id": None})
    for table in ("trade_log", "fill_notices"):
        book.rows[table] *= 2
    with (
        patch.object(fills, "join_next", wraps=fills.join_next) as join_next_spy,
        patch.object(
            fills, "checkpoint_partitioned", wraps=fills.checkpoint_partitioned
        ) as fills_checkpoint_spy,
        patch.object(
            spans_module, "checkpoint", wraps=spans_module.checkpoint
        ) as spans_checkpoint_spy,
    ):
        unlogged_df = unlogged_orders(spark, book.land(tmp_path))
    assert collect_sorted(unlogged_df, "order_no", "filled_quantity") == [
        (21, 3),
        (22, 0),
        (23, 0),
        (24, 0),
    ]
    assert [input_df.count() for input_df in join_next_spy.call_args.args[:2]] == [5, 1]
    assert count_shuffles(fills_checkpoint_spy.call_args.args[0], "stock_nm") == 0
    assert spans_checkpoint_spy.call_args.args[0].isEmpty()


def test_logging_delay_threshold_is_exact_across_time_bucket_boundaries(
    spark, book, tmp_path
):
    half_hour = 30 * MINUTE
    offsets = [
        -MICROSECOND,
        0 * MICROSECOND,
        MICROSECOND,
        17 * MINUTE,
        half_hour - MICROSECOND,
        half_hour,
        half_hour + MICROSECOND,
        2 * half_hour,
    ]
    for account_id, (order_offset, delay) in enumerate(
        (order_offset, delay) for order_offset in offsets for delay in offsets
    ):
        book.notice(1, NOW + order_offset, account_id=account_id)
        for logged_at in (NOW + order_offset + delay, NOW + order_offset + 31 * MINUTE):
            book.trade(
                account_id,
                logged_at,
                "A",
                required_transaction="buy",
                requested_quantity=1,
            )
    data_dir = book.land(tmp_path)
    assert (
        assert_matches_sql(
            unlogged_orders(spark, data_dir),
            plain_sql.build_statement("unlogged_orders"),
            data_dir,
        )
        == 24
    )


def test_account_returns_exclude_deposits(spark, book, tmp_path):
    for day, price in enumerate([100, 200, 100]):
        book.quote("A", price, NOW + day * DAY)
        book.trade(1, NOW + day * DAY, "A", current_quantity=10.0**day, weight=0.25)
        book.trade(1, NOW + day * DAY, "B", weight=0.25)
    book.quote("B", 7)
    performance = collect_sorted(account_performance(spark, book.land(tmp_path)))
    assert performance == [(1, 2, 1, 1.125, pytest.approx(0.75 / 2**0.5), 0.5)]

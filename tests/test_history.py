"""Tests for trade history reports: worked examples, and approximate aggregates checked against exact results."""

import bisect
from collections import defaultdict

from evenkeel import plain_sql
from evenkeel.history import activity, drift, fills, positions, queries, valuation
from evenkeel.ledger.queries import trade_log_migration
from evenkeel.ledger.trades import clean_trades, get_migrated_trades_table
from tests.book import DAY, MINUTE, NOW, MICROSECOND
from tests.compare import collect_by_key, connect, collect_sorted


def get_clean_trades(spark, book):
    return clean_trades(book.frame(spark, "trade_log"))


def buy(
    book, day_offset: int, ticker: str, held=0, required=0, filled=0, **extra_fields
) -> None:
    quantities = {
        "current_quantity": held,
        "required_quantity": required,
        "filled_quantity": filled,
    }
    book.trade(
        1,
        NOW + day_offset * DAY,
        ticker,
        required_transaction="buy",
        **quantities,
        **extra_fields,
    )


def test_late_arriving_load_does_not_reopen_closed_positions(spark, book, workspace):
    buy(book, 0, "A", held=5)
    buy(book, 1, "B", held=1, filled=2, weight=0.5)
    buy(book, 1, "B", held=4)
    buy(book, 2, "B")
    trades_df = get_clean_trades(spark, book)
    store = positions.PositionStore(workspace)
    for days, expected in [((0, 1, 0), [("B", 7, 0.5)]), ((2, 1), [])]:
        for day in days:
            store.merge(trades_df.filter(trades_df.update_dt == NOW + day * DAY))
        assert collect_sorted(store.read(), "ticker", "quantity", "weight") == expected


def test_position_breaks_compare_consecutive_loads(spark, book):
    buy(book, 0, "A", held=1, filled=2)
    buy(book, 0, "B", held=4)
    buy(book, 1, "A", held=3)
    buy(book, 2, "A", held=2)
    buy(book, 2, "B", held=4)
    breaks_df = positions.find_position_breaks(get_clean_trades(spark, book))
    assert collect_sorted(
        breaks_df, "update_dt", "ticker", "break_kind", "difference"
    ) == [
        (NOW + DAY, "B", "vanished", -4),
        (NOW + 2 * DAY, "A", "changed", -1),
        (NOW + 2 * DAY, "B", "appeared", 4),
    ]


def test_underfill_streak_ends_when_ticker_is_missing_from_a_load(spark, book):
    for day in (0, 1, 3, 4, 5):
        buy(book, day, "A", required=10, filled=day)
    book.trade(1, NOW + 2 * DAY, "B", required_transaction="sell", required_quantity=9)
    assert collect_sorted(
        positions.find_underfill_streaks(get_clean_trades(spark, book)).drop(
            "account_id", "last_dt"
        )
    ) == [
        ("A", NOW, 2, 9, False),
        ("A", NOW + 3 * DAY, 3, 5, True),
    ]


def test_holdings_are_valued_on_trading_days_only(spark, book):
    buy(book, 2, "A", held=2)
    buy(book, 2, "UNQUOTED", held=1)
    buy(book, 6, "A")
    book.quote("A", 10)
    book.quote("A", 20, NOW + 3 * DAY)
    valuation_df = valuation.compute_daily_valuation(
        get_clean_trades(spark, book),
        book.frame(spark, "price_quotes"),
        book.frame(spark, "market_calendar"),
    )
    assert [(row[1].day, *row[2:]) for row in collect_sorted(valuation_df)] == [
        (10, 2, 1, 20),
        (11, 2, 1, 40),
        (14, 0, 0, 0),
    ]


def test_broker_order_is_matched_to_next_logged_order(spark, book):
    for day in range(4):
        buy(book, day, "A", filled=5, requested_quantity=5)
    book.notice(1, NOW - 30 * MINUTE, "accepted", fill_quantity=99)
    book.notice(1, NOW + 9 * DAY, fill_quantity=5)
    book.notice(2, NOW + DAY - 30 * MINUTE - MICROSECOND, fill_quantity=5)
    book.notice(3, NOW + 2 * DAY, fill_quantity=4)
    book.rows["fill_notices"] *= 2
    for order_no in (4, 5):
        book.notice(order_no, NOW + 3 * DAY - MINUTE, fill_quantity=3)
    reconciled = collect_sorted(
        fills.reconcile_fills(
            get_clean_trades(spark, book), book.frame(spark, "fill_notices")
        )
    )
    assert [row[5:] for row in reconciled] == [
        (1, 5, "agreed"),
        (0, 0, "no_notice"),
        (1, 4, "short"),
        (2, 6, "over"),
    ]


def test_slippage_requires_a_quote_at_most_one_day_old(spark, book):
    book.quote("A", 100, NOW)
    book.quote("A", 0, NOW + MINUTE)
    book.notice(1, NOW + DAY, fill_quantity=2, fill_price=101)
    book.notice(2, NOW + DAY + MICROSECOND, fill_quantity=2, fill_price=500)
    book.notice(3, NOW, fill_quantity=1, fill_price=98, side="sell")
    slippage_df = fills.compute_slippage(
        book.frame(spark, "fill_notices"), book.frame(spark, "price_quotes")
    )
    assert collect_sorted(slippage_df) == [
        ("A", "buy", 2, 1, 200, 2, 100),
        ("A", "sell", 1, 1, 100, 2, 200),
    ]


def test_turnover_from_migrated_table_matches_turnover_from_log(
    spark, book, tmp_path, workspace
):
    for day in (0, 0, 1, 40):
        buy(book, day, "A", filled=2, current_price=10, current_value=100)
    data_dir = book.land(tmp_path)
    for _ in range(2):
        trade_log_migration(spark, data_dir, workspace.folder)
    turnover = collect_sorted(
        activity.compute_monthly_turnover(get_migrated_trades_table(workspace).read())
    )
    assert [row[2:4] for row in turnover] == [(2, 40), (1, 20)]
    assert turnover == collect_sorted(queries.monthly_turnover(spark, data_dir))


def assert_quantiles_are_close(estimate, gaps: list[float]) -> None:
    gaps, count = sorted(gaps), len(gaps)
    assert (estimate.row_count, estimate.max_gap) == (count, gaps[-1])
    for name, quantile in drift.QUANTILES.items():
        min_rank = bisect.bisect_left(gaps, estimate[name]) + 1
        max_rank = bisect.bisect_right(gaps, estimate[name])
        tolerance = 0.005 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * count <= max_rank + tolerance
        )


def test_estimates_are_within_tolerance_on_corrupted_tables(spark, odd_dir):
    gaps = defaultdict(list)
    holders = defaultdict(list)
    for row in (
        connect(odd_dir)
        .sql(plain_sql.build_statement("trade_log_migration"))
        .to_arrow_table()
        .to_pylist()
    ):
        month = row["trade_date"].replace(day=1)
        gaps[month, (row["category_1"] or "").strip(" ")].append(
            abs(row["current_pct"] - row["weight"] * 100)
        )
        if row["current_quantity"] > 0 or row["after_quantity"] > 0:
            for period in (f"{month:%Y-%m}", "all"):
                holders[row["ticker"], period].append(row["account_id"])

    quantiles = collect_by_key(
        queries.drift_quantiles(spark, odd_dir), "month_start", "category_1"
    )
    assert quantiles.keys() == gaps.keys()
    for group_key, estimate in quantiles.items():
        assert_quantiles_are_close(estimate, gaps[group_key])
    holder_estimates = collect_by_key(
        queries.ticker_reach(spark, odd_dir), "ticker", "period_label"
    )
    assert holder_estimates.keys() == holders.keys()
    for group_key, account_ids in holders.items():
        assert holder_estimates[group_key].row_count == len(account_ids)
        assert abs(holder_estimates[group_key].accounts - len(set(account_ids))) <= max(
            2, 0.05 * len(set(account_ids))
        )


def test_estimates_are_within_tolerance_when_groups_exceed_sketch_capacity(spark):
    trades_df = spark.range(300_000).selectExpr(
        "'A' AS ticker",
        "'stocks' AS category_1",
        "DATE '2025-03-03' AS trade_date",
        "id DIV 2 AS account_id",
        "1D AS current_quantity",
        "1D AS after_quantity",
        "0D AS weight",
        "double(id * id) AS current_pct",
    )
    assert_quantiles_are_close(
        drift.compute_drift_quantiles(trades_df).first(),
        [n * n for n in range(300_000)],
    )
    for estimate in activity.estimate_holders_per_ticker(trades_df).collect():
        assert abs(estimate.accounts - 150_000) < 0.03 * 150_000
